"""Finding benchmark passages in a corpus, also where some words were replaced.

Fixed masks say which words of a window count and which are ignored. Windows
of the benchmark and of the documents are hashed under each mask and joined, so
a passage is found wherever one mask avoids the replaced words. Around each
hit the document and the benchmark item are then compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import id_and_text, slices
from lessonlog.llm.words import Words, hashed_words, mixed
from lessonlog.sources.tables import written

#: Words that count (1) and that are ignored (0).
MASKS = ("111111", "1101011", "11010011", "101100101")
#: Bits of the filter that keeps windows without any benchmark hash from being shuffled.
FILTER_BITS = 26
#: Benchmark items, about, that one row with a document's text carries for comparison.
ITEMS_AT_ONCE = 1000


def seeds_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every masked window of every text."""
    end = np.repeat(words.offsets[1:], words.counts())
    found = []
    for nr, mask in enumerate(MASKS, 1):
        at = np.flatnonzero(np.arange(len(end)) + len(mask) <= end)
        value = np.full(len(at), nr, dtype=np.uint64)
        for place, counts in enumerate(mask):
            if counts == "1":
                value = mixed(value + words.hashes[at + place])
        found.append((at, value))
    return tuple(np.concatenate(x) for x in zip(*found))


def _seed_rows(rows: pa.RecordBatch, wanted: np.ndarray | None) -> pa.RecordBatch:
    """Rows (id, at, seed), ``at`` counted in words of the text; ``wanted`` is the filter of useful seeds."""
    words = hashed_words(rows["text"].to_pylist(), lower=True)
    at, seed = seeds_of(words)
    if wanted is not None:
        slot = seed >> np.uint64(64 - FILTER_BITS)
        useful = (wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
        at, seed = at[useful], seed[useful]
    text = np.searchsorted(words.offsets, at, side="right") - 1
    columns = [rows["id"].take(pa.array(text)), pa.array(at - words.offsets[text]), pa.array(seed.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["id", "at", "seed"])


def _seeds(texts: DataFrame, wanted=None) -> DataFrame:
    def run(batches):
        for rows in slices(batches):
            yield _seed_rows(rows, wanted.value if wanted else None)

    return texts.mapInArrow(run, "id long, at long, seed long")


def longest_overlap(text: np.ndarray, item: np.ndarray, shift: int, percent: int) -> tuple[int, int, int]:
    """The longest stretch with ``percent`` % of its words equal, with word 0 of ``item`` at ``shift`` of ``text``.

    Returns its start in ``text``, its length and its equal words. Of several,
    the one with the most equal words counts, then the first.
    """
    begin, end = max(shift, 0), min(shift + len(item), len(text))
    equal = np.concatenate(([0], np.cumsum(text[begin:end] == item[begin - shift : end - shift])))
    # A stretch qualifies if this sum is at its end no lower than at its start.
    sums = 100 * equal - percent * np.arange(len(equal))
    first = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    length = np.arange(len(equal)) - first
    last = int(np.lexsort((-(equal - equal[first]), -length))[0])
    return begin + int(first[last]), int(length[last]), int(equal[last] - equal[first[last]])


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Which leading ``FILTER_BITS`` bits of a seed occur in ``seeds``, as packed bits: 8 MB, however many seeds there are."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1  # Spark's bitmaps number their bits from 1.
    maps = seeds.groupBy(F.bitmap_bucket_number(slot).alias("nr")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in maps.toLocalIterator():
        bits = np.frombuffer(row.bits, dtype=np.uint8)
        out[(row.nr - 1) * len(bits) : row.nr * len(bits)] = bits
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 13, percent: int = 80) -> DataFrame:
    """Every pair of a document and a benchmark item (item_id, text) that share a passage.

    A shared passage has at least ``least`` words, or all of a shorter item,
    and at least ``percent`` of its words are equal in place, A-Z as a-z. One
    row a pair: doc_id, item_id, start (word of the document), n_words and
    n_equal of the longest match. Null and empty texts share nothing, nor do
    items of fewer words than a mask; rows without an id are left out.
    """
    spark = docs.sparkSession
    items = written(id_and_text(benchmark, "item_id").toDF("id", "text").where("id is not null").distinct(), "benchmark")
    texts = id_and_text(docs).toDF("id", "text").where("id is not null")
    seeds = written(_seeds(items), "benchmark-seeds")
    wanted = spark.sparkContext.broadcast(seed_filter(seeds))
    hits = _seeds(texts, wanted).alias("d").join(seeds.alias("b"), "seed")
    shifts = hits.select("d.id", F.col("b.id").alias("item_id"), (F.col("d.at") - F.col("b.at")).alias("shift")).distinct()
    shifts = written(shifts, "benchmark-hits")

    # Each item's text once a document, and a share of a large benchmark's items per row.
    pairs = shifts.groupBy("id", "item_id").agg(F.collect_list("shift").alias("shifts"))
    candidates = pairs.join(items.toDF("item_id", "item"), "item_id")
    share = F.pmod(F.xxhash64("item_id"), F.lit(-(-items.count() // ITEMS_AT_ONCE) or 1))
    candidates = candidates.groupBy("id", share.alias("share")).agg(F.collect_list(F.struct("item_id", "shifts", "item")).alias("hits"))

    def verify(batches):
        for rows in slices(batches):
            words, out = hashed_words(rows["text"].to_pylist(), lower=True), []
            for nr, (doc, found) in enumerate(zip(rows["id"].to_pylist(), rows["hits"].to_pylist())):
                text, best = words.hashes[words.offsets[nr] : words.offsets[nr + 1]], {}
                for hit in found:
                    item = hashed_words([hit["item"]], lower=True).hashes
                    for shift in hit["shifts"]:
                        start, n, equal = longest_overlap(text, item, shift, percent)
                        if n >= min(least, len(item)):
                            best[hit["item_id"]] = max(best.get(hit["item_id"], (0, 0, 0)), (n, equal, -start))
                out += [(doc, item, -start, n, equal) for item, (n, equal, start) in sorted(best.items())]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names_out)

    names_out = ["doc_id", "item_id", "start", "n_words", "n_equal"]
    return texts.join(candidates, "id").mapInArrow(verify, ", ".join(f"{c} long" for c in names_out))
