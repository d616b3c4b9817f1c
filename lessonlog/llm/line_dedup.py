"""Removing lines that many documents repeat: menus, notices, licence headers.

Two Bloom filters of fixed size hold the lines seen in at least one and in at
least two documents. Every task fills its own pair; merging two pairs marks as
seen twice what either had seen twice and what both had seen once, which can
add false suspects but never loses a repeat. Only the lines the merged filter
suspects are shuffled, as whole lines, to be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.llm.frames import slices, spare_name
from lessonlog.sources.tables import written

#: One row per document: its lines, how many go, and the digest of what is kept. DuckDB, over ``documents``.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS nr
  FROM documents
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nr) FILTER (WHERE r.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated r USING (key)
GROUP BY doc_id
"""

#: Bits of each Bloom filter. Too few bits only make more lines suspects.
FILTER_BITS = 1 << 27
#: Filters travel and merge in parts of this many 64-bit words.
PART = 1 << 17
HASHES = 3

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> bytes:
    """What makes two lines equal: the line without white space around it, A-Z as a-z."""
    return line.encode().strip(b" \t\n\r\v\f").translate(_LOWER)


def _hashed_keys(text: str, shortest: int) -> dict[int, bytes]:
    """The distinct keys of a text that are long enough, by hash."""
    keys = {line_key(line) for line in text.split("\n")}
    return {xxhash.xxh3_64_intdigest(k): k for k in keys if len(k) >= shortest and len(k.decode()) >= shortest}


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each hash, as an array of ``HASHES`` rows."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(bits) for i in range(HASHES)])


def _fill(words: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    at = _places(hashes, bits).ravel()
    np.bitwise_or.at(words, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))


def _seen(words: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    at = _places(hashes, bits)
    found = words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)
    return found.all(axis=0)


def seen_twice(docs: DataFrame, text_col: str, shortest: int, bits: int) -> np.ndarray:
    """The Bloom filter of lines found in at least two rows of ``docs``: ``bits`` bits, whatever the input."""
    parts = -(-bits // 64 // PART)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, parts * PART), dtype=np.uint64)
        for rows in slices(batches):
            found = [h for text in rows["text"].to_pylist() for h in _hashed_keys(text, shortest)]
            hashes, copies = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
            # Each hash is met once a text here; it is compared with what earlier slices have seen.
            _fill(twice, hashes[(copies > 1) | _seen(once, hashes, bits)], bits)
            _fill(once, hashes, bits)
        for part in range(parts):
            cut = slice(part * PART, (part + 1) * PART)
            used = np.flatnonzero(once[cut])
            if len(used):
                blobs = [used.astype(np.uint32), once[cut][used], twice[cut][used]]
                yield pa.RecordBatch.from_pylist(
                    [{"part": part} | dict(zip(("place", "once", "twice"), (b.tobytes() for b in blobs)))], schema
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = held.setdefault(row["part"], tuple(np.zeros((2, PART), dtype=np.uint64)))
                place = np.frombuffer(row["place"], np.uint32)
                more_once, more_twice = (np.frombuffer(row[k], np.uint64) for k in ("once", "twice"))
                twice[place] |= more_twice | (once[place] & more_once)
                once[place] |= more_once
        for part, (_, twice) in held.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "twice": twice.tobytes()}], merged)

    schema = pa.schema([("part", pa.int32()), ("place", pa.binary()), ("once", pa.binary()), ("twice", pa.binary())])
    merged = pa.schema([("part", pa.int32()), ("twice", pa.binary())])
    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    filled = texts.mapInArrow(fill, "part int, place binary, once binary, twice binary")
    out = np.zeros(parts * PART, dtype=np.uint64)
    for row in filled.repartition(parts, "part").mapInArrow(merge, "part int, twice binary").toLocalIterator():
        out[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["twice"], np.uint64)
    return out


def repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, min_docs: int, shortest: int, bits: int
) -> DataFrame:
    """Rows (id, key, first): the lines of each document that at least ``min_docs`` documents hold.

    ``first`` is true in the document with the smallest id among them.
    """
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(seen_twice(docs, text_col, shortest, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            ids, keys, hashes = [], [], []
            for doc, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
                found = _hashed_keys(text, shortest)
                ids += [doc] * len(found)
                keys += found.values()
                hashes += found
            hit = pa.array(_seen(words.value, np.array(hashes, dtype=np.uint64), bits))
            lines = pa.RecordBatch.from_arrays([pa.array(ids, rows["id"].type), pa.array(keys, pa.binary())], ["id", "key"])
            yield lines.filter(hit)

    texts = docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("key", T.BinaryType())])
    held = written(texts.mapInArrow(suspects, schema), "suspected-lines")
    counted = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    # Written before the join, so that Spark can split the rows of a very common line over tasks.
    common = written(counted.where(F.col("n") >= min_docs).drop("n"), "repeated-lines")
    return held.join(common, "key").select("id", "key", (F.col("id") == F.col("first_id")).alias("first"))


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    shortest: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """``docs`` with repeated lines cut out of the text, and the columns ``n_lines`` and ``n_dropped``.

    Lines count as equal if they differ only in white space around them and in
    the case of A-Z. A line of at least ``shortest`` characters found in
    ``min_docs`` documents or more goes everywhere; with ``keep_first`` its
    first occurrence in the document with the smallest id stays. All other
    columns pass through. A null text equals an empty one, which has one empty
    line. Rows without an id do not count as documents and keep their lines;
    each row counts as a document, also where ids repeat.
    """
    repeats = repeated_lines(docs, id_col, text_col, min_docs, shortest, filter_bits)
    key, lines = spare_name(docs, "line_owner"), spare_name(docs, "line_keys")
    dropped = repeats.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("key", "first")).alias(lines))
    shape = "text string, n_lines long, n_dropped long"

    @F.arrow_udf(shape)
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), repeated.to_pylist()):
            all_lines = text.split("\n")
            first = {m["key"]: keep_first and m["first"] for m in marks or ()}
            kept = []
            for line in all_lines if first else ():
                k = line_key(line)
                if first.get(k, True):
                    kept.append(line)
                if k in first:
                    first[k] = False
            kept = kept if first else all_lines
            out.append({"text": "\n".join(kept), "n_lines": len(all_lines), "n_dropped": len(all_lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    result = spare_name(docs, "line_result")
    joined = docs.join(dropped, docs[id_col] == dropped[key], "left")
    joined = joined.withColumn(result, cut(F.coalesce(docs[text_col], F.lit("")), F.col(lines)))
    columns = [F.col(f"{result}.text").alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, f"{result}.n_lines", f"{result}.n_dropped")
