"""Log-probability of texts under a word n-gram model learned from the corpus.

The model is a backoff automaton. A state is a history of words seen in
training; it has an arc for each word seen after it and a failure arc to the
next shorter history, taken for other words. A text is scored in one pass from
left to right that carries the state: each word follows failure arcs until
there is an arc for it, and the weights on the way add up to its log-probability.

No task or machine holds the whole automaton. Texts are encoded in blocks.
Each block asks for the counts of just the n-grams in it, the n-grams are
summed over all blocks in ranges of their hashes, and every block gets its own
part of the automaton back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import slices
from lessonlog.llm.packed import pack, pack_sorted, part_edges, parts_for, unpack, unpack_sorted
from lessonlog.llm.words import hashed_words, mixed
from lessonlog.sources.tables import written

#: The token that ends every text.
END = np.uint64(1)
#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20
#: Distinct n-grams of all blocks that one task sums, about.
PART_KEYS = 2_500_000
#: Tokens of a text that are read one after another; pieces of this length are read side by side.
PIECE = 256

_BLOCK = "block string, tokens long, ids array<long>, training array<boolean>, offsets array<long>, vocab binary, codes binary"


def encode(batches):
    """Texts as blocks: the sorted hashes of the distinct tokens, and each token as a position among them."""
    nr = TaskContext.get().partitionId()
    for i, rows in enumerate(slices(batches, most=BLOCK_BYTES)):
        words = hashed_words(rows["text"].to_pylist(), lower=True)
        tokens = np.insert(words.hashes, words.offsets[1:], END)
        vocab, codes = np.unique(tokens, return_inverse=True)
        offsets = words.offsets + np.arange(len(words.offsets))
        row = [f"{nr}-{i}", len(tokens), rows["doc_id"].to_pylist(), rows["training"].to_pylist(), offsets.tolist()]
        row += [pack_sorted(vocab), pack(codes.astype(np.uint32))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, _types())], [c.split()[0] for c in _BLOCK.split(", ")]
        )


def _types() -> list[pa.DataType]:
    lists = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64())]
    return [pa.string(), pa.int64(), *lists, pa.binary(), pa.binary()]


def ngrams(vocab: np.ndarray, codes: np.ndarray, offsets: np.ndarray, order: int):
    """For n = 1 to ``order``: the sorted distinct n-grams of a block, which one ends at each token, and
    whether the text has begun early enough for one to end there."""
    tokens = vocab[codes]
    nth = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys, distinct, at = tokens, vocab, codes
    for n in range(1, order + 1):
        if n > 1:
            keys = mixed(np.concatenate((keys[:1], keys[:-1])) * np.uint64(3) + tokens * np.uint64(n))
            distinct, at = np.unique(keys, return_inverse=True)
        yield distinct, at, nth >= n - 1


def request_counts(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """Rows (n, part, block, keys, counts): the n-grams of each block with their count in its training texts."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"])
                learn = np.repeat(np.array(row["training"], dtype=bool), np.diff(offsets))
                grams = ngrams(unpack_sorted(row["vocab"]), unpack(row["codes"], np.uint32), offsets, order)
                for n, (keys, at, whole) in enumerate(grams, 1):
                    counts = np.bincount(at[learn & whole], minlength=len(keys)).astype(np.uint32)
                    edges = part_edges(keys, parts)
                    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([n] * parts, pa.int32()),
                            pa.array(range(parts), pa.int32()),
                            pa.array([row["block"]] * parts),
                            pa.array([pack_sorted(keys[c]) for c in cuts], pa.binary()),
                            pa.array([pack(counts[c]) for c in cuts], pa.binary()),
                        ],
                        ["n", "part", "block", "keys", "counts"],
                    )

    return blocks.mapInArrow(run, "n int, part int, block string, keys binary, counts binary")


def sum_counts(rows: pa.Table) -> pa.Table:
    """Answer each block's n-grams with their counts over all blocks; one row also carries the range's totals."""
    keys = [unpack_sorted(k) for k in rows["keys"].to_pylist()]
    edges = np.cumsum([0] + [len(k) for k in keys])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(c, np.uint32) for c in rows["counts"].to_pylist()])
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
    rest = [0] * (len(keys) - 1)
    return pa.table(
        {
            "n": rows["n"],
            "part": rows["part"],
            "block": rows["block"],
            "totals": pa.array([pack(totals[at[a:b]]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            "tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
            "types": pa.array([int((totals > 0).sum()), *rest], pa.int64()),
        }
    )


class Arcs(NamedTuple):
    """The arcs for a word after ``n - 1`` others, as far as a block needs them."""

    #: The arc of each token of the block. As a state, it is the history that ends with this token.
    of_token: np.ndarray
    #: Whether training has the arc.
    exists: np.ndarray
    #: Log10 probability of each arc.
    weight: np.ndarray
    #: Log10 weight of the failure arc of the state that each arc leads to.
    failure: np.ndarray


def automaton(grams, totals: list[np.ndarray], tokens: int, types: int, prior: float) -> list[Arcs]:
    """The part of the automaton that a block needs: its arcs by number of words.

    ``totals[n - 1]`` has the training count of each distinct n-gram of the
    block. A history h with count c(h) gives word w the probability
    (c(hw) + prior * p(w)) / (c(h) + prior), where p is that of the next
    shorter history: the failure arc weighs prior / (c(h) + prior).
    """
    out, chance, before, counts = [], None, None, None
    for (_, at, _), total in zip(grams, totals):
        at = at.astype(np.int32)
        if chance is None:
            chance = (total + 1) / (tokens + types + 1)
        else:
            shorter, history = np.zeros((2, len(total)), dtype=np.int32)
            shorter[at], history[at[1:]] = before, before[:-1]
            chance = (total + prior * chance[shorter]) / (counts[history] + prior)
        out.append(Arcs(at, total > 0, np.log10(chance), np.log10(prior / (total + prior))))
        before, counts = at, total
    return out


def traverse(arcs: list[Arcs], offsets: np.ndarray) -> np.ndarray:
    """Log10 probability of every token, reading each text from left to right.

    Long texts are read in pieces side by side. A state knows at most the last
    ``len(arcs) - 1`` words, so a piece that first reads these reaches the state
    in which the piece before it ends.
    """
    most = len(arcs) - 1
    pieces = -(-np.diff(offsets) // PIECE)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text = np.repeat(offsets[:-1], pieces)
    begin, end = text + PIECE * nth, np.minimum(text + PIECE * (nth + 1), np.repeat(offsets[1:], pieces))
    first = np.maximum(begin - most, text)
    state = np.zeros(len(begin), dtype=np.int64)  # words of the history that each piece is in
    out = np.zeros(offsets[-1])
    for step in range(PIECE + most):
        live = np.flatnonzero(first + step < end)
        at, known, weight = first[live] + step, state[live], np.zeros(len(live))
        for n in range(most, -1, -1):
            here = np.flatnonzero(known == n)
            arc = arcs[n].of_token[at[here]]
            exists = arcs[n].exists[arc]
            taken = exists if n else np.ones(len(here), dtype=bool)  # The empty history has an arc for every word.
            weight[here[taken]] += arcs[n].weight[arc[taken]]
            state[live[here[taken]]] = np.where(exists[taken], min(n + 1, most), 0)
            failed = here[~taken]
            if len(failed):
                weight[failed] += arcs[n - 1].failure[arcs[n - 1].of_token[at[failed] - 1]]
                known[failed] = n - 1
        inside = at >= begin[live]
        out[at[inside]] = weight[inside]
    return out


def score_block(block: dict, totals: list[np.ndarray], tokens: int, types: int, prior: float) -> dict[str, np.ndarray]:
    """Token counts and scores of the texts of one block."""
    offsets = np.array(block["offsets"])
    grams = ngrams(unpack_sorted(block["vocab"]), unpack(block["codes"], np.uint32), offsets, len(totals))
    arcs = automaton(grams, totals, tokens, types, prior)
    words, begin = arcs[0], offsets[:-1]
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(words.exists[words.of_token].astype(np.int64), begin),
        "base_score": np.add.reduceat(words.weight[words.of_token], begin),
        "score": np.add.reduceat(traverse(arcs, offsets), begin),
    }


def score_texts(docs: DataFrame, training, order: int = 2, prior: float = 50.0) -> DataFrame:
    """Log10 probability of every text of ``docs``, learned from the rows where ``training`` holds.

    Returns doc_id, training, n_tokens (words in which A-Z count as a-z, and
    one end), n_known (tokens seen in training), train_tokens, base_score (from single words
    with one added to each count) and score (from the automaton of n-grams up
    to ``order``). A null text equals an empty one, which is only an end. Rows
    for which ``training`` is null are scored but not learned from; repeated
    rows count each time.
    """
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    blocks = written(texts.mapInArrow(encode, _BLOCK), "encoded-texts")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    asked = request_counts(blocks, order, parts_for(tokens, PART_KEYS))
    answer = "n int, part int, block string, totals binary, tokens long, types long"
    counted = written(asked.groupBy("n", "part").applyInArrow(sum_counts, answer), "ngram-counts")
    learned = counted.where(F.col("n") == 1).agg(F.sum("tokens"), F.sum("types")).first()
    train_tokens, types = (int(x or 0) for x in learned)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        found = counts.sort_by([("n", "ascending"), ("part", "ascending")])
        n = found["n"].to_numpy()
        blobs = found["totals"].to_pylist()
        totals = [np.concatenate([unpack(b, np.int64) for b, m in zip(blobs, n) if m == k]) for k in range(1, order + 1)]
        scored = score_block(row, totals, train_tokens, types, prior)
        return pa.table(
            {"doc_id": pa.array(row["ids"], pa.int64()), "training": row["training"]}
            | {k: pa.array(v) for k, v in scored.items()}
        )

    layout = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(counted.drop("tokens", "types").groupBy("block")).applyInArrow(score, layout)
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
