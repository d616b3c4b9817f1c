"""Removing passages that an earlier document already has, by seed and extend.

Seeds are anchors: word runs picked by winnowing, so that every passage of the
least length contains at least one and equal passages contain the same ones.
Documents are joined on the anchors. Around each shared anchor the match is
extended to both sides, a word at a time, as far as the passages of the least
length that hold the anchor also occur in an earlier document. What overlaps
merges into the longest repeats.

To extend, passages are compared by hash and not document against document:
for a thousand copies of a passage this is a thousand look-ups instead of a
million pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import slices, spare_name
from lessonlog.llm.words import Words, hashed_words, runs
from lessonlog.sources.tables import written

def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def anchors_of(hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text of word ``hashes``, and for each run of ``least`` words the one it holds.

    An anchor is half as long as the run, and the smallest of those in it.
    """
    if len(hashes) < least:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    half = max(least // 2, 1)
    held = _extreme(runs(hashes, half), least - half + 1, np.minimum)
    return np.unique(held), held


def _texts(words: Words):
    return (words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:]))


def _rows(ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
    """A row (id, key) for every hash found in the text of each id."""
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(np.concatenate(found).view(np.int64))], ["id", "key"])


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The distinct rows (id, key) whose key has several ids, with the smallest of them as ``first``."""
    rows = written(rows, name)
    owners = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Written before the join, so that Spark can split the rows of a key that very many texts share.
    shared = written(owners.where(F.col("first") < F.col("last")).drop("last"), f"shared-{name}")
    return rows.join(shared, "key")


def earlier_passages(texts: DataFrame, least: int) -> DataFrame:
    """Rows (id, passages): hashes of the ``least``-word runs of each text that also start in one with a smaller id."""

    def seeds(batches):
        for rows in slices(batches):
            words = hashed_words(rows["text"].to_pylist())
            yield _rows(rows["id"], [anchors_of(t, least)[0] for t in _texts(words)])

    def extend(batches):
        for rows in slices(batches):
            found = []
            for own, anchors in zip(_texts(hashed_words(rows["text"].to_pylist())), rows["anchors"]):
                shared = np.isin(anchors_of(own, least)[1], anchors.values.to_numpy().view(np.uint64))
                found.append(np.unique(runs(own, least)[shared]))
            yield _rows(rows["id"], found)

    anchors = _shared(texts.mapInArrow(seeds, "id long, key long"), "anchors")
    anchors = anchors.groupBy("id").agg(F.collect_list("key").alias("anchors"))
    passages = _shared(texts.join(anchors, "id").mapInArrow(extend, "id long, key long"), "passages")
    return passages.where(F.col("first") < F.col("id")).groupBy("id").agg(F.collect_list("key").alias("passages"))


def covered(own: np.ndarray, passages: np.ndarray, least: int) -> np.ndarray:
    """Which words of a text lie in a run of ``least`` words whose hash is among ``passages``."""
    starts = np.flatnonzero(np.isin(runs(own, least), passages))
    depth = np.zeros(len(own) + 1, dtype=np.int64)
    depth[starts] += 1
    np.subtract.at(depth, starts + least, 1)
    return np.cumsum(depth[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in ``least`` consecutive words that also occur in a
    document with a smaller id, as the documents were given. The words that
    stay are joined by one space. Other columns pass through. A null text has
    no words. Rows without an id, and copies under the same id, are not
    compared with each other.
    """
    texts = docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
    owner, found = spare_name(docs, "passage_owner"), spare_name(docs, "passage_hashes")
    repeated = written(earlier_passages(texts, least), "repeated-passages")
    repeated = repeated.select(F.col("id").alias(owner), F.col("passages").alias(found))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), repeats):
            words, n_removed = text.encode().split(), 0
            n_words = len(words)
            if found.is_valid:
                gone = covered(hashed_words([text]).hashes, found.values.to_numpy().view(np.uint64), least)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed = n_words - len(words)
            out.append({"text": b" ".join(words).decode(), "n_words": n_words, "n_removed": n_removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    result = spare_name(docs, "passage_result")
    joined = docs.join(repeated, docs[id_col] == repeated[owner], "left")
    joined = joined.withColumn(result, cut(F.coalesce(docs[text_col], F.lit("")), F.col(found)))
    columns = [F.col(f"{result}.text").alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, f"{result}.n_words", f"{result}.n_removed")
