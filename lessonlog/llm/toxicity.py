"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its character n-grams, hashed to buckets. Each bucket is
scaled by its naive Bayes log-count ratio, the log of how much more common it
is in toxic than in other training texts, and logistic regression is fitted on
the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import id_and_text, slices
from lessonlog.sources.tables import written

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
#: Training texts at most, half of them toxic; all texts are scored.
TRAINING_ROWS = 20_000
#: Buckets the classifier uses: those whose use differs most between the classes.
FEATURES = 2048
#: Tasks that read the training texts.
TRAINING_TASKS = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Classifier(NamedTuple):
    """``place`` maps a bucket to its feature or -1; ``weights`` has a weight for each feature."""

    place: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[str], place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of the n-grams of ``texts``, as two arrays in order.

    Without ``place`` every bucket is a feature.
    """
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum([len(t) for t in lowered])
    found = []
    grams = chars
    for n in range(2, max(LENGTHS) + 1):
        grams = (grams[:-1] * _MIX) ^ chars[n - 1 :] if len(grams) > 1 else grams[:0]
        if n not in LENGTHS:
            continue
        bucket = ((grams * _MIX) >> np.uint64(46)).astype(np.int64)
        feature = bucket if place is None else place[bucket]
        at = np.flatnonzero(feature >= 0)
        text = np.searchsorted(ends, at, side="right")
        inside = at + n <= ends[text]
        found.append(text[inside] * BUCKETS + feature[at[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def log_count_ratios(sample: DataFrame, most: int) -> list[tuple[int, float]]:
    """The ``most`` buckets that tell the labels apart best, each with its log-count ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for rows in slices(batches, most=1 << 20):
            label = rows["label"].to_numpy()
            text, bucket = features(rows["text"].to_pylist())
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label[text] == k], minlength=BUCKETS)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["bucket", "other", "toxic"])

    counted = sample.mapInArrow(count, "bucket long, other long, toxic long")
    counted = counted.groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    sizes = dict(sample.groupBy("label").count().collect())
    others, toxics = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    p, q = (F.col("toxic") + 1) / (toxics + 2), (F.col("other") + 1) / (others + 2)
    spread = (p * (1 - p) / toxics + q * (1 - q) / others) ** 0.5
    best = counted.select("bucket", F.log(p / q).alias("ratio"), (F.abs(p - q) / spread).alias("contrast"))
    return [tuple(r) for r in best.orderBy(F.desc("contrast"), "bucket").limit(most).select("bucket", "ratio").collect()]


def fit_logistic(
    row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, row_weight: np.ndarray,
    size: int, penalty: float = 1e-3, slope_left: float = 1e-6,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, fitted until no slope exceeds ``slope_left``.

    Each Newton step is solved by conjugate gradients, so rows with many
    features do not slow down what is learned from the others.
    """
    share = row_weight / row_weight.sum()
    penalties = np.append(np.full(size, penalty), 0.0)

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=(w[:-1] * value)[feature], minlength=len(label)) + w[-1]

    def slopes(miss: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(feature, weights=miss[row], minlength=size) * value, miss.sum())

    def loss(w: np.ndarray, z: np.ndarray) -> float:
        return share @ (np.logaddexp(0, z) - label * z) + penalties @ w**2 / 2

    w = np.zeros(size + 1)  # the last one is the bias
    z = scores(w)
    while True:
        chance = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
        slope = slopes(share * (chance - label)) + penalties * w
        if np.abs(slope).max() <= slope_left:
            break
        bend = share * chance * (1 - chance)
        scale = slopes(bend) * np.append(value, 1.0) + penalties + 1e-12
        move, rest = np.zeros(size + 1), -slope
        ahead = rest / scale
        left, enough = rest @ ahead, min(0.5, np.linalg.norm(slope) ** 0.5) * np.linalg.norm(slope)
        for _ in range(size + 1):  # exact by then
            bent = slopes(bend * scores(ahead)) + penalties * ahead
            length = left / (ahead @ bent)
            move, rest = move + length * ahead, rest - length * bent
            if np.linalg.norm(rest) <= enough:
                break
            before, left = left, rest @ (rest / scale)
            ahead = rest / scale + left / before * ahead
        z_move, now, part = scores(move), loss(w, z), 1.0
        while part > 1e-9 and loss(w + part * move, z + part * z_move) > now + 1e-4 * part * (slope @ move):
            part /= 2
        if part <= 1e-9:  # as low as rounding lets the loss get
            break
        w, z = w + part * move, z + part * z_move
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS, most_features: int = FEATURES) -> Classifier:
    """Fit on the texts of ``docs`` whose doc_id has a row (doc_id, label 0 or 1) in ``labels``.

    At most ``most_rows`` texts are used, up to half of them of each label,
    picked by a hash of the id and weighted so that the labels keep their
    share. Rows without id or label are ignored. Without any labelled text
    all scores are 0.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "label")
    shares = dict(usable.groupBy("label").count().collect())
    picked = [
        usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows // 2) for k in (0, 1)
    ]
    chosen = picked[0].unionByName(picked[1])  # at most most_rows small rows
    sample = written(id_and_text(docs).join(F.broadcast(chosen), "doc_id"), "training-texts").repartition(TRAINING_TASKS)
    best = log_count_ratios(sample, most_features)
    place = np.full(BUCKETS, -1, dtype=np.int64)
    place[[b for b, _ in best]] = np.arange(len(best))
    ratio = np.array([r for _, r in best])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most=1 << 20):
            text, feature = features(rows["text"].to_pylist(), place)
            cuts = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(cuts, feature.astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["label"], lists], ["doc_id", "label", "found"])

    seen = sample.mapInArrow(present, "doc_id long, label int, found array<int>").toArrow().sort_by("doc_id")
    label = seen["label"].to_numpy().astype(float)
    if not len(label):
        return Classifier(place, np.zeros(0), -np.inf)
    lists = seen["found"].combine_chunks()
    row = np.repeat(np.arange(len(label)), np.diff(lists.offsets.to_numpy()))
    there = np.bincount(label.astype(int), minlength=2)
    row_weight = np.array([shares.get(k, 0) / max(there[k], 1) for k in (0, 1)])[label.astype(int)]
    w, bias = fit_logistic(row, lists.values.to_numpy(), ratio, label, row_weight, len(best))
    return Classifier(place, w * ratio, bias)


def score(docs: DataFrame, classifier: Classifier, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the chance, from 0 to 1, that the whole text is toxic.

    A null text counts as an empty one, which gets the score of no evidence.
    """
    place, weights, bias = classifier

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        out = []
        for rows in slices([pa.RecordBatch.from_arrays([texts], ["text"])], most=1 << 20):
            text, feature = features(rows["text"].to_pylist(), place)
            z = np.bincount(text, weights=weights[feature], minlength=rows.num_rows) + bias
            out.append(1 / (1 + np.exp(-np.clip(z, -700, 700))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(name, toxic(F.coalesce(docs[text_col], F.lit(""))))
