"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source has the same fractional chance of being taken. The
flight phase moves these chances, a few documents at a time, along directions
that change neither the expected number of documents nor their expected size,
until each chance is 0 or 1. Groups of documents fly in parallel; the at most
two undecided documents of each group meet in the next round, until one small
group a source is left, where a last draw lands them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from lessonlog.llm.frames import SPACE
from lessonlog.sources.tables import written

#: Documents that fly together in one group.
GROUP = 4000
#: Chances this close to 0 or 1 are decided.
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row a source for the rows (source, size): its size, target, and how often to take a document.

    ``whole`` is how often every document is taken, ``chance`` that of once more.


    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the total size by weight. A target stops at ``most`` times
    the size of its source, and the excess is shared by the others. The level
    at which that settles is found in one pass: with sources ordered by
    size over weight, those that hit their limit come first.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    everything = W.Window.partitionBy()
    named = W.Window.orderBy(F.col("source").isNull(), "source")
    filling = W.Window.orderBy("full_at", "source_nr")
    before = filling.rowsBetween(W.Window.unboundedPreceding, -1)
    nr = F.row_number().over(named) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        per_source.withColumn("source_nr", nr)
        .withColumn("weight", F.get(turn, F.col("source_nr") % len(weights)))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * share)
        .withColumn("limits", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("wanted") - F.col("limits")) / F.col("weights"))
    )
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_nr", "level"))).over(everything)
    level = F.coalesce(settled["level"], F.col("full_at"))
    target = F.least("limit", level * F.col("weight"))
    ratio = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + NEAR)
    return ranked.select(
        "source", "source_nr", "source_docs", "source_size", target.alias("target"),
        whole.alias("whole"), F.greatest(ratio - whole, F.lit(0.0)).alias("chance"),
    )


def fly(chances: np.ndarray, sizes: np.ndarray, draws: np.random.Generator, balance_count: bool = True) -> np.ndarray:
    """Move ``chances`` to 0 or 1 keeping their sum and their sum weighted by size; up to two stay between.

    With ``balance_count`` off only the weighted sum is kept and at most one stays.
    """
    p, s, luck = chances.tolist(), sizes.tolist(), draws.random(len(chances) + 2).tolist()
    held: list[int] = []
    for i in range(len(p)):
        if not NEAR < p[i] < 1 - NEAR:
            p[i] = float(round(p[i]))
            continue
        held.append(i)
        if len(held) < 2 + balance_count:
            continue
        if balance_count:
            a, b, c = (s[j] for j in held)
            move = [b - c, c - a, a - b]
            if a == b == c:
                move = [1, -1, 0]
        else:
            a, b = (s[j] for j in held)
            move = [b, -a] if a or b else [1, 0]
        ahead = min((1 - p[j]) / m if m > 0 else p[j] / -m for j, m in zip(held, move) if m)
        back = min(p[j] / m if m > 0 else (1 - p[j]) / -m for j, m in zip(held, move) if m)
        step = ahead if luck[i] * (ahead + back) < back else -back
        for j, m in zip(held, move):
            p[j] += step * m
            if not NEAR < p[j] < 1 - NEAR:
                p[j] = float(round(p[j]))
        held = [j for j in held if 0 < p[j] < 1]
    return np.array(p)


def land(chances: np.ndarray, sizes: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Decide the last documents: first still balancing size, then by chance alone."""
    p = fly(chances, sizes, draws, balance_count=False)
    return np.where((p > 0) & (p < 1), draws.random(len(p)) < p, p).astype(float)


def balanced_sample(units: DataFrame, most_units: int, seed: int = 0) -> DataFrame:
    """Draw from rows (doc_id, source_nr, size, chance), balanced by size and count within each source.

    Returns the same rows with ``chance`` 0 or 1. ``most_units`` is the number
    of rows of the largest source; it sets the number of rounds.
    """
    layout = "doc_id long, source_nr int, size long, chance double"

    def flight(last: bool, nth: int):
        def decide(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            # Large documents first, so that what stays undecided is small.
            rows = rows.sort_by([("size", "descending"), ("place", "ascending"), ("doc_id", "ascending")])
            draws = np.random.default_rng([seed, nth, *(k.as_py() for k in key)])
            size = rows["size"].to_numpy().astype(np.float64)
            chance = fly(rows["chance"].to_numpy(), size, draws)
            chance = land(chance, size, draws) if last else chance
            return rows.select(["doc_id", "source_nr", "size"]).append_column("chance", pa.array(chance, pa.float64()))

        return decide

    decided, nth = None, 0
    while True:
        groups = math.ceil(most_units / GROUP)
        place = F.xxhash64("doc_id", F.lit(seed + nth))
        placed = units.withColumn("place", place).withColumn("group", F.pmod("place", F.lit(max(groups, 1))))
        flown = placed.groupBy("source_nr", "group").applyInArrow(flight(groups <= 1, nth), layout)
        flown = written(flown, "cube-flight")
        settled = flown.where(F.col("chance").isin(0.0, 1.0))
        decided = settled if decided is None else decided.unionByName(settled)
        if groups <= 1:
            return decided
        units, most_units, nth = flown.where(~F.col("chance").isin(0.0, 1.0)), 2 * groups, nth + 1


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """How many words to take from every document so that each source comes near its target.

    Returns doc_id, size (words of the text), source_size, target (of its
    source) and taken (a multiple of size, at most ``most`` times it). A null
    or empty text has size 0. Rows without an id take part like others. The
    same input and ``seed`` give the same mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACE.replace("[", "[^") + "+")).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = written(source_targets(sizes, weights, share, most), "source-targets")
    largest = targets.agg(F.max("source_docs")).first()[0] or 0
    of = targets.select(F.col("source").alias("of"), "source_nr", "chance")
    placed = sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source_nr", "size", "chance")
    drawn = balanced_sample(placed, largest, seed).withColumnRenamed("chance", "drawn")
    return drawn.join(targets.select("source_nr", "source_size", "target", "whole"), "source_nr").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("drawn").cast("long"))).alias("taken"),
    )
