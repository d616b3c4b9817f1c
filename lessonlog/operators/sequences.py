"""Ordered per-key sequences split into chunks, so a hot key is not one task.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key in one task;
one account holding a third of the table would make that task hold a third of
the table. Here the window runs per (key, chunk) instead, where the chunk is a
coarse slice of the ordering (an hour of event time, a block of offsets). The
values a row needs from before its chunk come from a summary with one row per
(key, chunk), whose own window per key is small: it has one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str], chunk: str) -> DataFrame:
    """Add ``_prev``: a struct of ``carry`` columns of the previous row of the key, NULL for the first.

    Rows are ordered by ``order`` within each key; ``chunk`` must be a
    non-decreasing function of that order. ``carry`` columns must be determined
    by the ``order`` columns, so the last row of a chunk is well defined.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    local = df.withColumn("_prev", F.lag(F.struct(*carry)).over(w))
    last = df.groupBy(*keys, chunk).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy(chunk)
    carried = last.select(*keys, chunk, F.lag("_last").over(wk).alias("_chunk_prev"))
    joined = local.join(carried, [*keys, chunk])
    return joined.withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_chunk_prev"))).drop("_chunk_prev")


def with_running_last(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of the key, across chunks."""
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    present = F.col(value).isNotNull()
    last = df.groupBy(*keys, chunk).agg(
        F.max_by(F.when(present, F.col(value)), F.when(present, F.struct(*order))).alias("_last")
    )
    wk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, chunk, F.last("_last", ignorenulls=True).over(wk).alias("_carried"))
    joined = local.join(carried, [*keys, chunk])
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carried"))).drop("_carried")


def with_running_total(df: DataFrame, keys: list[str], order: str, value: str, chunk: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each row of the key; ``order`` must be unique within it."""
    w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(out, F.sum(value).over(w))
    totals = df.groupBy(*keys, chunk).agg(F.sum(value).alias("_total"))
    wk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, chunk, F.coalesce(F.sum("_total").over(wk), F.lit(0)).alias("_carried"))
    return local.join(carried, [*keys, chunk]).withColumn(out, F.col(out) + F.col("_carried")).drop("_carried")


def with_greatest_before(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the key's earlier rows, NULL for the first; ``order`` must tell rows apart."""
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(out, F.max(value).over(w))
    tops = df.groupBy(*keys, chunk).agg(F.max(value).alias("_top"))
    wk = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*keys, chunk, F.max("_top").over(wk).alias("_carried"))
    return local.join(carried, [*keys, chunk]).withColumn(out, F.greatest(out, "_carried")).drop("_carried")


def with_next(df: DataFrame, keys: list[str], order: list[str], carry: list[str], chunk: str) -> DataFrame:
    """Add ``_next``: a struct of ``carry`` columns of the next row of the key, NULL for the last."""
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    local = df.withColumn("_next", F.lead(F.struct(*carry)).over(w))
    first = df.groupBy(*keys, chunk).agg(F.min_by(F.struct(*carry), F.struct(*order)).alias("_first"))
    wk = Window.partitionBy(*keys).orderBy(chunk)
    carried = first.select(*keys, chunk, F.lead("_first").over(wk).alias("_chunk_next"))
    joined = local.join(carried, [*keys, chunk])
    return joined.withColumn("_next", F.coalesce(F.col("_next"), F.col("_chunk_next"))).drop("_chunk_next")
