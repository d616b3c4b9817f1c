"""IP geography: placing addresses in regions with a bucketed range join.

Ranges are inclusive ``[ip_start, ip_end]`` per language. Each range gets one
row per /16 block (``ip >> 16``) it touches, so an address meets only the
ranges of its own block through an equi-join on the block, followed by the
``between`` test. Without the block key Spark could only plan a nested-loop
join.

Disjoint ranges of one language touch at most ``ranges + 65536`` blocks in
total, which bounds the range side. It is broadcast when that count, measured
before planning, is below ``broadcast_rows``; otherwise both sides are
shuffled on the block key (AQE splits a hot block).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlog.functions.ipv4 import ipv4_number
from lessonlog.schema import UNKNOWN_REGION

IPV4_MAX = 4294967295
BROADCAST_ROWS = 2_000_000


def _block(c: Column) -> Column:
    """The /16 block of a number, clamped into IPv4."""
    return F.shiftright(F.least(F.greatest(c, F.lit(0)), F.lit(IPV4_MAX)), 16)


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches): lang, ip_start, ip_end, region, block."""
    blocks = F.sequence(_block(F.col("ip_start")), _block(F.col("ip_end")))
    return ranges.where(F.col("ip_start") <= F.col("ip_end")).select(
        "lang", "ip_start", "ip_end", "region", F.explode(blocks).alias("block")
    )


def validate_ip_ranges(ranges: DataFrame) -> DataFrame:
    """lang, ip_start, ip_end, problem: 'inverted', 'outside' and 'overlap' findings.

    Two ranges share an address only if they share the /16 block of that
    address, so overlaps are found per (lang, block): in start order, a range
    overlaps an earlier one when it starts at or before the largest earlier
    end, and a later one when the next start is at or before its own end. No
    pairs are formed and every block is checked in its own task.
    """
    inverted = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        "lang", "ip_start", "ip_end", F.lit("inverted").alias("problem")
    )
    outside = ranges.where((F.col("ip_start") < 0) | (F.col("ip_end") > IPV4_MAX)).select(
        "lang", "ip_start", "ip_end", F.lit("outside").alias("problem")
    )
    blocks = range_blocks(ranges.dropDuplicates(["lang", "ip_start", "ip_end"]))
    w = Window.partitionBy("lang", "block").orderBy("ip_start", "ip_end")
    prev_end = F.max("ip_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("ip_start").over(w)
    marked = blocks.select(
        "lang", "ip_start", "ip_end",
        (F.coalesce(prev_end >= F.col("ip_start"), F.lit(False)) | F.coalesce(next_start <= F.col("ip_end"), F.lit(False))).alias("_o"),
    )
    flagged = marked.where("_o")
    overlap = flagged.select("lang", "ip_start", "ip_end", F.lit("overlap").alias("problem")).distinct()
    return inverted.unionByName(outside).unionByName(overlap)


class OverlappingRangesError(ValueError):
    """Raised when ranges of one language overlap, which would place an address twice."""


class RangeBlocks(NamedTuple):
    """Range blocks of one language that were found free of overlaps, and their number."""

    blocks: DataFrame
    rows: int


def checked_range_blocks(ranges: DataFrame, lang: str = "CN") -> RangeBlocks:
    """Blocks of one language's ranges and their row count; fails on overlapping ranges.

    One small job over the range table measures the block rows and counts
    overlaps at once.
    """
    # An exact repeated row is the same range; only different rows can overlap.
    of_lang = ranges.where(F.col("lang") == lang).dropDuplicates(["ip_start", "ip_end", "region"])
    blocks = range_blocks(of_lang)
    w = Window.partitionBy("block").orderBy("ip_start", "ip_end")
    prev_end = F.max("ip_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    stats = blocks.select(F.coalesce(prev_end >= F.col("ip_start"), F.lit(False)).alias("o")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("o").cast("int")).alias("overlaps")
    ).first()
    if stats["overlaps"]:
        raise OverlappingRangesError(f"{stats['overlaps']} overlapping IP ranges for lang {lang!r}")
    return RangeBlocks(blocks.select("block", "ip_start", "ip_end", "region"), int(stats["rows"]))


def with_region(
    df: DataFrame,
    ranges: DataFrame | RangeBlocks,
    ip: Column | str = "ip",
    lang: str = "CN",
    out: str = "region",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add the region of the address in ``ip`` (or '未知'); exactly one output row per input row.

    The address is parsed as strict dotted IPv4; anything else, an address in
    a gap, and NULL give '未知'. Works on batch and streaming DataFrames (a
    stream-static join). Callers that place many batches check the ranges once
    and pass the ``RangeBlocks``, whose language then holds.
    """
    blocks, rows = ranges if isinstance(ranges, RangeBlocks) else checked_range_blocks(ranges, lang)
    ip_col = F.col(ip) if isinstance(ip, str) else ip
    left = df.withColumn("_ipn", ipv4_number(ip_col)).withColumn("_blk", F.shiftright(F.col("_ipn"), 16))
    right = blocks.select(
        F.col("block").alias("_blk"), F.col("ip_start").alias("_s"), F.col("ip_end").alias("_e"),
        F.col("region").alias("_region"),
    )
    if rows <= broadcast_rows:
        right = F.broadcast(right)
    cond = (left["_blk"] == right["_blk"]) & left["_ipn"].between(right["_s"], right["_e"])
    joined = left.join(right, cond, "left")
    keep = [left[c] for c in df.columns]
    return joined.select(*keep, F.coalesce(right["_region"], F.lit(UNKNOWN_REGION)).alias(out))


def lookup_region(df: DataFrame, ranges: DataFrame, lang: str = "CN") -> DataFrame:
    """uid, event_key, event_time, ip, dt, region for every behaviour row."""
    slim = df.select("uid", "event_key", "event_time", "ip", "dt")
    return with_region(slim, ranges, "ip", lang)


def region_activity_daily(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """dt, region, active_users, events, with the region taken per row."""
    placed = with_region(df.select("dt", "uid", "ip"), ranges)
    return placed.groupBy("dt", "region").agg(F.countDistinct("uid").alias("active_users"), F.count(F.lit(1)).alias("events"))


def unknown_region_share_daily(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """dt, events, bad_ip, unplaced, unknown_share: how much traffic the lookup cannot place."""
    placed = with_region(df.select("dt", "ip"), ranges).withColumn("_ok", ipv4_number(F.col("ip")).isNotNull())
    unknown = F.col("region") == UNKNOWN_REGION
    agg = placed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(~F.col("_ok"), 1).otherwise(0)).cast("bigint").alias("bad_ip"),
        F.sum(F.when(F.col("_ok") & unknown, 1).otherwise(0)).cast("bigint").alias("unplaced"),
    )
    return agg.withColumn("unknown_share", (F.col("bad_ip") + F.col("unplaced")) / F.col("events"))


def order_conversion_by_region(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """region, visitors (order page), buyers (completed order), conversion."""
    from lessonlog.operators.engagement import distinct_users_by
    from lessonlog.operators.predicates import key_is

    rows = df.where(F.col("event_key").isin("enterOrderPage", "completeOrder")).select("uid", "ip", "event_key")
    placed = with_region(rows, ranges)
    counts = distinct_users_by(placed, ["region"], {"visitors": key_is("enterOrderPage"), "buyers": key_is("completeOrder")})
    conv = F.when(F.col("visitors") > 0, F.col("buyers") / F.col("visitors"))
    return counts.select("region", "visitors", "buyers", conv.alias("conversion"))


def approx_users_by_region(df: DataFrame, ranges: DataFrame, lg_k: int = 14) -> DataFrame:
    """region, users_estimate: approximate distinct users per region from a HyperLogLog sketch."""
    from lessonlog.operators.engagement import approx_distinct

    placed = with_region(df.select("uid", "ip"), ranges)
    return placed.groupBy("region").agg(approx_distinct("uid", lg_k).alias("users_estimate"))
