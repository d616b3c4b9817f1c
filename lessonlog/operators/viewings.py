"""Who watches at the same time: viewings as time spans, merged and counted.

A viewing runs from its start up to, but not including, its end. Overlapping
viewings are merged per viewer first, so counting open spans counts viewers.
The count at any moment is a running total of +1 at each start and -1 at each
end, taken per hour and carried over, so neither a busy day nor a heavy account
is the work of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.dates import MAX_SECONDS, utc_day
from lessonlog.operators.predicates import key_is
from lessonlog.operators.sequences import with_greatest_before, with_next, with_running_total


def viewings(events: DataFrame) -> DataFrame:
    """uid, video_id, start, end: each different finished viewing of the behaviour rows once."""
    start, end = F.col("start_video_time"), F.col("end_video_time")
    ended = events.where(key_is("endVideo") & (start > 0) & (start < end) & (end <= MAX_SECONDS))
    return ended.select("uid", "video_id", start.alias("start"), end.alias("end")).distinct()


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The union of the spans (start, end) of each key as boundary rows: keys, at, step (+1 where it begins, -1 where it ends).

    Spans that touch make one. A boundary is found at each span that begins
    after all earlier ones have ended, so no list of spans is built.
    """
    spans = spans.groupBy(*keys, "start").agg(F.max("end").alias("end")).withColumn("_hour", F.floor(F.col("start") / 3600))
    seen = with_greatest_before(spans, keys, ["start"], "end", "_hour", "_reach")
    begins = seen.where(F.col("_reach").isNull() | (F.col("_reach") < F.col("start")))
    last = spans.groupBy(*keys).agg(F.max("end").alias("_reach"))
    # A union ends where the next one begins to be looked for: at the reach before it, and at the last reach of all.
    return (
        begins.select(*keys, F.col("start").alias("at"), F.lit(1).alias("step"))
        .unionByName(begins.where("_reach IS NOT NULL").select(*keys, F.col("_reach").alias("at"), F.lit(-1).alias("step")))
        .unionByName(last.select(*keys, F.col("_reach").alias("at"), F.lit(-1).alias("step")))
    )


def running_counts(boundaries: DataFrame, keys: list[str]) -> DataFrame:
    """keys, at, open: how many spans are open from each second on at which that may change."""
    steps = boundaries.groupBy(*keys, "at").agg(F.sum("step").alias("_step")).withColumn("_hour", F.floor(F.col("at") / 3600))
    return with_running_total(steps, keys, "at", "_step", "_hour", "open").select(*keys, "at", "open")


def peak_concurrent_viewers(events: DataFrame) -> DataFrame:
    """day, peak_viewers, peak_time: the most users watching in one second, and the first such second.

    There is a row for every UTC day on which a viewing starts; those that
    began on earlier days count as long as they last.
    """
    spans = viewings(events)
    midnight = F.col("start") - F.pmod(F.col("start"), F.lit(86400))
    # Each day with a start gets a boundary at midnight that changes nothing, for what lasts from the day before.
    midnights = spans.select(midnight.alias("at")).distinct().withColumn("step", F.lit(0))
    boundaries = merged_spans(spans, ["uid"]).select("at", "step").unionByName(midnights)
    counts = running_counts(boundaries, [])
    days = midnights.select(utc_day(F.col("at")).alias("day"))
    best = F.max(F.struct(F.col("open").alias("viewers"), (-F.col("at")).alias("before"))).alias("best")
    peaks = counts.groupBy(utc_day(F.col("at")).alias("day")).agg(best).join(days, "day")
    return peaks.select("day", F.col("best.viewers").alias("peak_viewers"), (-F.col("best.before")).alias("peak_time"))


def simultaneous_viewings(events: DataFrame) -> DataFrame:
    """uid, overlap_seconds, most_videos, first_overlap of the accounts that play several videos at once.

    Viewings of one video count once where they overlap.
    """
    boundaries = merged_spans(viewings(events).where("video_id > 0"), ["uid", "video_id"])
    counts = running_counts(boundaries, ["uid"]).withColumn("_hour", F.floor(F.col("at") / 3600))
    until = with_next(counts, ["uid"], ["at"], ["at"], "_hour")
    several = until.where("open >= 2")
    return several.groupBy("uid").agg(
        F.sum(F.col("_next.at") - F.col("at")).alias("overlap_seconds"),
        F.max("open").alias("most_videos"),
        F.min("at").alias("first_overlap"),
    )
