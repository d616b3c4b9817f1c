"""Course engagement: who starts and who completes videos and homework.

Distinct user counts of several conditions are taken in one scan: rows are
first reduced to one row per (group, uid) carrying a flag per condition, and
the flags are then summed per group. Each step is a partial/final aggregate,
so a heavy user is folded map-side before any shuffle, and the table is read
once instead of once per condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlog.operators.predicates import flag, is_completed_video, key_is, watched_seconds


def distinct_users_by(df: DataFrame, groups: list[str], conditions: dict[str, Column]) -> DataFrame:
    """Distinct ``uid`` per group for each named condition, in one pass.

    Only rows meeting some condition are read, so every group in the output
    has at least one count above zero.
    """
    any_cond = None
    for c in conditions.values():
        any_cond = c if any_cond is None else (any_cond | c)
    per_user = (
        df.where(any_cond)
        .groupBy(*groups, "uid")
        .agg(*[F.max(flag(c)).alias(name) for name, c in conditions.items()])
    )
    return per_user.groupBy(*groups).agg(*[F.sum(name).cast("bigint").alias(name) for name in conditions])


def filter_day(df: DataFrame, day: str) -> DataFrame:
    """Rows of one day partition; ``day`` is compared as text, so the partition is pruned."""
    return df.where(F.col("dt") == F.lit(day))


def filter_event(df: DataFrame, key: str) -> DataFrame:
    """Rows of one event key, matched exactly (case-sensitive, no trimming)."""
    return df.where(key_is(key))


def filter_completed_videos(df: DataFrame) -> DataFrame:
    """'endVideo' rows watched for at least the video length (all three values present)."""
    return df.where(is_completed_video())


def stack_daily_metrics(viewers: DataFrame, completers: DataFrame) -> DataFrame:
    """Viewer and completer counts stacked as (watch_video_count, complete_video_count, dt) rows.

    Each side is padded with 0 for the other metric; duplicates are kept.
    """
    a = viewers.select(F.col("viewers").alias("watch_video_count"), F.lit(0).cast("bigint").alias("complete_video_count"), "dt")
    b = completers.select(F.lit(0).cast("bigint").alias("watch_video_count"), F.col("completers").alias("complete_video_count"), "dt")
    return a.unionByName(b)


def merge_daily_metrics(stacked: DataFrame) -> DataFrame:
    """One row per day from stacked metric rows: the sums of both counts."""
    return stacked.groupBy("dt").agg(
        F.sum("watch_video_count").cast("bigint").alias("watch_video_count"),
        F.sum("complete_video_count").cast("bigint").alias("complete_video_count"),
    ).select("watch_video_count", "complete_video_count", "dt")


def daily_viewers(df: DataFrame) -> DataFrame:
    """dt, viewers: distinct users with a 'startVideo' row, per day partition."""
    return df.where(key_is("startVideo")).groupBy("dt").agg(F.countDistinct("uid").alias("viewers"))


def daily_completers(df: DataFrame) -> DataFrame:
    """dt, completers: distinct users with a completed video, per day partition."""
    return df.where(is_completed_video()).groupBy("dt").agg(F.countDistinct("uid").alias("completers"))


def course_study_counts(df: DataFrame) -> DataFrame:
    """watch_video_count, complete_video_count, dt for every day with either above 0.

    Equal to ``merge_daily_metrics(stack_daily_metrics(daily_viewers, daily_completers))``
    but reads the table once instead of twice.
    """
    videos = df.where(F.col("event_key").isin("startVideo", "endVideo"))
    counts = distinct_users_by(
        videos, ["dt"], {"watch_video_count": key_is("startVideo"), "complete_video_count": is_completed_video()}
    )
    return counts.select("watch_video_count", "complete_video_count", "dt")


def video_completion_rate_daily(df: DataFrame) -> DataFrame:
    """dt, viewers, completers, completion_rate (NULL when nobody started a video)."""
    counts = distinct_users_by(df, ["dt"], {"viewers": key_is("startVideo"), "completers": is_completed_video()})
    rate = F.when(F.col("viewers") > 0, F.col("completers") / F.col("viewers"))
    return counts.select("dt", "viewers", "completers", rate.alias("completion_rate"))


def course_report_by_channel(df: DataFrame) -> DataFrame:
    """dt, channel, viewers, completers; empty and NULL channels are their own groups."""
    counts = distinct_users_by(
        df, ["dt", "channel"], {"viewers": key_is("startVideo"), "completers": is_completed_video()}
    )
    return counts.select("dt", "channel", "viewers", "completers")


def homework_completion_daily(df: DataFrame) -> DataFrame:
    """dt, starters, completers of homework."""
    counts = distinct_users_by(
        df, ["dt"], {"starters": key_is("startHomework"), "completers": key_is("completeHomework")}
    )
    return counts.select("dt", "starters", "completers")


def video_engagement(df: DataFrame) -> DataFrame:
    """Per video_id > 0: viewers, completers, endings and the mean watched share.

    One scan: rows are folded to (video_id, uid) with flags, counts and the
    partial sums of watched share, then folded again per video.
    """
    is_end = key_is("endVideo")
    ratio_ok = is_end & F.col("video_length").isNotNull() & (F.col("video_length") > 0) & watched_seconds().isNotNull()
    ratio = F.when(ratio_ok, watched_seconds().cast("double") / F.col("video_length"))
    per_user = (
        df.where((key_is("startVideo") | is_end) & (F.col("video_id") > 0))
        .groupBy("video_id", "uid")
        .agg(
            F.max(flag(key_is("startVideo"))).alias("v"),
            F.max(flag(is_completed_video())).alias("c"),
            F.sum(flag(is_end)).alias("e"),
            F.sum(ratio).alias("rs"),
            F.count(ratio).alias("rn"),
        )
    )
    agg = per_user.groupBy("video_id").agg(
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("c").cast("bigint").alias("completers"),
        F.sum("e").cast("bigint").alias("endings"),
        F.sum("rs").alias("rs"),
        F.sum("rn").alias("rn"),
    )
    return agg.select(
        "video_id", "viewers", "completers", "endings",
        F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).alias("avg_watch_ratio"),
    )


def watch_ratio_histogram(df: DataFrame) -> DataFrame:
    """video_length, bucket (tenths of the length watched, 0..10), rows."""
    ok = (
        key_is("endVideo")
        & F.col("end_video_time").isNotNull()
        & F.col("start_video_time").isNotNull()
        & F.col("video_length").isNotNull()
        & (F.col("video_length") > 0)
    )
    tenths = F.floor((watched_seconds() * 10).cast("double") / F.col("video_length"))
    bucket = F.least(F.greatest(tenths, F.lit(0)), F.lit(10)).cast("int")
    return df.where(ok).groupBy("video_length", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def _watch_values(df: DataFrame) -> DataFrame:
    ok = key_is("endVideo") & F.col("end_video_time").isNotNull() & F.col("start_video_time").isNotNull()
    return df.where(ok).select("dt", watched_seconds().alias("v"))


def watch_time_percentiles(df: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """dt, n, p50, p90, p99: exact nearest-rank percentiles of watched seconds.

    pP is the smallest value v with at least P% of values <= v, i.e. the value
    at rank ceil(P*n/100), computed in integers. Values are first counted per
    (dt, value), so the cumulative window runs over distinct values per day,
    not over rows.
    """
    counts = _watch_values(df).groupBy("dt", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("dt").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        "dt", "v", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy("dt")).alias("n")
    )
    aggs = []
    for p in percents:
        rank = F.floor((F.col("n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("v"))).alias(f"p{p}"))
    return cum.groupBy("dt").agg(F.first("n").alias("n"), *aggs)


def approx_watch_time_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """dt, n, p50, p90, p99 from a mergeable quantile sketch (rank error about n/accuracy)."""
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    agg = _watch_values(df).groupBy("dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("dt", "n", *[F.get("q", i).alias(f"p{p}") for i, p in enumerate((50, 90, 99))])


def approx_distinct(column: str, lg_k: int = 14):
    """Distinct-count estimate from a HyperLogLog sketch with 2**lg_k buckets (about 0.8% error at 14).

    Sketches merge map-side, and ``hll_sketch_agg`` alone yields a storable
    sketch that ``hll_union_agg`` can combine later, e.g. daily into weekly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_daily_viewers(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """dt, viewers_estimate: approximate distinct viewers per day from a HyperLogLog sketch."""
    return df.where(key_is("startVideo")).groupBy("dt").agg(approx_distinct("uid", lg_k).alias("viewers_estimate"))


def top_watchers_daily(df: DataFrame, k: int = 10) -> DataFrame:
    """dt, rank, uid, watch_seconds: the k users who watched most each day (ties by uid).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task ships at most k rows per day.
    """
    ok = (
        key_is("endVideo")
        & F.col("end_video_time").isNotNull()
        & F.col("start_video_time").isNotNull()
        & (F.col("end_video_time") >= F.col("start_video_time"))
    )
    per_user = df.where(ok).groupBy("dt", "uid").agg(F.sum(watched_seconds()).alias("watch_seconds"))
    w = Window.partitionBy("dt").orderBy(F.col("watch_seconds").desc(), F.col("uid").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("dt", F.col("rank").cast("int"), "uid", F.col("watch_seconds").cast("bigint"))
