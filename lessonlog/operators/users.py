"""Per-user views: profiles, attribute history, sessions and journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.dates import day_number, utc_day
from lessonlog.operators.predicates import is_completed_video, key_is
from lessonlog.operators.sequences import with_greatest_before, with_next, with_previous, with_running_last

HOUR = 3600


def _distinct(value: Column) -> Column:
    return F.size(F.collect_set(value)).cast("bigint")


def user_activity_summary(df: DataFrame) -> DataFrame:
    """One profile row per uid: first/last event time, events, active days, videos, orders.

    Days and videos are gathered as sets, which fold map-side and hold no more
    than the calendar and the catalogue; distinct counts would copy every row.
    """
    return df.groupBy("uid").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        _distinct(F.col("dt")).alias("active_days"),
        _distinct(F.when(key_is("startVideo"), F.col("video_id"))).alias("videos_started"),
        _distinct(F.when(is_completed_video(), F.col("video_id"))).alias("videos_completed"),
        F.sum(F.when(key_is("completeOrder"), 1).otherwise(0)).cast("bigint").alias("orders"),
    )


PROFILE_ORDER = ["event_time", "dt", "app_version", "channel", "os", "network", "ip", "phone", "username", "gender", "user_level"]


def user_profile_latest(df: DataFrame) -> DataFrame:
    """Attributes of each user's most recent row (ties broken by dt, then the attributes).

    A ``max`` over a struct is an ordinary aggregate, folded map-side, so a
    heavy user costs one row per task before the shuffle. Struct ordering puts
    NULL lowest and compares text by code point.
    """
    latest = df.groupBy("uid").agg(F.max(F.struct(*PROFILE_ORDER)).alias("_r"))
    cols = ["username", "gender", "user_level", "os", "channel", "network", "ip", "phone", "app_version"]
    return latest.select("uid", *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.event_time").alias("last_event_time"))


def user_attribute_history(df: DataFrame, chunk_seconds: int = HOUR) -> DataFrame:
    """uid, app_version, channel, valid_from, valid_to: runs of equal (app_version, channel).

    Rows are ordered by event_time, then app_version and channel. A run starts
    where the pair differs from the previous row (NULL equal to NULL); a run is
    valid until the next run starts.
    """
    rows = df.where(F.col("event_time").isNotNull()).select("uid", "event_time", "app_version", "channel")
    rows = rows.distinct().withColumn("_chunk", F.floor(F.col("event_time") / chunk_seconds))
    order = ["event_time", "app_version", "channel"]
    prev = with_previous(rows, ["uid"], order, ["app_version", "channel"], "_chunk")
    same = prev["_prev.app_version"].eqNullSafe(F.col("app_version")) & prev["_prev.channel"].eqNullSafe(F.col("channel"))
    starts = prev.where(F.col("_prev").isNull() | ~same).select("uid", *order, "_chunk")
    nxt = with_next(starts, ["uid"], order, ["event_time"], "_chunk")
    return nxt.select(
        "uid", "app_version", "channel", F.col("event_time").alias("valid_from"),
        F.col("_next.event_time").alias("valid_to"),
    )


def user_sessions(df: DataFrame, gap: int = 1800, chunk_seconds: int = HOUR) -> DataFrame:
    """uid, session_start, session_end, events, distinct_keys for sessions split by ``gap`` seconds idle."""
    # Copies are counted before the join, so a burst of repeated rows is one row.
    rows = df.where(F.col("event_time").isNotNull()).groupBy("uid", "event_time", "event_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return sessions_of(rows, gap, chunk_seconds).groupBy("uid", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.sum("_n").alias("events"),
        F.countDistinct("event_key").alias("distinct_keys"),
    )


def sessions_of(rows: DataFrame, gap: int = 1800, chunk_seconds: int = HOUR) -> DataFrame:
    """Add ``session_start`` to rows of (uid, event_time): a session starts after more than ``gap`` s idle."""
    times = rows.select("uid", "event_time").distinct().withColumn("_chunk", F.floor(F.col("event_time") / chunk_seconds))
    prev = with_previous(times, ["uid"], ["event_time"], ["event_time"], "_chunk")
    is_start = F.col("_prev").isNull() | (F.col("event_time") - F.col("_prev.event_time") > gap)
    marked = prev.withColumn("_start", F.when(is_start, F.col("event_time")))
    starts = with_running_last(marked, ["uid"], ["event_time"], "_start", "_chunk", "session_start")
    return rows.join(starts.select("uid", "event_time", "session_start"), ["uid", "event_time"])


def merge_sessions(parts: DataFrame, gap: int = 1800, chunk_seconds: int = HOUR) -> DataFrame:
    """uid, session_start, session_end, events: sessions joined from parts (the same columns) in which they were found.

    Parts no more than ``gap`` seconds apart are one session. However events
    are dealt out over parts, the result equals the sessions of all events.
    """
    parts = parts.groupBy("uid", "session_start").agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
    parts = parts.withColumn("_chunk", F.floor(F.col("session_start") / chunk_seconds))
    seen = with_greatest_before(parts, ["uid"], ["session_start"], "session_end", "_chunk", "_reach")
    is_start = F.col("_reach").isNull() | (F.col("session_start") - F.col("_reach") > gap)
    marked = seen.withColumn("_start", F.when(is_start, F.col("session_start")))
    whole = with_running_last(marked, ["uid"], ["session_start"], "_start", "_chunk", "_first")
    return whole.groupBy("uid", F.col("_first").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    """day, sessions, users, avg_session_seconds, avg_events: sessions by UTC day of their start."""
    return sessions.groupBy(utc_day(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("uid").alias("users"),
        F.avg(F.col("session_end") - F.col("session_start")).alias("avg_session_seconds"),
        F.avg("events").alias("avg_events"),
    )


def user_journey_paths(df: DataFrame, chunk_seconds: int = HOUR) -> DataFrame:
    """path, journeys: the ordered event keys of each (uid, UTC day), consecutive repeats collapsed.

    Rows equal in (uid, time, key) collapse into one step whatever their other
    columns, so the steps are distinct (uid, day, time, key). Paths are built
    per hour of a day and the hourly pieces joined, so no group gathers more
    than one hour of one user's steps before the final concatenation.
    """
    steps = df.where(F.col("event_time").isNotNull() & F.col("event_key").isNotNull()).select(
        "uid", day_number(F.col("event_time")).alias("day"), "event_time", "event_key"
    ).distinct()
    steps = steps.withColumn("_chunk", F.floor(F.col("event_time") / chunk_seconds))
    prev = with_previous(steps, ["uid", "day"], ["event_time", "event_key"], ["event_key"], "_chunk")
    kept = prev.where(F.col("_prev").isNull() | (F.col("_prev.event_key") != F.col("event_key")))
    pieces = kept.groupBy("uid", "day", "_chunk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("event_time", "event_key"))), lambda s: s["event_key"]), ">").alias("piece")
    )
    paths = pieces.groupBy("uid", "day").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "piece"))), lambda s: s["piece"]), ">").alias("path")
    )
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("journeys"))
