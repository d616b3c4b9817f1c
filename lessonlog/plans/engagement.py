"""Course engagement jobs over the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import engagement as ops
from lessonlog.plans.common import behavior

# A row of a completed video, in SQL; shared by the statements below.
_COMPLETED = (
    "event_key = 'endVideo' AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL "
    "AND video_length IS NOT NULL AND end_video_time - start_video_time >= video_length"
)

DAILY_VIEWERS_SQL = """
SELECT dt, CAST(count(DISTINCT uid) AS BIGINT) AS viewers
FROM user_behavior WHERE event_key = 'startVideo' GROUP BY dt
"""

DAILY_COMPLETERS_SQL = f"""
SELECT dt, CAST(count(DISTINCT uid) AS BIGINT) AS completers
FROM user_behavior WHERE {_COMPLETED} GROUP BY dt
"""

VIDEO_COMPLETION_RATE_DAILY_SQL = f"""
WITH c AS (
  SELECT dt, CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS viewers,
         CAST(count(DISTINCT uid) FILTER (WHERE {_COMPLETED}) AS BIGINT) AS completers
  FROM user_behavior WHERE event_key = 'startVideo' OR ({_COMPLETED}) GROUP BY dt)
SELECT dt, viewers, completers,
       CASE WHEN viewers > 0 THEN completers / viewers END AS completion_rate FROM c
"""

COURSE_REPORT_BY_CHANNEL_SQL = f"""
SELECT dt, channel,
       CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS viewers,
       CAST(count(DISTINCT uid) FILTER (WHERE {_COMPLETED}) AS BIGINT) AS completers
FROM user_behavior WHERE event_key = 'startVideo' OR ({_COMPLETED}) GROUP BY dt, channel
"""

HOMEWORK_COMPLETION_DAILY_SQL = """
SELECT dt,
       CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startHomework') AS BIGINT) AS starters,
       CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'completeHomework') AS BIGINT) AS completers
FROM user_behavior WHERE event_key IN ('startHomework', 'completeHomework') GROUP BY dt
"""

VIDEO_ENGAGEMENT_SQL = f"""
SELECT video_id,
       CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS viewers,
       CAST(count(DISTINCT uid) FILTER (WHERE {_COMPLETED}) AS BIGINT) AS completers,
       CAST(count(*) FILTER (WHERE event_key = 'endVideo') AS BIGINT) AS endings,
       avg(CAST(end_video_time - start_video_time AS DOUBLE) / video_length) FILTER (
         WHERE event_key = 'endVideo' AND video_length > 0
           AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL) AS avg_watch_ratio
FROM user_behavior WHERE event_key IN ('startVideo', 'endVideo') AND video_id > 0 GROUP BY video_id
"""

WATCH_RATIO_HISTOGRAM_SQL = """
SELECT video_length,
       CAST(least(greatest(floor(CAST((end_video_time - start_video_time) * 10 AS DOUBLE) / video_length), 0), 10) AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS rows
FROM user_behavior
WHERE event_key = 'endVideo' AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL
  AND video_length IS NOT NULL AND video_length > 0
GROUP BY ALL
"""

WATCH_TIME_PERCENTILES_SQL = """
WITH v AS (
  SELECT dt, end_video_time - start_video_time AS v FROM user_behavior
  WHERE event_key = 'endVideo' AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL),
r AS (SELECT dt, v, row_number() OVER (PARTITION BY dt ORDER BY v) AS rk, count(*) OVER (PARTITION BY dt) AS n FROM v)
SELECT dt, CAST(max(n) AS BIGINT) AS n,
       CAST(max(v) FILTER (WHERE rk = (n * 50 + 99) // 100) AS BIGINT) AS p50,
       CAST(max(v) FILTER (WHERE rk = (n * 90 + 99) // 100) AS BIGINT) AS p90,
       CAST(max(v) FILTER (WHERE rk = (n * 99 + 99) // 100) AS BIGINT) AS p99
FROM r GROUP BY dt
"""

TOP_WATCHERS_DAILY_SQL = """
WITH u AS (
  SELECT dt, uid, sum(end_video_time - start_video_time) AS watch_seconds FROM user_behavior
  WHERE event_key = 'endVideo' AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL
    AND end_video_time >= start_video_time
  GROUP BY dt, uid),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY watch_seconds DESC, uid ASC) AS rank FROM u)
SELECT dt, CAST(rank AS INTEGER) AS rank, uid, CAST(watch_seconds AS BIGINT) AS watch_seconds FROM r WHERE rank <= 10
"""


def daily_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users who started a video, for every day partition."""
    return ops.daily_viewers(behavior(spark, base_dir))


def daily_completers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users who completed a video, for every day partition."""
    return ops.daily_completers(behavior(spark, base_dir))


def video_completion_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of video viewers who also completed a video, per day."""
    return ops.video_completion_rate_daily(behavior(spark, base_dir))


def course_report_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily course report split by acquisition channel."""
    return ops.course_report_by_channel(behavior(spark, base_dir))


def homework_completion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who started and who completed homework, per day."""
    return ops.homework_completion_daily(behavior(spark, base_dir))


def video_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, completers, endings and average watched share per video."""
    return ops.video_engagement(behavior(spark, base_dir))


def watch_ratio_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where viewers stop watching: watched share of the video length in tenths."""
    return ops.watch_ratio_histogram(behavior(spark, base_dir))


def watch_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles (50, 90, 99) of watched seconds per day."""
    return ops.watch_time_percentiles(behavior(spark, base_dir))


def approx_watch_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of watched seconds per day."""
    return ops.approx_watch_time_quantiles(behavior(spark, base_dir))


def approx_daily_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct video viewers per day."""
    return ops.approx_daily_viewers(behavior(spark, base_dir))


def top_watchers_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users who watched the most video seconds each day."""
    return ops.top_watchers_daily(behavior(spark, base_dir), k)
