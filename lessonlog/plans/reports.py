"""The daily course report: distinct video starters and completers, written per day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.functions.dates import parse_day
from lessonlog.operators.engagement import course_study_counts
from lessonlog.plans.common import behavior
from lessonlog.sources.tables import work_dir
from lessonlog.sources.warehouse import empty_partitions, replace_table, write_day_partitions

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("watch_video_count", T.LongType(), True),
        T.StructField("complete_video_count", T.LongType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)

#: Folder of the day reports under a report root, one partition ``dt=<day>`` each.
REPORT_TABLE = "app_course_study_analysis"


def check_day(day: str) -> str:
    """Return ``day`` if it is a real calendar date written yyyyMMdd, else raise ValueError."""
    if not isinstance(day, str) or len(day) != 8 or not day.isascii() or not day.isdigit():
        raise ValueError(f"day must be a yyyyMMdd date, got {day!r}")
    try:
        _dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as e:
        raise ValueError(f"day must be a real calendar date, got {day!r}") from e
    return day


def report_table(report_root: str) -> str:
    """Where the reports of all days lie under ``report_root``."""
    return f"{report_root.rstrip('/')}/{REPORT_TABLE}"


def write_course_report(events: DataFrame, day: str, report_root: str) -> str:
    """Compute one day's report from behaviour rows and replace that day's report table.

    The day is validated before anything is read or written. Rows are read
    with ``dt = day`` as a string literal, so only that partition is scanned.
    """
    check_day(day)
    report = course_study_counts(events.where(F.col("dt") == F.lit(day)))
    path = f"{report_table(report_root)}/dt={day}"
    replace_table(report.drop("dt"), path)
    return path


def write_reports(counts: DataFrame, days: DataFrame, report_root: str) -> None:
    """Write a report per day from ``counts``, and an empty one for the other ``days`` (a column dt)."""
    counts = counts.persist()
    try:
        write_day_partitions(counts, report_table(report_root))
        silent = days.distinct().join(counts.select("dt"), "dt", "left_anti").collect()
        empty_partitions(counts.drop("dt"), report_table(report_root), "dt", [r.dt for r in silent])
    finally:
        counts.unpersist()


def latest_day(spark: SparkSession, base_dir: str) -> str:
    """The newest real yyyyMMdd day partition of the behaviour table."""
    df = behavior(spark, base_dir)
    return df.select(F.max(F.when(parse_day(F.col("dt")).isNotNull(), F.col("dt")))).first()[0]


def course_study_report(spark: SparkSession, base_dir: str, day: str | None = None, report_root: str | None = None) -> DataFrame:
    """One day's course report, written to that day's report table and read back.

    Without ``day`` the newest day partition is reported.
    """
    day = day if day is not None else latest_day(spark, base_dir)
    root = report_root or work_dir(spark, "course_report")
    path = write_course_report(behavior(spark, base_dir), day, root)
    return spark.read.schema(REPORT_SCHEMA).option("basePath", report_table(root)).parquet(path)


def course_study_backfill(spark: SparkSession, base_dir: str, report_root: str | None = None) -> DataFrame:
    """Course reports of every day in the table at once, each replacing that day's report.

    A day without video events gets an empty report, as the daily job gives
    it. Reports of days that the table lacks stay.
    """
    root = report_root or work_dir(spark, "course_backfill")
    events = behavior(spark, base_dir)
    counts = course_study_counts(events)
    write_reports(counts, events.where(parse_day(F.col("dt")).isNotNull()).select("dt"), root)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_table(root)).select(*REPORT_SCHEMA.names)


_COMPLETED = (
    "event_key = 'endVideo' AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL "
    "AND video_length IS NOT NULL AND end_video_time - start_video_time >= video_length"
)

COURSE_STUDY_BACKFILL_SQL = f"""
SELECT CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS watch_video_count,
       CAST(count(DISTINCT uid) FILTER (WHERE {_COMPLETED}) AS BIGINT) AS complete_video_count,
       dt
FROM user_behavior WHERE event_key = 'startVideo' OR ({_COMPLETED}) GROUP BY dt
"""

# The report of the newest real day partition, as the job reports it without a day.
COURSE_STUDY_REPORT_SQL = f"""
WITH d AS (SELECT max(dt) AS day FROM user_behavior WHERE strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt)
SELECT CAST(count(DISTINCT uid) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS watch_video_count,
       CAST(count(DISTINCT uid) FILTER (WHERE {_COMPLETED}) AS BIGINT) AS complete_video_count,
       dt
FROM user_behavior, d WHERE dt = d.day AND (event_key = 'startVideo' OR ({_COMPLETED})) GROUP BY dt
"""


STACK_DAILY_METRICS_SQL = f"""
SELECT CAST(count(DISTINCT uid) AS BIGINT) AS watch_video_count, CAST(0 AS BIGINT) AS complete_video_count, dt
FROM user_behavior WHERE event_key = 'startVideo' GROUP BY dt
UNION ALL
SELECT CAST(0 AS BIGINT), CAST(count(DISTINCT uid) AS BIGINT), dt FROM user_behavior WHERE {_COMPLETED} GROUP BY dt
"""

MERGE_DAILY_METRICS_SQL = COURSE_STUDY_BACKFILL_SQL


def stack_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily viewers and daily completers stacked as report rows, each padded with 0."""
    from lessonlog.operators import engagement as ops

    df = behavior(spark, base_dir)
    return ops.stack_daily_metrics(ops.daily_viewers(df), ops.daily_completers(df))


def merge_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacked daily metrics folded into one report row per day (two scans of the table)."""
    from lessonlog.operators import engagement as ops

    return ops.merge_daily_metrics(stack_daily_metrics(spark, base_dir))
