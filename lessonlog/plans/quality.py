"""Data quality jobs over the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.operators import quality as ops
from lessonlog.plans.common import behavior

_IPV4_OK = (
    "(regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') "
    "AND try_cast(split_part(ip, '.', 1) AS INTEGER) <= 255 AND try_cast(split_part(ip, '.', 2) AS INTEGER) <= 255 "
    "AND try_cast(split_part(ip, '.', 3) AS INTEGER) <= 255 AND try_cast(split_part(ip, '.', 4) AS INTEGER) <= 255)"
)

DEDUP_BEHAVIOR_EVENTS_SQL = "SELECT DISTINCT * FROM user_behavior"

DUPLICATE_EVENT_REPORT_SQL = """
WITH t AS (SELECT dt, count(*) AS total_rows FROM user_behavior GROUP BY dt),
d AS (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM user_behavior) GROUP BY dt)
SELECT dt, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(total_rows - distinct_rows AS BIGINT) AS repeated_rows FROM t JOIN d USING (dt)
"""

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT dt, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_event_time,
  CAST(count(*) FILTER (WHERE video_length IS NULL OR start_video_time IS NULL OR end_video_time IS NULL) AS BIGINT) AS null_video_fields,
  CAST(count(*) FILTER (WHERE event_key IS NULL OR event_key NOT IN ('registerAccount', 'startApp', 'startVideo',
    'endVideo', 'startHomework', 'completeHomework', 'enterOrderPage', 'completeOrder')) AS BIGINT) AS bad_event_key,
  CAST(count(*) FILTER (WHERE ip IS NULL OR NOT {_IPV4_OK}) AS BIGINT) AS bad_ip,
  CAST(count(*) FILTER (WHERE phone IS NULL OR NOT regexp_full_match(phone, '[0-9]{{11}}')) AS BIGINT) AS bad_phone,
  CAST(count(*) FILTER (WHERE username IS NULL OR username IN ('', 'Null')) AS BIGINT) AS missing_username,
  CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND
    strftime(DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER), '%Y%m%d') <> dt) AS BIGINT) AS late_rows
FROM user_behavior GROUP BY dt
"""

LATE_EVENT_REPORT_SQL = """
WITH r AS (
  SELECT dt, CAST(CAST(try_strptime(dt, '%Y%m%d') AS DATE) - (DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER)) AS INTEGER) AS lag_days
  FROM user_behavior
  WHERE event_time IS NOT NULL AND strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt)
SELECT dt, lag_days, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY dt, lag_days
"""


def dedup_behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour table without exact repeated rows."""
    return ops.dedup_behavior_events(behavior(spark, base_dir))


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated rows per day partition."""
    return ops.duplicate_event_report(behavior(spark, base_dir))


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day counts of malformed and late rows."""
    return ops.data_quality_summary(behavior(spark, base_dir))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per load day and lag in days behind the event's UTC day."""
    return ops.late_event_report(behavior(spark, base_dir))


def sampled_events_by_key(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of behaviour rows, the same fraction for every event key.

    Each row's draw hashes the seed with the row's file, by its path inside the
    table, and index in the file, so the sample does not depend on how the
    scan is split.
    """
    df = behavior(spark, base_dir)
    ided = df.select(
        "*",
        F.substring_index("_metadata.file_path", "user_behavior.parquet", -1).alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return ops.sampled_events_by_key(ided, fraction, seed, ["_file", "_row"]).drop("_file", "_row")
