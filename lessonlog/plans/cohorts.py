"""Mock behaviour logs expanded from cohort specifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.operators.cohorts import event_line, expand_cohorts as expand
from lessonlog.sources.tables import read_table, work_dir

_EXPANDED = """
WITH e AS (
  SELECT c.*, u.uid, s.step_no, c.steps[s.step_no] AS event_key,
    CAST(epoch(c.event_day) AS BIGINT) AS t0
  FROM cohort_specs c, range(c.first_uid, c.first_uid + c.users) u(uid),
       (SELECT unnest(range(1, 9)) AS step_no) s
  WHERE s.step_no <= len(c.steps)),
x AS (
  SELECT uid, CAST(uid AS VARCHAR) AS username, gender, CAST(user_level AS INTEGER) AS user_level, 0 AS user_flag,
    os, channel, network, ip, phone_prefix || CAST(uid AS VARCHAR) AS phone,
    CAST(CASE WHEN event_key IN ('startVideo', 'endVideo', 'startHomework', 'completeHomework') THEN 1 ELSE 0 END AS BIGINT) AS video_id,
    CAST(CASE WHEN event_key IN ('startVideo', 'endVideo') THEN video_length ELSE 0 END AS BIGINT) AS video_length,
    CAST(CASE WHEN event_key IN ('startVideo', 'endVideo') THEN t0 ELSE 0 END AS BIGINT) AS start_video_time,
    CAST(CASE WHEN event_key = 'endVideo' THEN t0 + watch_seconds ELSE 0 END AS BIGINT) AS end_video_time,
    app_version, event_key, t0 AS event_time, strftime(event_day, '%Y%m%d') AS dt, cohort, CAST(step_no AS INTEGER) AS step_no
  FROM e)
"""

EXPAND_COHORTS_SQL = _EXPANDED + "SELECT * FROM x"

WRITE_COHORT_LOGS_SQL = _EXPANDED + """
SELECT cohort, dt, concat_ws(chr(9), uid, username, gender, user_level, user_flag, os, channel, network, ip, phone,
  video_id, video_length, start_video_time, end_video_time, app_version, event_key, event_time) AS line
FROM x
"""


def expand_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mock event per cohort user and step."""
    return expand(read_table(spark, base_dir, "cohort_specs"))


def write_cohort_log_files(events: DataFrame, path: str) -> None:
    """Write expanded events as raw log text, one folder per cohort and day."""
    lines = event_line(events).select("line", "cohort", "dt").hint("rebalance", "cohort", "dt")
    lines.write.mode("errorifexists").partitionBy("cohort", "dt").option(
        "lineSep", "\n"
    ).text(path)


def write_cohort_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expanded cohorts written as raw log text per cohort and day, read back."""
    out = work_dir(spark, "cohort_logs")
    write_cohort_log_files(expand(read_table(spark, base_dir, "cohort_specs")), out)
    back = spark.read.schema("value STRING, cohort STRING, dt STRING").option("lineSep", "\n").text(out)
    return back.select("cohort", "dt", F.col("value").alias("line"))
