"""The nightly run: from the raw log of a day to its partition, its rejected lines and its course report.

A log file belongs to the day that names its folder (``logs/2026-03-15/app.log``),
whatever times its lines hold. A run replaces everything that belongs to its
days and nothing else, so it can be repeated, run late or run out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.functions.dates import day_text, parse_day
from lessonlog.operators.engagement import course_study_counts
from lessonlog.operators.records import rejection_reason
from lessonlog.plans.common import log_lines
from lessonlog.plans.logs import LOADED_SCHEMA, cleaned_events
from lessonlog.plans.reports import REPORT_SCHEMA, check_day, report_table, write_reports
from lessonlog.sources.tables import work_dir
from lessonlog.sources.warehouse import read_back, replace_partitions

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

#: DuckDB statement of the run's summary, over ``behavior_log_lines``.
DAILY_LOG_RUN_SQL = r"""
WITH split AS (
  SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f,
    strftime(try_strptime(regexp_extract(log_file, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '%Y-%m-%d'), '%Y%m%d') AS dt
  FROM behavior_log_lines
),
typed AS (
  SELECT dt, dt IS NOT NULL AND len(f) = 17 AS good, f[16] AS event_key,
    [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN [f[1], f[12], f[13], f[14]]] AS n
  FROM split
)
SELECT dt, count(*) AS lines, count(*) FILTER (WHERE good) AS loaded, count(*) FILTER (WHERE good IS NOT TRUE) AS rejected,
  count(DISTINCT n[1]) FILTER (WHERE good AND event_key = 'startVideo') AS watch_video_count,
  count(DISTINCT n[1]) FILTER (WHERE good AND event_key = 'endVideo' AND n[4] - n[3] >= n[2]) AS complete_video_count
FROM typed GROUP BY dt
"""


def log_day(log_file: Column) -> Column:
    """The day (yyyyMMdd) that names the folder of a log file as yyyy-MM-dd; NULL if none does."""
    folder = F.regexp_extract(log_file, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return day_text(parse_day(folder, "yyyy-MM-dd"))


def run_days(lines: DataFrame, root: str, day: str | None = None) -> None:
    """Load log lines (value, log_file, line_no) by log day and renew the reports of these days.

    Under ``root``, ``user_behavior`` gets the cleaned, typed events and
    ``rejected`` all other lines with the reason, both partitioned by log day;
    the course reports lie beside them. With ``day`` (yyyyMMdd) only the log of
    that day is run, otherwise that of every day in ``lines``. Whatever an
    earlier run left for such a day is replaced, also when nothing is left to
    put in its place. A run that breaks off is completed by running it again.
    """
    spark = lines.sparkSession
    lines = lines.select("value", "log_file", "line_no", log_day(F.col("log_file")).alias("log_day"))
    if day is not None:
        lines = lines.where(F.col("log_day") == check_day(day))
    days = lines.select(F.col("log_day").alias("dt")).distinct()
    if day is not None:
        days = spark.createDataFrame([(day,)], "dt string")
    events = cleaned_events(lines.where("log_day IS NOT NULL")).withColumn("dt", log_day(F.col("log_file")))
    table = f"{root}/user_behavior"
    replace_partitions(events.select(*LOADED_SCHEMA.names), table, days)
    reason = F.coalesce(rejection_reason(F.col("value")), F.when(F.col("log_day").isNull(), F.lit("no_log_day")))
    rejected = lines.select("log_file", "line_no", "value", reason.alias("reason"), F.col("log_day").alias("dt"))
    replace_partitions(rejected.where("reason IS NOT NULL"), f"{root}/rejected", days)
    known = days.where("dt IS NOT NULL")
    loaded = read_back(spark, table, LOADED_SCHEMA).where("uid IS NOT NULL").join(F.broadcast(known), "dt", "left_semi")
    write_reports(course_study_counts(loaded), known, root)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the runs under ``root`` hold for each log day: lines loaded and rejected, and the course report."""
    count = lambda name, schema: read_back(spark, f"{root}/{name}", schema).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    loaded = count("user_behavior", LOADED_SCHEMA).select("dt", F.col("n").alias("loaded"), F.lit(0).alias("rejected"))
    rejected = count("rejected", REJECTED_SCHEMA).select("dt", F.lit(0).alias("loaded"), F.col("n").alias("rejected"))
    lines = loaded.unionByName(rejected).groupBy("dt").agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected"))
    reports = read_back(spark, report_table(root), REPORT_SCHEMA)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("watch_video_count", "complete_video_count")]
    return lines.join(reports, "dt", "left").select("dt", (F.col("loaded") + F.col("rejected")).alias("lines"), "loaded", "rejected", *counts)


def daily_log_run(spark: SparkSession, base_dir: str, root: str | None = None, day: str | None = None) -> DataFrame:
    """Run the raw log table through the nightly run, all days or one, and summarise every day under ``root``."""
    root = root or work_dir(spark, "nightly")
    run_days(log_lines(spark, base_dir), root, day)
    return run_summary(spark, root)
