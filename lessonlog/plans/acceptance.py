"""An acceptance run: mock cohorts sent through the whole chain, with results known in advance.

Cohorts say how many users do what on which day, so the numbers that the jobs
must report follow from the cohort table alone. The run writes the cohorts'
events as raw log files and as stream messages into a folder of its own, runs
the jobs that serve real logs on them, and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lessonlog.operators.cohorts import event_line, expand_cohorts
from lessonlog.operators.engagement import course_study_counts
from lessonlog.operators.geo import with_region
from lessonlog.plans.cohorts import _EXPANDED, write_cohort_log_files
from lessonlog.plans.logs import LOADED_SCHEMA, load_lines
from lessonlog.plans.reports import REPORT_SCHEMA, report_table, write_reports
from lessonlog.plans.sqlparts import ip_number_sql, region_join_sql
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.messages import message_stream
from lessonlog.sources.tables import read_event_log, read_table, work_dir
from lessonlog.sources.warehouse import read_back
from lessonlog.streaming.orders import running_totals, serving_store

#: The numbers that the events themselves give; a run that returns has measured the same. DuckDB.
MOCK_COHORT_ACCEPTANCE_RUN_SQL = _EXPANDED + f""",
m AS (
  SELECT dt, 'lines' AS measure, NULL AS province, count(*) AS n FROM x GROUP BY dt
  UNION ALL SELECT dt, 'viewers', NULL, count(DISTINCT uid) FROM x WHERE event_key = 'startVideo' GROUP BY dt
  UNION ALL SELECT dt, 'completers', NULL, count(DISTINCT uid) FROM x
    WHERE event_key = 'endVideo' AND end_video_time - start_video_time >= video_length GROUP BY dt
  UNION ALL SELECT dt, 'orders', coalesce(r.region, '未知') AS region, count(*)
    FROM x {region_join_sql('r', ip_number_sql('x.ip'))} WHERE event_key = 'completeOrder' GROUP BY dt, region)
SELECT dt, measure, province, n AS expected, n AS measured FROM m
"""


class AcceptanceFailed(RuntimeError):
    """The jobs measured other numbers than the cohorts imply."""


def _measure(df: DataFrame, measure: str, count, province=None) -> DataFrame:
    province = F.lit(None).cast("string") if province is None else province
    return df.select("dt", F.lit(measure).alias("measure"), province.alias("province"), F.coalesce(count, F.lit(0)).cast("long").alias("n"))


def expected_numbers(cohorts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows (dt, measure, province, n) that follow from the cohort table, without expanding it.

    Users count once a day, also where the uid ranges of cohorts overlap.
    """
    specs = cohorts.where("users > 0").withColumn("dt", F.date_format("event_day", "yyyyMMdd"))

    def users(who) -> DataFrame:
        # One row per cohort: each adds the users beyond the furthest one of the cohorts before it.
        before = Window.partitionBy("dt").orderBy("first_uid", "users").rowsBetween(Window.unboundedPreceding, -1)
        end = F.col("first_uid") + F.col("users")
        chosen = specs.where(who).select("dt", "first_uid", end.alias("end"), F.max(end).over(before).alias("reached"))
        return chosen.groupBy("dt").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("first_uid", "reached"))).alias("n"))

    completes = F.array_contains("steps", "endVideo") & (F.col("watch_seconds") >= F.col("video_length"))
    orders = F.col("users") * F.size(F.filter("steps", lambda s: s == "completeOrder"))
    by_region = with_region(specs.select("dt", "ip", orders.alias("orders")), ranges).groupBy("dt", "region").agg(F.sum("orders").alias("n"))
    lines = specs.groupBy("dt").agg(F.sum(F.col("users") * F.size("steps")).alias("n"))
    return (
        _measure(lines, "lines", F.col("n"))
        .unionByName(_measure(users(F.array_contains("steps", "startVideo")), "viewers", F.col("n")))
        .unionByName(_measure(users(completes), "completers", F.col("n")))
        .unionByName(_measure(by_region, "orders", F.col("n"), F.col("region")))
    )


def write_messages(events: DataFrame, path: str) -> None:
    """Write events as messages of the event topic, keyed by user."""
    event_line(events).select(
        F.lit(EVENT_TOPIC).alias("topic"),
        F.pmod("uid", F.lit(6)).cast("int").alias("part_id"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("uid").cast("string").alias("msg_key"),
        F.col("line").alias("value"),
        F.timestamp_seconds("event_time").alias("msg_time"),
    ).write.parquet(path)


def measured_numbers(events: DataFrame, ranges: DataFrame, root: str) -> DataFrame:
    """Rows (dt, measure, province, n) that the jobs report for ``events``, sent through logs and stream under ``root``."""
    spark = events.sparkSession
    write_cohort_log_files(events, f"{root}/logs")
    lines = read_event_log(spark, f"{root}/logs").select(
        "value", F.col("_metadata.file_path").alias("log_file"), F.monotonically_increasing_id().alias("line_no")
    )
    load_lines(lines, f"{root}/user_behavior", f"{root}/quarantine")
    loaded = read_back(spark, f"{root}/user_behavior", LOADED_SCHEMA)
    write_reports(course_study_counts(loaded), loaded.select("dt"), root)
    reports = spark.read.schema(REPORT_SCHEMA).parquet(report_table(root))
    write_messages(events, f"{root}/messages")
    store = serving_store(spark, f"{root}/orders")
    running_totals(message_stream(spark, f"{root}/messages"), ranges, store, f"{root}/checkpoint", trigger=None).awaitTermination()
    orders = store.read("totals").withColumn("dt", F.replace("dt", F.lit("-"), F.lit("")))
    return (
        _measure(loaded.groupBy("dt").count(), "lines", F.col("count"))
        .unionByName(_measure(reports, "viewers", F.col("watch_video_count")))
        .unionByName(_measure(reports, "completers", F.col("complete_video_count")))
        .unionByName(_measure(orders, "orders", F.col("cnt"), F.col("province")))
    )


def compare(expected: DataFrame, measured: DataFrame) -> DataFrame:
    """Both numbers side by side; raises ``AcceptanceFailed`` if any differ."""
    none = F.lit(0).cast(T.LongType())
    both = expected.withColumnRenamed("n", "expected").withColumn("measured", none).unionByName(
        measured.withColumnRenamed("n", "measured").withColumn("expected", none)
    )
    result = both.groupBy("dt", "measure", "province").agg(F.sum("expected").alias("expected"), F.sum("measured").alias("measured"))
    differ = result.where("expected <> measured").limit(5).collect()
    if differ:
        raise AcceptanceFailed(f"expected and measured numbers differ, such as {differ}")
    return result.where("expected > 0")


def mock_cohort_acceptance_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cohorts through cleaning, loading, report and order jobs; expected and measured numbers per day."""
    cohorts, ranges = read_table(spark, base_dir, "cohort_specs"), read_table(spark, base_dir, "ip_ranges")
    measured = measured_numbers(expand_cohorts(cohorts), ranges, work_dir(spark, "acceptance"))
    return compare(expected_numbers(cohorts, ranges), measured)
