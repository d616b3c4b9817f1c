"""Distinct users over any range of days, answered from stored day summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.operators import audience
from lessonlog.plans.common import behavior
from lessonlog.plans.reports import check_day
from lessonlog.sources.tables import work_dir
from lessonlog.sources.warehouse import replace_table, write_day_partitions

# Exact counts; the job's estimates equal them up to 16,384 users in a range.
USERS_OVER_ANY_DAYS_SQL = """
WITH d AS (SELECT DISTINCT dt FROM user_behavior WHERE strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt),
u AS (SELECT DISTINCT dt, uid FROM user_behavior)
SELECT a.dt AS from_dt, b.dt AS to_dt,
  CAST((SELECT count(DISTINCT uid) FROM u WHERE u.dt BETWEEN a.dt AND b.dt AND u.dt IN (SELECT dt FROM d)) AS DOUBLE) AS users_estimate,
  CAST((SELECT count(*) FROM u x JOIN u y USING (uid) WHERE x.dt = a.dt AND y.dt = b.dt) AS DOUBLE) AS both_days_estimate
FROM d a JOIN d b ON a.dt <= b.dt
"""


def store_day_sketches(events: DataFrame, path: str, day: str | None = None) -> None:
    """Store the user sketch of each day of ``events`` at ``path``, or of ``day`` alone, in place of that day's older one."""
    if day is None:
        write_day_partitions(audience.day_sketches(events), path)
    else:
        sketch = audience.day_sketches(events.where(F.col("dt") == check_day(day)))
        replace_table(sketch.drop("dt"), f"{path}/dt={day}")


def users_over_any_days(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Distinct users over every range of days, from one stored sketch per day."""
    path = path or work_dir(spark, "day-sketches")
    store_day_sketches(behavior(spark, base_dir), path)
    return audience.users_over_ranges(spark.read.schema("users binary, dt string").parquet(path))
