"""Expanding cohort specifications into a mock behaviour log, at any scale.

A cohort is a uid range with fixed attributes and a list of journey steps;
every user of the cohort produces one event per step on the cohort's day.
The cohort table is tiny but a cohort may hold billions of users, so each
cohort is first cut into chunks of ``chunk_users`` users, the chunk rows are
spread over tasks, and only then are users and steps exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.schema import BEHAVIOR_COLUMNS, EVENT_COLUMNS


def expand_cohorts(cohorts: DataFrame, chunk_users: int = 100_000, partitions: int | None = None) -> DataFrame:
    """One row per (cohort user, step): the 18 behaviour columns plus ``cohort`` and ``step_no``."""
    c = cohorts
    n_chunks = F.ceil(F.col("users") / F.lit(chunk_users)).cast("bigint")
    chunks = c.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1))).where(F.col("users") > 0)
    if partitions is None:
        spark = cohorts.sparkSession
        total = c.select(F.sum(F.ceil(F.col("users") / F.lit(chunk_users)))).first()[0] or 1
        partitions = int(max(1, min(total, spark.sparkContext.defaultParallelism * 4)))
    chunks = chunks.repartition(partitions)
    lo = F.col("first_uid") + F.col("_chunk") * chunk_users
    hi = F.least(lo + chunk_users, F.col("first_uid") + F.col("users")) - 1
    users = chunks.withColumn("uid", F.explode(F.sequence(lo, hi)))
    steps = users.select("*", F.posexplode("steps").alias("_pos", "event_key"))
    t0 = F.unix_date("event_day").cast("bigint") * 86400
    key = F.col("event_key")
    is_start, is_end = key == "startVideo", key == "endVideo"
    homework = key.isin("startHomework", "completeHomework")
    video = is_start | is_end
    out = steps.select(
        "uid",
        F.col("uid").cast("string").alias("username"),
        "gender",
        F.col("user_level").cast("int").alias("user_level"),
        F.lit(0).alias("user_flag"),
        "os", "channel", "network", "ip",
        F.concat(F.col("phone_prefix"), F.col("uid").cast("string")).alias("phone"),
        F.when(video | homework, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("video_id"),
        F.when(video, F.col("video_length")).otherwise(F.lit(0)).cast("bigint").alias("video_length"),
        F.when(video, t0).otherwise(F.lit(0)).cast("bigint").alias("start_video_time"),
        F.when(is_end, t0 + F.col("watch_seconds")).otherwise(F.lit(0)).cast("bigint").alias("end_video_time"),
        "app_version",
        "event_key",
        t0.alias("event_time"),
        F.date_format("event_day", "yyyyMMdd").alias("dt"),
        "cohort",
        (F.col("_pos") + 1).cast("int").alias("step_no"),
    )
    return out.select(*BEHAVIOR_COLUMNS, "cohort", "step_no")


def event_line(df: DataFrame) -> DataFrame:
    """Add ``line``: the 17 event fields joined by tabs, numbers in plain decimal."""
    return df.withColumn("line", F.concat_ws("\t", *[F.col(c).cast("string") for c in EVENT_COLUMNS]))
