"""Data quality of the behaviour table: repeats, malformed values, late rows, audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.dates import day_number, day_text, parse_day, utc_day
from lessonlog.functions.ipv4 import is_ipv4
from lessonlog.operators.predicates import flag
from lessonlog.schema import BEHAVIOR_COLUMNS, JOURNEY_KEYS


#: Rows compared in one task, and at most while 200 tasks hold them all. Up to so many Spark writes
#: a shuffle straight to files; for more it sorts the rows of each file split in memory.
TOGETHER, MOST_TOGETHER = 100_000, 1_000_000


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, and no more rows there than a task holds with ease.

    Rows are shuffled before they are compared. Comparing them in the scan first
    would hold nearly every row of a file split in memory, for few repeats found.
    """
    rows = df.count()
    parts = max(1, min(rows // TOGETHER, 200), rows // MOST_TOGETHER)
    return df.repartition(parts, *df.columns)


def dedup_behavior_events(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULL equals NULL."""
    return _equal_rows_together(df).dropDuplicates()


def duplicate_event_report(df: DataFrame) -> DataFrame:
    """dt, total_rows, distinct_rows, repeated_rows per day partition."""
    copies = _equal_rows_together(df.select(*BEHAVIOR_COLUMNS)).groupBy(*BEHAVIOR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_day = copies.groupBy("dt").agg(
        F.sum("_n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def data_quality_summary(df: DataFrame) -> DataFrame:
    """Per dt, counts of rows with missing times, bad keys, IPs, phones and names, and late rows."""
    c = F.col
    late = c("event_time").isNotNull() & (F.coalesce(day_text(utc_day(c("event_time"))), F.lit("")) != c("dt"))
    checks = {
        "null_event_time": c("event_time").isNull(),
        "null_video_fields": c("video_length").isNull() | c("start_video_time").isNull() | c("end_video_time").isNull(),
        "bad_event_key": ~F.coalesce(c("event_key").isin(JOURNEY_KEYS), F.lit(False)),
        "bad_ip": ~is_ipv4(c("ip")),
        "bad_phone": ~F.coalesce(c("phone").rlike(r"^[0-9]{11}\z"), F.lit(False)),
        "missing_username": F.coalesce(c("username").isin("", "Null"), F.lit(True)),
        "late_rows": late,
    }
    return df.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(flag(cond)).cast("bigint").alias(name) for name, cond in checks.items()],
    )


def late_event_report(df: DataFrame) -> DataFrame:
    """dt, lag_days, rows: load day minus the UTC day of the event time."""
    lag = F.unix_date(parse_day(F.col("dt"))) - day_number(F.col("event_time"))
    rows = df.where(F.col("event_time").isNotNull()).select("dt", lag.cast("int").alias("lag_days"))
    return rows.where(F.col("lag_days").isNotNull()).groupBy("dt", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def sampled_events_by_key(
    df: DataFrame, fraction: float = 0.01, seed: int = 42, row_id: list[str] | None = None
) -> DataFrame:
    """Bernoulli sample: each row taken independently with probability ``fraction``.

    The same fraction applies to every event key, so the sample is stratified
    by key in expectation. With ``row_id`` columns that identify each row (for
    a file table, its file and row index) the draw is a hash of the seed and
    the row id, so the same input and seed give the same sample however the
    rows are partitioned. Without them the draw is ``rand(seed)``, which
    repeats only for the same partitioning.
    """
    if row_id:
        draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id]), F.lit(1 << 53)).cast("double") / float(1 << 53)
        return df.where(draw < F.lit(fraction))
    return df.where(F.rand(seed) < F.lit(fraction))
