"""Distinct users over any range of days, from one small sketch per day.

A theta sketch has a bounded size however many users it has seen, and sketches
unite and intersect. A range of days is the union of two blocks whose lengths
are a power of two and which may overlap, since uniting a user twice changes
nothing. So all ranges of n days take about n squared unions, not n cubed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlog.functions.dates import parse_day

#: Base-2 logarithm of the users a sketch holds exactly. Beyond, the standard error is 0.8 % and a sketch has 128 KB.
PRECISION = 14


def day_sketches(events: DataFrame) -> DataFrame:
    """users (a theta sketch), dt: the distinct users of every real day partition."""
    days = events.where(parse_day(F.col("dt")).isNotNull())
    return days.groupBy("dt").agg(F.expr(f"theta_sketch_agg(uid, {PRECISION})").alias("users")).select("users", "dt")


def users_over_ranges(sketches: DataFrame) -> DataFrame:
    """from_dt, to_dt, users_estimate, both_days_estimate for each two days of ``sketches``, a day with itself included.

    ``users_estimate`` is the distinct users of all days from the first to the
    second, ``both_days_estimate`` those who came on both.
    """
    # One row per day, so numbering them is small.
    days = sketches.withColumn("day", F.row_number().over(Window.orderBy("dt"))).persist()
    count = days.count()
    union = lambda a, b: F.expr(f"theta_union({a}, {b}, {PRECISION})")
    level, blocks = days.select("day", "users"), days.select(F.lit(0).alias("level"), "day", "users")
    for k in range(1, max(count, 1).bit_length()):
        later = level.select((F.col("day") - 2 ** (k - 1)).alias("day"), F.col("users").alias("more"))
        level = level.join(later, "day").select("day", union("users", "more").alias("users"))
        blocks = blocks.unionByName(level.select(F.lit(k).alias("level"), "day", "users"))
    first = days.select(F.col("day").alias("i"), F.col("dt").alias("from_dt"), F.col("users").alias("a"))
    second = days.select(F.col("day").alias("j"), F.col("dt").alias("to_dt"), F.col("users").alias("b"))
    pairs = first.join(second, F.col("i") <= F.col("j")).withColumn("level", F.floor(F.log2(F.col("j") - F.col("i") + 1)).cast("int"))
    head = blocks.select("level", F.col("day").alias("i"), F.col("users").alias("head"))
    tail = blocks.select("level", (F.col("day") + F.expr("1 << level") - 1).alias("j"), F.col("users").alias("tail"))
    size = lambda sketch: F.expr(f"theta_sketch_estimate({sketch})").cast("double")
    return pairs.join(head, ["level", "i"]).join(tail, ["level", "j"]).select(
        "from_dt", "to_dt",
        size(f"theta_union(head, tail, {PRECISION})").alias("users_estimate"),
        size("theta_intersection(a, b)").alias("both_days_estimate"),
    )
