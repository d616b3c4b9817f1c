"""Days of epoch seconds in a chosen zone, and which days are still open for updates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lessonlog.functions.dates import day_text, local_day, parse_day, utc_day
from lessonlog.operators.orders import day_start_seconds, filter_recent_days


@pytest.mark.parametrize(
    ("seconds", "tz", "day"),
    [(1554134399, "Asia/Shanghai", "2019-04-01"), (1554134400, "Asia/Shanghai", "2019-04-02"),
     (1554134399, "UTC", "2019-04-01"), (1554134400, "UTC", "2019-04-01"), (-1, "UTC", "1969-12-31"),
     (253402300799, "UTC", "9999-12-31")],
)
def test_local_day(spark, seconds, tz, day):
    df = spark.createDataFrame([(seconds,)], "t long")
    assert df.select(day_text(local_day(F.col("t"), tz), "yyyy-MM-dd").alias("d")).first().d == day


def test_days_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1554163200,)], "t long")
        assert df.select(day_text(utc_day(F.col("t"))).alias("d")).first().d == "20190402"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text", ["20190230", "2019042", "20191345", "2019-04-02", "", None])
def test_parse_day_rejects(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_day(F.col("d")).alias("p")).first().p is None


def test_day_start_in_zone(spark):
    df = spark.createDataFrame([("2019-04-02",)], "dt string")
    got = df.select(day_start_seconds(F.col("dt"), "UTC").alias("u"), day_start_seconds(F.col("dt"), "Asia/Shanghai").alias("s")).first()
    assert (got.u, got.s) == (1554163200, 1554134400)


@pytest.mark.parametrize(
    ("now", "kept"),
    [("2019-04-03 23:59:59", True), ("2019-04-04 00:00:00", False), ("2019-04-01 12:00:00", True)],
)
def test_open_days(spark, now, kept):
    rows = spark.createDataFrame([("p", 3, "2019-04-02"), ("p", 1, "not a day")], "province string, cnt long, dt string")
    instant = int(dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc).timestamp())
    got = [r.dt for r in filter_recent_days(rows, F.lit(instant)).collect()]
    assert got == (["2019-04-02"] if kept else [])
