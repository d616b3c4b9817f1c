"""End to end on six mock cohorts with known totals: expand, format, clean, parse, report, count orders.

The cohorts are mock data: a uid range, attributes and journey steps each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lessonlog.operators.cohorts import expand_cohorts
from lessonlog.operators.engagement import course_study_counts
from lessonlog.operators.orders import key_by_day_region, orders_by_day_region, warehouse_orders
from lessonlog.operators.records import clean_lines, format_events, parse_events
from lessonlog.schema import JOURNEY_KEYS

DAY = dt.date(2019, 4, 2)
STEPS = JOURNEY_KEYS

# Mock cohorts: name, first uid, users, journey steps (1-based, inclusive), seconds watched,
# channel, IP, app version, then gender, level, OS and network.
COHORTS = [
    ("watchVideo", 10000, 10000, (3, 4), 100, "auto", "27.129.32.0", "1.0", "F", 2, "Symbian", "4G"),
    ("completeVideo", 20001, 8000, (1, 4), 300, "auto", "59.48.116.0", "1.0", "M", 1, "ios", "wifi"),
    ("startHomework", 30001, 7000, (1, 5), 300, "huawei", "59.48.116.0", "1.0", "M", 1, "ios", "wifi"),
    ("completeHomework", 40001, 6000, (1, 6), 300, "huawei", "59.48.116.0", "1.0", "M", 1, "ios", "wifi"),
    ("enterOrderPage", 50001, 4000, (1, 7), 300, "toutiao", "59.48.116.0", "1.1", "M", 1, "ios", "wifi"),
    ("completeOrder", 60000, 2000, (1, 8), 300, "toutiao", "42.86.6.0", "2.0", "M", 1, "ios", "wifi"),
]


def cohorts_df(spark):
    rows = []
    for name, first, users, (a, b), watched, channel, ip, version, gender, level, os_, net in COHORTS:
        rows.append((name, first, users, STEPS[a - 1:b], watched, 300, channel, ip, version, gender, level, os_, net, "187014", DAY))
    schema = (
        "cohort string, first_uid long, users long, steps array<string>, watch_seconds long, video_length long, "
        "channel string, ip string, app_version string, gender string, user_level int, os string, network string, "
        "phone_prefix string, event_day date"
    )
    return spark.createDataFrame(rows, schema)


def test_six_cohorts(spark):
    events = expand_cohorts(cohorts_df(spark), chunk_users=3000).cache()
    try:
        assert events.count() == 167_000
        per_key = {r.event_key: r["count"] for r in events.groupBy("event_key").count().collect()}
        assert per_key == {
            "registerAccount": 27_000, "startApp": 27_000, "startVideo": 37_000, "endVideo": 37_000,
            "startHomework": 19_000, "completeHomework": 12_000, "enterOrderPage": 6_000, "completeOrder": 2_000,
        }
        lines = format_events(events).withColumnRenamed("line", "value")
        cleaned = clean_lines(lines)
        assert cleaned.count() == 167_000
        sample = cleaned.where(F.col("line").startswith("20001\t")).first().line.split("\t")
        assert sample[9] == "187xxx0001"
        parsed = parse_events(cleaned.withColumnRenamed("line", "value")).withColumn("dt", F.lit("20190402"))
        report = course_study_counts(parsed).collect()
        assert [(r.watch_video_count, r.complete_video_count, r.dt) for r in report] == [(37_000, 27_000, "20190402")]
        # A made-up range holding 42.86.6.0, the order cohort's address.
        ranges = spark.createDataFrame([(710280704, 710281215, "CN", "RegionX")], "ip_start long, ip_end long, lang string, region string")
        counts = orders_by_day_region(key_by_day_region(warehouse_orders(parsed), ranges)).collect()
        assert [(r.province, r.cnt, r.dt) for r in counts] == [("RegionX", 2_000, "2019-04-02")]
    finally:
        events.unpersist()
