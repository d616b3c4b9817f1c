"""Jobs that run day after day: reloads, reports, rolling counts and the serving store.

All rows are made up for the tests; expected values are worked out by plain loops.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import types as T

from lessonlog.operators import activity, quality, users
from lessonlog.plans.logs import load_lines
from lessonlog.plans.quality import sampled_events_by_key
from lessonlog.plans.reports import write_course_report
from lessonlog.plans import reports
from lessonlog.sources.serving import SnapshotStore
from lessonlog.sources.tables import read_table

EVENTS = "uid long, event_key string, event_time long, dt string"


def _line(uid: int, when: dt.datetime) -> str:
    seconds = int(when.replace(tzinfo=dt.timezone.utc).timestamp())
    return "\t".join([str(uid), "ann", "f", "1", "0", "ios", "web", "wifi", "10.0.0.1", "10012345678", "1", "60", "0", "0", "1.0", "startApp", str(seconds)])


def test_rolling_actives_have_every_present_day(spark):
    first = dt.date(2026, 3, 1)
    seen = {1: [0, 1, 2, 3, 9, 45, 46], 2: [2, 3, 40], 3: [3]}
    rows = [(u, "startApp", 0, (first + dt.timedelta(d)).strftime("%Y%m%d")) for u, days in seen.items() for d in days]
    got = {r.dt: (r.dau, r.wau, r.mau) for r in activity.rolling_active_users(spark.createDataFrame(rows, EVENTS)).collect()}
    want = {}
    for day in {d for days in seen.values() for d in days}:
        counts = tuple(sum(any(day - span < d <= day for d in days) for days in seen.values()) for span in (1, 7, 30))
        want[(first + dt.timedelta(day)).strftime("%Y%m%d")] = counts
    assert got == want


def test_reloading_a_day_leaves_other_days(spark, scratch_dir):
    table, bad = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    march = [dt.datetime(2026, 3, d, 12) for d in (1, 2)]
    schema = "value string, log_file string, line_no long"
    one = spark.createDataFrame([(_line(u, march[0]), "a", u) for u in range(5)] + [(_line(9, march[0])[:-3] + "abc", "a", 9)], schema)
    two = spark.createDataFrame([(_line(7, march[1]), "b", 1), (_line(8, march[0]), "b", 2)], schema)

    def counts():
        return {r["dt"]: r["count"] for r in spark.read.option("mergeSchema", "true").parquet(table).groupBy("dt").count().collect()}

    load_lines(one, table, bad, day="20260301")
    for _ in range(2):
        load_lines(two, table, bad, day="20260302")
        assert {str(k): v for k, v in counts().items()} == {"20260301": 5, "20260302": 1}
    load_lines(one, table, bad, day="20260301")
    assert spark.read.parquet(bad).count() == 1
    load_lines(two, table, bad)
    assert {str(k): v for k, v in counts().items()} == {"20260301": 1, "20260302": 1}


def test_events_far_in_the_future_are_counted(spark):
    far = 253402300800 + 3600  # in the year 10000
    df = spark.createDataFrame([(1, "startApp", far, "20260301"), (1, "startApp", None, "20260301")], EVENTS)
    hours = activity.hourly_event_counts(df).selectExpr("unix_seconds(hour_start) AS s", "events").collect()
    assert [tuple(r) for r in hours] == [(far, 1)]
    day = (dt.date(2026, 3, 1) - dt.date(1970, 1, 1)).days
    assert [tuple(r) for r in quality.late_event_report(df).collect()] == [("20260301", day - far // 86400, 1)]
    assert [tuple(r) for r in users.user_journey_paths(df).collect()] == [("startApp", 1)]


def test_daily_reports_and_backfill_share_one_table(spark, sf0001, scratch_dir):
    events = read_table(spark, sf0001, "user_behavior")
    old = events.limit(20).selectExpr("* EXCEPT (dt, event_key)", "'startVideo' AS event_key", "'20250101' AS dt")
    kept = write_course_report(old, "20250101", scratch_dir)
    day = write_course_report(events, "20260310", scratch_dir)
    before = {p: spark.read.parquet(p).collect() for p in (kept, day)}
    days = {r.dt for r in reports.course_study_backfill(spark, sf0001, scratch_dir).collect()}
    assert {"20250101", "20260310"} < days
    write_course_report(events, "20260310", scratch_dir)
    assert {p: spark.read.parquet(p).collect() for p in (kept, day)} == before


def test_sample_ids_differ_between_days(spark, sf0001, scratch_dir):
    df = read_table(spark, sf0001, "user_behavior")
    df.coalesce(1).write.partitionBy("dt").parquet(f"{scratch_dir}/user_behavior.parquet")
    total, picked = df.count(), sampled_events_by_key(spark, scratch_dir, fraction=0.5).count()
    assert abs(picked - total / 2) < 5 * (total / 4) ** 0.5


def test_user_summary_does_not_copy_rows(spark, sf0001):
    plan = users.user_activity_summary(read_table(spark, sf0001, "user_behavior"))._jdf.queryExecution().toString()
    assert "Expand" not in plan


def test_store_finds_new_versions_without_listing(spark, scratch_dir, monkeypatch):
    schema = T.StructType([T.StructField("n", T.LongType())])
    writer, reader = (SnapshotStore(spark, f"{scratch_dir}/store", {"t": schema}) for _ in range(2))
    assert reader.latest() is None
    writer.commit({"t": spark.range(1).toDF("n")})
    assert reader.latest() == 1
    monkeypatch.setattr(SnapshotStore, "committed_versions", lambda self: 1 / 0)
    writer.commit({"t": spark.range(2).toDF("n")})
    writer.commit({"t": spark.range(3).toDF("n")})
    assert reader.latest() == 3 and reader.read("t").count() == 3
    shutil.copytree(f"{scratch_dir}/store/v{3:012d}", f"{scratch_dir}/store/v{4:012d}")
    os.remove(f"{scratch_dir}/store/v{4:012d}/_SUCCESS")  # an aborted commit of this test's own store
    assert reader.latest() == 3
