"""Reports over small made-up tables, compared with plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import pytest

from lessonlog.operators import activity, engagement
from lessonlog.sources.tables import work_dir

EVENTS = "uid long, event_key string, channel string, dt string"
VIDEOS = "uid long, event_key string, start_video_time long, end_video_time long, video_length long, dt string"


def test_retention_counts_users_from_their_first_registration(spark):
    rows = [
        (1, "registerAccount", "a", "20260301"), (1, "registerAccount", "a", "20260303"), (1, "startApp", "a", "20260304"),
        (2, "registerAccount", "a", "20260301"), (2, "startApp", "a", "20260228"),
        (3, "registerAccount", "a", "20260303"), (3, "startApp", "a", "20260303"), (3, "startApp", None, "20260401"),
        (4, "startApp", "a", "20260302"), (5, "registerAccount", "a", "unknown"), (5, "startApp", "a", "20260304"),
    ]
    got = activity.retention_by_registration_day(spark.createDataFrame(rows, EVENTS)).collect()
    day = lambda text: dt.datetime.strptime(text, "%Y%m%d")
    real = [r for r in rows if r[3].isdigit()]
    first = {}
    for uid, key, _, d in real:
        if key == "registerAccount":
            first[uid] = min(d, first.get(uid, d))
    want = {}
    for uid, _, _, d in real:
        if uid in first and d >= first[uid]:
            want.setdefault((first[uid], (day(d) - day(first[uid])).days), set()).add(uid)
    sizes = {d: list(first.values()).count(d) for d in first.values()}
    assert sorted(map(tuple, got)) == sorted((c, n, sizes[c], len(users)) for (c, n), users in want.items())


def test_funnel_share_is_null_without_app_starters(spark):
    rows = [
        (1, "startApp", "web", "20260301"), (1, "startApp", "web", "20260302"), (2, "startApp", "web", "20260301"),
        (2, "completeOrder", "web", "20260301"), (3, "completeOrder", None, "20260301"), (3, "somethingElse", "web", "20260301"),
    ]
    got = activity.funnel_by_channel(spark.createDataFrame(rows, EVENTS)).collect()
    assert {(r.channel, r.event_key, r.users, r.share) for r in got} == {
        ("web", "startApp", 2, 1.0), ("web", "completeOrder", 1, 0.5), (None, "completeOrder", 1, None)
    }


def test_volume_anomalies_compare_with_present_days_of_the_week_before(spark):
    volumes = {1: 10, 2: 12, 3: 11, 5: 40, 12: 11, 13: 11, 14: 11, 15: 50}
    rows = [(1, "startApp", "web", f"202603{d:02d}") for d, n in volumes.items() for _ in range(n)]
    rows += [(1, "startApp", "web", "unknown")] * 5
    got = {int(r.dt[-2:]): r for r in activity.daily_volume_anomalies(spark.createDataFrame(rows, EVENTS)).collect()}
    assert set(got) == set(volumes)
    for d, n in volumes.items():
        past = [v for e, v in volumes.items() if d - 7 <= e < d]
        mean = sum(past) / len(past) if past else 0
        spread = math.sqrt(sum((v - mean) ** 2 for v in past) / len(past)) if past else 0
        assert got[d].baseline_days == len(past)
        if len(past) < 3 or not spread:
            assert got[d].z_score is None and not got[d].is_anomaly
        else:
            assert got[d].z_score == pytest.approx((n - mean) / spread)
            assert got[d].is_anomaly == (abs(n - mean) / spread > 3)


def _videos(spark):
    watched = [(1, 30), (2, 50), (1, 20), (3, 50), (4, 7), (5, 100), (6, 0), (7, 99), (8, 250), (9, -5)]
    rows = [(uid, "endVideo", 1000, 1000 + s, 100, "20260301") for uid, s in watched]
    odd = [(1, "endVideo", None, 2000, 100, "20260301"), (1, "startVideo", 1000, 9000, 100, "20260301"), (1, "endVideo", 1000, None, 100, "20260301")]
    return spark.createDataFrame(rows + odd, VIDEOS), watched


def test_watch_time_percentiles_take_the_nearest_rank(spark):
    df, watched = _videos(spark)
    values = sorted(s for _, s in watched)
    row = engagement.watch_time_percentiles(df).first()
    assert row.n == len(values)
    assert [row.p50, row.p90, row.p99] == [values[-(-p * len(values) // 100) - 1] for p in (50, 90, 99)]


def test_equal_watchers_rank_by_id(spark):
    df, _ = _videos(spark)
    got = [(r["rank"], r.uid, r.watch_seconds) for r in engagement.top_watchers_daily(df, k=5).orderBy("rank").collect()]
    assert got == [(1, 8, 250), (2, 5, 100), (3, 7, 99), (4, 1, 50), (5, 2, 50)]


def test_watch_ratio_buckets_end_at_both_sides(spark):
    df, watched = _videos(spark)
    want: dict[int, int] = {}
    for _, s in watched:
        bucket = min(max(s * 10 // 100, 0), 10)
        want[bucket] = want.get(bucket, 0) + 1
    assert {r.bucket: r.rows for r in engagement.watch_ratio_histogram(df).collect()} == want


def test_work_folders_keep_the_file_system_of_the_shared_folder(spark, scratch_dir):
    session = SimpleNamespace(conf={"spark.checkpoint.dir": f"file://{scratch_dir}/"})
    path = work_dir(session, "trial")
    assert path.startswith(f"file://{scratch_dir}/lessonlog/trial-")
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(path).count() == 3
