"""Viewings counted second by second, on rows made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest

from lessonlog.operators.orders import orders_by_last_video
from lessonlog.operators.viewings import peak_concurrent_viewers, simultaneous_viewings

EVENTS = "uid long, video_id long, event_key string, start_video_time long, end_video_time long, event_time long"
DAY = 86400


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(120):
        start = DAY * rng.randrange(1, 5) + rng.choice([0, 10, 3590, 3600, 7000, DAY - 5]) + rng.randrange(4)
        end = start + rng.choice([1, 2, 5, 9, 3700, 2 * DAY])
        rows.append((rng.randrange(6), rng.choice([None, 0, 1, 2, 3]), "endVideo", start, end, None))
    bad = [(9, 1, "endVideo", 0, 5, 1), (9, 1, "endVideo", 50, 50, 1), (9, 1, "endVideo", None, 5, 1), (9, 1, "startVideo", DAY, 2 * DAY, 1)]
    return rows + rows[:10] + bad + [(9, 1, "endVideo", DAY, 253402300800, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_every_second_counted(spark, seed):
    rows = _rows(seed)
    good = [r for r in rows if r[2] == "endVideo" and r[3] and 0 < r[3] < r[4] <= 253402300799]
    viewers, videos = collections.defaultdict(set), collections.defaultdict(set)
    for uid, video, _, start, end, _ in good:
        for second in range(start, end):
            viewers[second].add(uid)
            if video:
                videos[uid, second].add(video)
    events = spark.createDataFrame(rows, EVENTS).repartition(4)
    got = {r.day.toordinal() - 719163: (r.peak_viewers, r.peak_time) for r in peak_concurrent_viewers(events).collect()}
    days = {r[3] // DAY for r in good}
    peaks = {d: min((-len(v), s) for s, v in viewers.items() if s // DAY == d) for d in days}
    assert got == {d: (-n, s) for d, (n, s) in peaks.items()}
    several = collections.defaultdict(dict)
    for (uid, second), names in videos.items():
        if len(names) > 1:
            several[uid][second] = len(names)
    got = {r.uid: (r.overlap_seconds, r.most_videos, r.first_overlap) for r in simultaneous_viewings(events).collect()}
    assert got == {u: (len(s), max(s.values()), min(s)) for u, s in several.items()}


def test_orders_go_to_the_last_video_before_them(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(5), rng.choice([None, 0, 1, 2, 3]), rng.choice(["startVideo", "startVideo", "completeOrder"]), None, None, rng.choice([None, *range(0, 20_000, 700)]))
        for _ in range(200)
    ]
    credited = collections.defaultdict(list)
    for uid, _, key, _, _, at in rows:
        if key == "completeOrder" and at is not None:
            before = [(t, v) for u, v, k, _, _, t in rows if u == uid and k == "startVideo" and t is not None and t <= at and v]
            start, video = max(before, default=(None, None))
            credited[video].append((uid, start is not None and at - start))
    got = {r.video_id: (r.orders, r.buyers, r.avg_seconds) for r in orders_by_last_video(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {
        v: (len(o), len({u for u, _ in o}), None if v is None else pytest.approx(sum(s for _, s in o) / len(o))) for v, o in credited.items()
    }
    assert orders_by_last_video(spark.createDataFrame([], EVENTS)).count() == 0
