"""Recommendations on watch histories made up for the tests."""

from __future__ import annotations

import json
import random

from lessonlog.operators import recommend
from lessonlog.plans.models import video_recommendations

EVENTS = "uid long, video_id long, event_key string, event_time long"


def test_last_started_video_is_held_out(spark):
    rows = [(1, 5, 10), (1, 5, 90), (1, 6, 20), (1, 7, 20), (2, 5, 1), (3, 8, None), (3, 4, None), (4, 5, None), (4, 6, 0)]
    events = spark.createDataFrame([(u, v, "startVideo", t) for u, v, t in rows] + [(1, 0, "startVideo", 99), (1, 9, "endVideo", 99)], EVENTS)
    history, held = recommend.hold_out_last(recommend.watch_history(events))
    assert {tuple(r) for r in held.collect()} == {(1, 7), (3, 8), (4, 6)}
    assert {(r.uid, r.video_id) for r in history.collect()} == {(1, 5), (1, 6), (2, 5), (3, 4), (4, 5)}


def test_every_user_gets_what_is_left_in_order(spark):
    rng = random.Random(3)
    watched = {(u, v) for u in range(40) for v in rng.sample(range(100, 115), rng.randrange(1, 9))} | {(99, v) for v in range(100, 113)}
    history = spark.createDataFrame([(u, v, 0) for u, v in watched], "uid long, video_id long, first_start long")
    got = recommend.recommend(history, recommend.fit(history), k=5).collect()
    videos = {v for _, v in watched}
    for user in {u for u, _ in watched}:
        mine = sorted((r for r in got if r.uid == user), key=lambda r: r.rank)
        own = {v for u, v in watched if u == user}
        assert [r.rank for r in mine] == list(range(1, min(5, len(videos - own)) + 1))
        assert len({r.video_id for r in mine} - own) == len(mine)
        assert [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)


def test_model_learns_what_belongs_together(spark, scratch_dir):
    """Two courses of ten videos each; popularity alone cannot tell which one a user follows."""
    rng = random.Random(5)
    rows = [
        (u, 100 * (u % 2 + 1) + v, "startVideo", t) for u in range(300) for t, v in enumerate(rng.sample(range(10), rng.randrange(2, 8)))
    ]
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{scratch_dir}/user_behavior.parquet")
    video_recommendations(spark, scratch_dir, k=5, model_dir=f"{scratch_dir}/model").count()
    metrics = json.loads(spark.read.text(f"{scratch_dir}/model/metrics").first()[0])
    assert metrics["found"] > 1.3 * metrics["found_by_popularity"]
    empty = spark.createDataFrame([], "uid long, video_id long, first_start long")
    assert recommend.recommend(empty, recommend.fit(empty)).count() == 0
