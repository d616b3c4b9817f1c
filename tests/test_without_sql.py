"""Queries whose results are not stated in SQL: sketches, sampling, identity groups and models."""

from __future__ import annotations

import math
import os
import re

import duckdb

from lessonlog.operators.geo import with_region
from lessonlog.plans import engagement, geo, models, quality
from lessonlog.plans.common import behavior, ip_ranges


def test_approx_daily_viewers_within_5_percent(spark, sf001):
    exact = {r.dt: r.viewers for r in engagement.daily_viewers(spark, sf001).collect()}
    approx = {r.dt: r.viewers_estimate for r in engagement.approx_daily_viewers(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_users_by_region_within_5_percent(spark, sf001):
    placed = with_region(behavior(spark, sf001), ip_ranges(spark, sf001))
    exact = {r["region"]: r["n"] for r in placed.selectExpr("region", "uid").distinct().groupBy("region").count().withColumnRenamed("count", "n").collect()}
    approx = {r.region: r.users_estimate for r in geo.approx_users_by_region(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_error(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "user_behavior.parquet")
    vals = {}
    for dt, v in con.execute(
        f"SELECT dt, end_video_time - start_video_time FROM '{path}' WHERE event_key = 'endVideo' "
        "AND end_video_time IS NOT NULL AND start_video_time IS NOT NULL"
    ).fetchall():
        vals.setdefault(dt, []).append(v)
    for r in engagement.approx_watch_time_quantiles(spark, sf001).collect():
        xs = sorted(vals[r.dt])
        n = len(xs)
        assert r.n == n
        for p, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p * n / 100)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_is_a_stratified_bernoulli_draw(spark, sf001):
    df = behavior(spark, sf001)
    f = 0.1
    sample = quality.sampled_events_by_key(spark, sf001, fraction=f, seed=3)
    again = quality.sampled_events_by_key(spark, sf001, fraction=f, seed=3)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sample.exceptAll(df).count() == 0
    sizes = {r.event_key: r["count"] for r in df.groupBy("event_key").count().collect()}
    got = {r.event_key: r["count"] for r in sample.groupBy("event_key").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for uid, phone, ip in rows:
        nodes = []
        if phone is not None and re.fullmatch(r"[0-9]{11}", phone):
            nodes.append(("phone", phone))
        m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", ip or "")
        if m and all(int(g) <= 255 for g in m.groups()):
            nodes.append(("ip", ip))
        for node in nodes:
            if node in owner:
                parent[find(uid)] = find(owner[node])
            else:
                owner[node] = uid
                find(uid)
    comps = {}
    for u in list(parent):
        comps.setdefault(find(u), []).append(u)
    return {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}


def test_identity_groups_match_union_find(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = {r.uid: (r.group_id, r.group_size) for r in models.shared_identity_groups(spark, base).collect()}
    rows = [tuple(r) for r in behavior(spark, base).select("uid", "phone", "ip").distinct().collect()]
    assert got == _union_find_groups(rows)


def test_identity_groups_chain(spark):
    # Made-up accounts: 1-2 share a phone, 2-3 an IP, 3-4 a phone; 5 is alone.
    rows = [(1, "10000000001", "9.9.9.1"), (2, "10000000001", "8.8.8.8"), (3, "10000000003", "8.8.8.8"),
            (4, "10000000003", "7.7.7.7"), (5, "10000000005", "6.6.6.6"), (6, "Null", "unknown")]
    from lessonlog.operators.identity import shared_identity_groups

    df = spark.createDataFrame(rows, "uid long, phone string, ip string")
    got = {r.uid: (r.group_id, r.group_size) for r in shared_identity_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_order_propensity_auc(spark, sf001, scratch_dir):
    from lessonlog.operators.models import order_propensity

    scores, auc = order_propensity(behavior(spark, sf001), scratch_dir)
    assert auc is not None and auc >= 0.65
    rows = scores.collect()
    assert len({r.uid for r in rows}) == len(rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.in_test == (r.uid % 5 == 0) for r in rows)
    assert os.path.isdir(os.path.join(scratch_dir, "model"))


def test_user_segments_cover_every_user(spark, sf001):
    seg = models.user_segments(spark, sf001, k=4)
    users = behavior(spark, sf001).select("uid").distinct().count()
    assert seg.count() == users and seg.select("uid").distinct().count() == users
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_identity_groups_long_chain(spark):
    # Made-up accounts: neighbours in a chain of 40 share a phone or an IP, alternately.
    from lessonlog.operators.identity import shared_identity_groups

    rows = []
    for i in range(40):
        phone = f"1{(i // 2):010d}"
        ip = f"10.0.{((i + 1) // 2) % 256}.{((i + 1) // 2) // 256}"
        rows.append((1000 - i, phone, ip))
    df = spark.createDataFrame(rows, "uid long, phone string, ip string")
    got = {r.uid: (r.group_id, r.group_size) for r in shared_identity_groups(df).collect()}
    assert got == {1000 - i: (961, 40) for i in range(40)}


def test_identity_rounds_do_not_multiply_size_estimates(spark):
    # Made-up accounts: neighbours in a chain of 40 share a phone or an IP, so labels take several rounds.
    from lessonlog.operators.identity import shared_identity_groups

    rows = [(i, f"1{i // 2:010d}", f"10.0.0.{(i + 1) // 2}") for i in range(40)]
    groups = shared_identity_groups(spark.createDataFrame(rows, "uid long, phone string, ip string"))
    estimate = groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimate)) < 1 << 200


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    from pyspark.sql import functions as F

    from lessonlog.operators.quality import sampled_events_by_key

    df = behavior(spark, sf001).select("*", F.col("_metadata.row_index").alias("_row"))
    a = sampled_events_by_key(df, 0.05, 7, ["_row"])
    b = sampled_events_by_key(df.repartition(7), 0.05, 7, ["_row"])
    assert sorted(r._row for r in a.collect()) == sorted(r._row for r in b.collect())
