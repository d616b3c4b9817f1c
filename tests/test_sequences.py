"""Chunked per-user sequences equal a plain per-user computation, whatever the chunk size.

Event rows are random and made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from lessonlog.operators.users import user_attribute_history, user_journey_paths, user_sessions
from lessonlog.schema import BEHAVIOR_SCHEMA

KEYS = ["startApp", "startVideo", "endVideo", "completeOrder", None]


def random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        uid = rnd.choice([1, 2, 3, 900000000, 900000000, 900000000])
        t = rnd.choice([None] + [rnd.randrange(0, 4 * 86400) for _ in range(8)])
        rows.append((uid, "u", "F", 1, 0, "ios", rnd.choice(["auto", None, "huawei"]), "4G", "1.1.1.1", "1", 1, 300,
                     0, 0, rnd.choice(["1.0", "2.0", None]), rnd.choice(KEYS), t, "20240101"))
    return rows + rows[:20]


def brute_sessions(rows, gap):
    by_user = {}
    for r in rows:
        if r[16] is not None:
            by_user.setdefault(r[0], []).append((r[16], r[15]))
    out = set()
    for uid, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, k in evs:
            if cur is None or t - cur[2] > gap:
                if cur:
                    out.add((uid, cur[0], cur[2], cur[3], len(cur[4])))
                cur = [t, None, t, 0, set()]
            cur[2] = t
            cur[3] += 1
            if k is not None:
                cur[4].add(k)
        out.add((uid, cur[0], cur[2], cur[3], len(cur[4])))
    return out


@pytest.mark.parametrize(("seed", "chunk"), [(1, 3600), (2, 600), (3, 86400), (4, 97)])
def test_sessions(spark, seed, chunk):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    got = {tuple(r) for r in user_sessions(df, 1800, chunk).select(
        "uid", "session_start", "session_end", "events", "distinct_keys").collect()}
    assert got == brute_sessions(rows, 1800)


def _key(v):
    return (v is not None, v or "")


def brute_history(rows):
    by_user = {}
    for r in set(rows):
        if r[16] is not None:
            by_user.setdefault(r[0], set()).add((r[16], r[14], r[6]))
    out = set()
    for uid, evs in by_user.items():
        evs = sorted(evs, key=lambda e: (e[0], _key(e[1]), _key(e[2])))
        starts = [e for i, e in enumerate(evs) if i == 0 or (evs[i - 1][1], evs[i - 1][2]) != (e[1], e[2])]
        for i, s in enumerate(starts):
            out.add((uid, s[1], s[2], s[0], starts[i + 1][0] if i + 1 < len(starts) else None))
    return out


@pytest.mark.parametrize(("seed", "chunk"), [(5, 3600), (6, 500), (7, 10**9)])
def test_attribute_history(spark, seed, chunk):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    got = {tuple(r) for r in user_attribute_history(df, chunk).collect()}
    assert got == brute_history(rows)


def brute_paths(rows):
    steps = {}
    for r in rows:
        if r[16] is not None and r[15] is not None:
            steps.setdefault((r[0], r[16] // 86400), set()).add((r[16], r[15]))
    counts = {}
    for evs in steps.values():
        keys = [k for _, k in sorted(evs)]
        path = [k for i, k in enumerate(keys) if i == 0 or keys[i - 1] != k]
        p = ">".join(path)
        counts[p] = counts.get(p, 0) + 1
    return counts


@pytest.mark.parametrize(("seed", "chunk"), [(8, 3600), (9, 300)])
def test_journey_paths(spark, seed, chunk):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    got = {r.path: r.journeys for r in user_journey_paths(df, chunk).collect()}
    assert got == brute_paths(rows)


@pytest.mark.parametrize("chunk", [3600, 7, 10**9])
def test_unpaid_orders_boundaries(spark, chunk):
    from lessonlog.operators.activity import unpaid_order_report

    def row(uid, key, t, dt):
        return (uid, "u", "F", 1, 0, "ios", "auto", "4G", "1.1.1.1", "1", 1, 300, 0, 0, "1.0", key, t, dt)

    # Made-up visits and orders around a one-hour window.
    rows = [
        row(1, "enterOrderPage", 1000, "d1"), row(1, "completeOrder", 1000, "d1"),        # order at the visit: paid
        row(2, "enterOrderPage", 1000, "d1"), row(2, "completeOrder", 4600, "d1"),        # exactly the window: paid
        row(3, "enterOrderPage", 1000, "d1"), row(3, "completeOrder", 4601, "d1"),        # one second late: unpaid
        row(4, "enterOrderPage", 1000, "d1"), row(4, "completeOrder", 999, "d1"),         # order before: unpaid
        row(5, "enterOrderPage", 2000, "d1"), row(5, "enterOrderPage", 1000, "d1"),
        row(5, "completeOrder", 4000, "d1"),                                               # first visit counts: paid
        row(6, "enterOrderPage", None, "d1"),                                              # no time: not a visitor
        row(7, "enterOrderPage", 90000, "d2"), row(7, "enterOrderPage", 1000, "d1"),
        row(7, "completeOrder", 90500, "d2"),                                              # d1 unpaid, d2 paid
    ]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    got = {r.dt: (r.visitors, r.unpaid) for r in unpaid_order_report(df, 3600, chunk).collect()}
    assert got == {"d1": (6, 3), "d2": (1, 0)}


@pytest.mark.parametrize(("seed", "chunk"), [(10, 3600), (11, 50), (12, 10**9)])
def test_time_to_first_order(spark, seed, chunk):
    from lessonlog.operators.activity import time_to_first_order

    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        uid = rnd.choice([1, 2, 3, 4, 900000000])
        key = rnd.choice(["startApp", "completeOrder", "completeOrder", "startVideo"])
        t = rnd.choice([None, rnd.randrange(0, 20000)])
        rows.append((uid, "u", "F", 1, 0, "ios", "auto", "4G", "1.1.1.1", "1", 1, 300, 0, 0, "1.0", key, t, "20240101"))
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    expected = {}
    for uid in {r[0] for r in rows}:
        starts = [r[16] for r in rows if r[0] == uid and r[15] == "startApp" and r[16] is not None]
        if not starts:
            continue
        s = min(starts)
        later = [r[16] for r in rows if r[0] == uid and r[15] == "completeOrder" and r[16] is not None and r[16] >= s]
        if later:
            expected[uid] = (s, min(later), min(later) - s)
    got = {r.uid: (r.first_start, r.first_order, r.seconds_to_order) for r in time_to_first_order(df, chunk).collect()}
    assert got == expected
