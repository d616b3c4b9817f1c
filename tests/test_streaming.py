"""Streams over several micro-batches equal the one-pass answer, across restarts and replays.

The sf0.01 message table is cut into files by arrival time; the file source
reads one file per trigger, so each file is one micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.operators.offsets import first_copies
from lessonlog.schema import MESSAGE_SCHEMA
from lessonlog.sources.serving import SnapshotStore
from lessonlog.sources.tables import read_table
from lessonlog.streaming import counts, drills, orders

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The message table as PARTS files in arrival order, with increasing modification times."""
    folder = str(tmp_path_factory.mktemp("landing"))
    msgs = read_table(spark, sf001, "behavior_messages")
    bounds = msgs.select(F.percentile_approx(F.unix_micros("msg_time"), [i / PARTS for i in range(1, PARTS)], 10000)).first()[0]
    files = []
    for i in range(PARTS):
        t = F.unix_micros("msg_time")
        cond = F.lit(True)
        if i > 0:
            cond = cond & (t > bounds[i - 1])
        if i < PARTS - 1:
            cond = cond & (t <= bounds[i])
        part = os.path.join(folder, f"part{i}")
        msgs.where(cond).coalesce(1).write.parquet(part)
        files.append(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")))
    return files


def stage(files, upto, scratch):
    """A landing folder holding the first ``upto`` files, oldest first by modification time."""
    os.makedirs(scratch, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(scratch, f"m{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)
            os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    return scratch


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_aborted_commit_is_invisible(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"), {"a": schema, "b": schema})
    store.commit({"a": spark.createDataFrame([("x", 1)], schema), "b": spark.createDataFrame([("y", 2)], schema)})
    # A crashed commit: version 2 written without its success marker.
    spark.createDataFrame([("x", 99)], schema).withColumn("kind", F.lit("a")).write.partitionBy("kind").parquet(
        os.path.join(scratch_dir, "store", "v000000000002")
    )
    os.remove(os.path.join(scratch_dir, "store", "v000000000002", "_SUCCESS"))
    assert store.latest() == 1 and store.read("a").first().n == 1
    assert store.commit({"a": spark.createDataFrame([("x", 3)], schema)}) == 2
    assert store.read("a").first().n == 3 and store.read("b").first().n == 2


def test_drill_notices_half_a_commit(spark, scratch_dir, monkeypatch):
    start = {"totals": spark.createDataFrame([], orders.TOTALS_SCHEMA), "offsets": spark.createDataFrame([], orders.OFFSETS_SCHEMA)}
    ranges = spark.createDataFrame([(0, 2**32 - 1, "CN", "here")], "ip_start long, ip_end long, lang string, region string")
    line = "\t".join(["1", "ann", "f", "1", "0", "ios", "web", "wifi", "10.0.0.1", "10012345678", "7", "60", "0", "0", "1.0", "completeOrder", "1772600000"])
    when = dt.datetime(2026, 3, 4, 12)
    rows = [("user-behavior", p, o, "1", line, when) for p in (0, 1) for o in range(8)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    good = drills.restart_order_monitor(messages, ranges, start, f"{scratch_dir}/good", lambda: 1772600000)
    assert {(r.kind, r.name, r.part, r.value) for r in good.collect()} == {
        ("total", "here", "2026-03-04", 16), ("offset", "user-behavior", "0", 8), ("offset", "user-behavior", "1", 8),
    }

    def totals_only(store, tables, meta=None):
        SnapshotStore.commit(store, {"totals": tables["totals"]})
        raise drills.BrokenCommit("after the totals, before the offsets")

    monkeypatch.setattr(drills.BreakingStore, "commit", totals_only)
    with pytest.raises(drills.DrillFailed):
        drills.restart_order_monitor(messages, ranges, start, f"{scratch_dir}/bad", lambda: 1772600000)
