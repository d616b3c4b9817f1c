"""Order counts per day and province from the event stream.

* ``enriched_orders``: stateless, one row per order message (append mode).
* ``running_totals``: a streaming count per key, upserted as absolute values
  into the serving store by ``foreachBatch``; Spark's checkpointed state keeps
  the counts across restarts.
* ``monitor_orders``: the serving store itself is the state. Every batch
  drops messages below the stored next offsets, counts the remaining orders
  of recent days, adds them to the stored totals and commits totals and
  offsets together. A replayed batch finds its offsets already stored and
  adds nothing; a failed commit leaves both tables as they were; a lost
  checkpoint re-reads from the stored offsets without double counting.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lessonlog.operators.geo import RangeBlocks, checked_range_blocks
from lessonlog.operators.offsets import advance_offsets, batch_offset_ranges, unread_messages
from lessonlog.operators.orders import filter_recent_days, key_by_day_region, order_messages, orders_by_day_region
from lessonlog.schema import EVENT_TOPIC, OPEN_DAY_SECONDS
from lessonlog.sources.serving import SnapshotStore, upsert
from lessonlog.streaming.runner import start

TOTALS_SCHEMA = T.StructType(
    [T.StructField("province", T.StringType()), T.StructField("cnt", T.LongType()), T.StructField("dt", T.StringType())]
)
OFFSETS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("part_id", T.IntegerType()), T.StructField("offset", T.LongType())]
)


def serving_store(spark, root: str) -> SnapshotStore:
    """The serving store of order totals and stream offsets at ``root``."""
    return SnapshotStore(spark, root, {"totals": TOTALS_SCHEMA, "offsets": OFFSETS_SCHEMA})


def enriched_orders(stream: DataFrame, ranges: DataFrame, topic: str = EVENT_TOPIC, tz: str = "UTC", lang: str = "CN") -> DataFrame:
    """topic, part_id, msg_offset, dt, province for every order message (a stateless stream)."""
    orders = order_messages(stream.where(F.col("topic") == topic))
    keyed = key_by_day_region(orders, ranges, tz, lang)
    return keyed.select("topic", "part_id", "msg_offset", "dt", "province")


def running_totals(
    stream: DataFrame,
    ranges: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    trigger: str | None = "15 seconds",
    topic: str = EVENT_TOPIC,
    tz: str = "UTC",
) -> StreamingQuery:
    """Start the running-count query; each batch upserts the changed absolute counts."""
    counts = enriched_orders(stream, ranges, topic, tz).groupBy("province", "dt").agg(F.count(F.lit(1)).alias("cnt"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("province", "cnt", "dt").persist()  # used twice, evaluated once
        store.commit({"totals": upsert(store.read("totals"), changed, ["province", "dt"])})
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(commit)
    return start(writer, checkpoint, trigger)


def monitor_batch(
    batch: DataFrame,
    store: SnapshotStore,
    ranges: DataFrame | RangeBlocks,
    now_seconds: float,
    topic: str = EVENT_TOPIC,
    tz: str = "UTC",
    horizon: int = OPEN_DAY_SECONDS,
) -> int | None:
    """Apply one micro-batch of raw messages to the store; returns the committed version or None."""
    offsets = store.read("offsets")
    fresh = unread_messages(batch, offsets, topic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if fresh.isEmpty():
            return None
        consumed = batch_offset_ranges(fresh)
        new = orders_by_day_region(key_by_day_region(order_messages(fresh), ranges, tz))
        recent = filter_recent_days(new, F.lit(now_seconds), tz, horizon).withColumnRenamed("cnt", "_new")
        totals = store.read("totals")
        merged = totals.join(recent, ["province", "dt"], "full_outer").select(
            "province", (F.coalesce(F.col("cnt"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))).alias("cnt"), "dt"
        )
        return store.commit({"totals": merged, "offsets": advance_offsets(offsets, consumed)})
    finally:
        fresh.unpersist()


def monitor_orders(
    stream: DataFrame,
    ranges: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    trigger: str | None = "15 seconds",
    now: Callable[[], float] = time.time,
    topic: str = EVENT_TOPIC,
    tz: str = "UTC",
) -> StreamingQuery:
    """Start the order monitor: raw messages of ``topic`` to totals and offsets, committed together.

    ``now`` is read once per batch (epoch seconds); a day is updated while it
    began less than 48 hours before it. The IP ranges are checked once, at the start.
    """
    raw = stream.where(F.col("topic") == topic)
    blocks = checked_range_blocks(ranges)

    def commit(batch: DataFrame, batch_id: int) -> None:
        monitor_batch(batch, store, blocks, now(), topic, tz)

    writer = raw.writeStream.foreachBatch(commit)
    return start(writer, checkpoint, trigger)
