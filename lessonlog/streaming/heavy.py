"""Accounts that produce an outsized share of a day's events, found while the stream runs.

Per day there is one frequent-items sketch, which keeps the counts of the
heaviest accounts and merges with others. Its size does not depend on how many
accounts there are. Sketches and stream offsets are committed together, so a
batch that is read again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lessonlog.operators.offsets import advance_offsets, batch_offset_ranges, unread_messages
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.serving import SnapshotStore
from lessonlog.streaming.events import parsed_messages
from lessonlog.streaming.orders import OFFSETS_SCHEMA
from lessonlog.streaming.runner import start

#: Accounts a sketch tracks; counts are exact up to three quarters of them, and off by about 3.5 / TRACKED of a day's events beyond.
TRACKED = 4096
#: An account is heavy with this share of a day's events, and at least so many. No more than 1 / SHARE accounts can be.
SHARE, LEAST = 0.045, 18


def day_counts(messages: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """dt, events, accounts: the messages of each event day, and the sketch of who sent them."""
    sketch = F.expr(f"approx_top_k_accumulate(uid, {TRACKED})").alias("accounts")
    return parsed_messages(messages, topic).where(F.col("uid").isNotNull()).groupBy("dt").agg(F.count(F.lit(1)).alias("events"), sketch)


def accounts_store(spark, root: str) -> SnapshotStore:
    """Serving store of the day sketches and the stream offsets they include."""
    sketch = spark.range(0).agg(F.expr(f"approx_top_k_accumulate(id, {TRACKED})")).schema[0].dataType
    days = T.StructType([T.StructField("dt", T.StringType()), T.StructField("events", T.LongType()), T.StructField("accounts", sketch)])
    return SnapshotStore(spark, root, {"days": days, "offsets": OFFSETS_SCHEMA})


def watch_accounts(
    stream: DataFrame, store: SnapshotStore, checkpoint: str, trigger: str | None = "15 seconds", topic: str = EVENT_TOPIC
) -> StreamingQuery:
    """Start adding each batch's accounts to the day sketches in ``store``."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        offsets = store.read("offsets")
        fresh = unread_messages(batch, offsets, topic).persist()
        try:
            if not fresh.isEmpty():
                both = store.read("days").unionByName(day_counts(fresh, topic))
                merged = both.groupBy("dt").agg(F.sum("events").alias("events"), F.expr("approx_top_k_combine(accounts)").alias("accounts"))
                store.commit({"days": merged, "offsets": advance_offsets(offsets, batch_offset_ranges(fresh))})
        finally:
            fresh.unpersist()

    return start(stream.where(F.col("topic") == topic).writeStream.foreachBatch(commit), checkpoint, trigger)


def heavy_accounts(store: SnapshotStore) -> DataFrame:
    """dt, uid, events_estimate, day_events of the accounts that are heavy by what was read so far."""
    most = int(1 / SHARE) + 1
    top = store.read("days").select("dt", F.col("events").alias("day_events"), F.expr(f"inline(approx_top_k_estimate(accounts, {most}))"))
    heavy = (F.col("count") >= LEAST) & (F.col("count") >= SHARE * F.col("day_events"))
    return top.where(heavy).select("dt", F.col("item").alias("uid"), F.col("count").alias("events_estimate"), "day_events")
