"""Continuously updated counts from the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lessonlog.functions.dates import MAX_SECONDS
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.serving import SnapshotStore, upsert
from lessonlog.streaming.events import parsed_messages
from lessonlog.streaming.runner import start

VIEWERS_SCHEMA = T.StructType([T.StructField("dt", T.StringType()), T.StructField("viewers", T.LongType())])
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def viewer_pairs(stream: DataFrame, topic: str = EVENT_TOPIC, watermark: str | None = None) -> DataFrame:
    """Each (dt, uid) of a video start once: a streaming de-duplication.

    The de-duplication state holds one entry per (day, viewer). With a
    ``watermark`` delay on event time, entries of days older than the delay
    are dropped, and events later than that no longer count.
    """
    rows = parsed_messages(stream, topic).where((F.col("event_key") == "startVideo") & F.col("uid").isNotNull())
    rows = rows.select("dt", "uid", F.timestamp_seconds("event_time").alias("ts"))
    if watermark:
        return rows.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["dt", "uid"])
    return rows.dropDuplicates(["dt", "uid"])


def daily_viewers(
    stream: DataFrame, store: SnapshotStore, checkpoint: str, trigger: str | None = "15 seconds",
    topic: str = EVENT_TOPIC, watermark: str | None = None,
) -> StreamingQuery:
    """Start the viewer count in update mode, replacing the stored count of each day that changes.

    Counts are absolute, so a replayed batch changes nothing, and after a lost
    checkpoint reading the stream from its start leads to the same counts.
    """
    viewers = viewer_pairs(stream, topic, watermark).groupBy("dt").agg(F.count(F.lit(1)).alias("viewers"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()  # used twice, evaluated once
        store.commit({"viewers": upsert(store.read("viewers"), changed, ["dt"])})
        changed.unpersist()

    return start(viewers.writeStream.outputMode("update").foreachBatch(commit), checkpoint, trigger)


def viewers_store(spark, root: str) -> SnapshotStore:
    """Serving store of the daily viewer counts."""
    return SnapshotStore(spark, root, {"viewers": VIEWERS_SCHEMA})


def hourly_counts(stream: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """window_start, event_key, events per UTC hour of event time (a streaming aggregation).

    No watermark: late events update their own hour. State is one counter per
    hour and key, so it grows with time only.
    """
    rows = parsed_messages(stream, topic).where(F.col("event_time") <= MAX_SECONDS)
    hours = rows.select(F.window(F.timestamp_seconds("event_time"), "1 hour").start.alias("window_start"), "event_key")
    return hours.groupBy("window_start", "event_key").agg(F.count(F.lit(1)).alias("events"))


def hourly_event_counts(
    stream: DataFrame, store: SnapshotStore, checkpoint: str, trigger: str | None = "15 seconds", topic: str = EVENT_TOPIC
) -> StreamingQuery:
    """Start the hourly counts in update mode, upserting changed counts into the store."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()  # used twice, evaluated once
        store.commit({"hourly": upsert(store.read("hourly"), changed, ["window_start", "event_key"])})
        changed.unpersist()

    return start(hourly_counts(stream, topic).writeStream.outputMode("update").foreachBatch(commit), checkpoint, trigger)


def hourly_store(spark, root: str) -> SnapshotStore:
    """Serving store of the hourly event counts."""
    return SnapshotStore(spark, root, {"hourly": HOURLY_SCHEMA})
