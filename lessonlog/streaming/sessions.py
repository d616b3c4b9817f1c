"""User sessions built while the stream runs.

Each batch is cut into sessions of its own, and these parts are all that is
kept. Parts join wherever they meet, so a late event still lands in its session,
or links two, and no event is ever too late. A heavy account is cut into hours
in both steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlog.operators.offsets import advance_offsets, batch_offset_ranges, unread_messages
from lessonlog.operators.users import merge_sessions, sessions_of
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.serving import SnapshotStore
from lessonlog.streaming.events import parsed_messages
from lessonlog.streaming.orders import OFFSETS_SCHEMA
from lessonlog.streaming.runner import start

PART_SCHEMA = "uid long, session_start long, session_end long, events long, version int"


def sessions_in(messages: DataFrame, topic: str = EVENT_TOPIC, gap: int = 1800) -> DataFrame:
    """uid, session_start, session_end, events of these messages alone."""
    times = parsed_messages(messages, topic).where(F.col("uid").isNotNull()).groupBy("uid", "event_time").agg(F.count(F.lit(1)).alias("copies"))
    return sessions_of(times, gap).groupBy("uid", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("copies").alias("events")
    )


def _offsets(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{root}/offsets", {"offsets": OFFSETS_SCHEMA})


def watch_sessions(
    stream: DataFrame, root: str, checkpoint: str, trigger: str | None = "15 seconds", topic: str = EVENT_TOPIC
) -> StreamingQuery:
    """Start adding each batch's sessions to those under ``root``.

    Parts count once the stream offsets they include are committed. A batch
    that breaks off before is written again in the same place, and one that is
    replayed later, also after a lost checkpoint, holds nothing new.
    """
    store = _offsets(stream.sparkSession, root)

    def commit(batch: DataFrame, batch_id: int) -> None:
        offsets = store.read("offsets")
        fresh = unread_messages(batch, offsets, topic).persist()
        try:
            if not fresh.isEmpty():
                version = (store.latest() or 0) + 1
                sessions_in(fresh, topic).write.mode("overwrite").parquet(f"{root}/parts/version={version}")
                store.commit({"offsets": advance_offsets(offsets, batch_offset_ranges(fresh))})
        finally:
            fresh.unpersist()

    return start(stream.where(F.col("topic") == topic).writeStream.foreachBatch(commit), checkpoint, trigger)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """uid, session_start, session_end, events: all sessions of what was read so far."""
    newest = _offsets(spark, root).latest()
    if newest is None:
        return spark.createDataFrame([], PART_SCHEMA).drop("version")
    return merge_sessions(spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts").where(F.col("version") <= newest))
