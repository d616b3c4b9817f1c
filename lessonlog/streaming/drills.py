"""Drills: does a stream job come back from a stop and a broken commit with the right tables?"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.operators.offsets import batch_offset_ranges
from lessonlog.sources.messages import message_stream
from lessonlog.sources.serving import SnapshotStore
from lessonlog.streaming.orders import monitor_orders, serving_store


class DrillFailed(RuntimeError):
    """The tables after a stop differ from what they should be."""


class BrokenCommit(RuntimeError):
    """Raised in place of a commit."""


class BreakingStore(SnapshotStore):
    """A serving store whose job dies at the moment of the next commit."""

    def commit(self, tables, meta=None):
        raise BrokenCommit("commit broken off for the drill")


def land_in_order(messages: DataFrame, folder: str, part: int, parts: int) -> None:
    """Write slice ``part`` of ``parts`` of every topic partition, by offset, as new files under ``folder``.

    Landing the slices one after another feeds a stream as a live topic does.
    """
    # One row per topic partition, so it is broadcast.
    span = batch_offset_ranges(messages).select("topic", "part_id", "from_offset", "until_offset")
    place = F.floor((F.col("msg_offset") - F.col("from_offset")) * parts / (F.col("until_offset") - F.col("from_offset")))
    slice_ = messages.join(F.broadcast(span), ["topic", "part_id"]).where(place == part)
    slice_.select(*messages.columns).write.parquet(f"{folder}/slice-{part}")


def entries(store: SnapshotStore) -> DataFrame:
    """Both tables of the order monitor as rows (kind, name, part, value)."""
    totals = store.read("totals").select(F.lit("total").alias("kind"), F.col("province").alias("name"), F.col("dt").alias("part"), F.col("cnt").alias("value"))
    offsets = store.read("offsets")
    return totals.unionByName(
        offsets.select(F.lit("offset").alias("kind"), F.col("topic").alias("name"), F.col("part_id").cast(T.StringType()).alias("part"), F.col("offset").alias("value"))
    )


def must_equal(got: DataFrame, expected: DataFrame, what: str) -> None:
    """Raise ``DrillFailed`` unless both hold the same rows, equally often."""
    differ = got.exceptAll(expected).unionByName(expected.exceptAll(got)).limit(5).collect()
    if differ:
        raise DrillFailed(f"{what}: rows differ, such as {differ}")


def restart_order_monitor(
    messages: DataFrame, ranges: DataFrame, start: dict[str, DataFrame], root: str, now: Callable[[], float], parts: int = 4
) -> DataFrame:
    """Run the order monitor with a stop and a broken commit, and return the ``entries`` it ends with.

    The topic's messages land in ``parts`` slices. The monitor commits the
    first half and stops; its next batch dies at the commit, which must leave
    both tables as they were; then it is started again and reads the rest.
    ``start`` holds the tables it begins with (totals, offsets). Raises
    ``DrillFailed`` if the tables change at the broken commit or end up other
    than those of a monitor that reads everything at once.
    """
    spark, landing = messages.sparkSession, f"{root}/landing"

    def run(store: SnapshotStore, checkpoint: str) -> None:
        stream = message_stream(spark, f"{landing}/slice-*")
        monitor_orders(stream, ranges, store, f"{root}/{checkpoint}", trigger=None, now=now).awaitTermination()

    store = serving_store(spark, f"{root}/restarted")
    store.commit(start)
    for part in range(parts // 2):
        land_in_order(messages, landing, part, parts)
        run(store, "checkpoint")
    before, version = entries(store), store.latest()
    land_in_order(messages, landing, parts // 2, parts)
    try:
        run(BreakingStore(spark, store.root, store.schemas), "checkpoint")
    except Exception as e:
        if "BrokenCommit" not in str(e):
            raise
    else:
        raise DrillFailed("no batch reached the broken commit")
    # A new store, as a new process would open it.
    store = serving_store(spark, store.root)
    if store.latest() != version:
        raise DrillFailed("the broken commit left a new version")
    must_equal(entries(store), before, "after the broken commit")
    for part in range(parts // 2 + 1, parts):
        land_in_order(messages, landing, part, parts)
    run(store, "checkpoint")
    whole = serving_store(spark, f"{root}/uninterrupted")
    whole.commit(start)
    run(whole, "checkpoint-uninterrupted")
    must_equal(entries(store), entries(whole), "after the restart")
    return entries(store)
