"""Stream bookkeeping: offset ranges, resume points, gaps, lag and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.fields import event_time_value, is_valid_line, nth_field
from lessonlog.operators.sequences import with_previous
from lessonlog.schema import EVENT_TIME


def batch_offset_ranges(messages: DataFrame) -> DataFrame:
    """topic, part_id, from_offset, until_offset (exclusive), messages: before any filter."""
    return messages.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def unread_messages(messages: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after their partition's stored next offset.

    Partitions without a stored offset are read from their first message. The
    offset table holds one row per topic partition (bounded by the topic's
    partition count, not by the data), so it is broadcast.
    """
    stored = offsets.where(F.col("topic") == topic).select("part_id", F.col("offset").alias("_from"))
    m = messages.where(F.col("topic") == topic)
    j = m.join(F.broadcast(stored), "part_id", "left")
    return j.where(F.col("_from").isNull() | (F.col("msg_offset") >= F.col("_from"))).drop("_from")


def advance_offsets(offsets: DataFrame, consumed_ranges: DataFrame) -> DataFrame:
    """The offset table after consuming: next offset = until_offset, never moving back.

    Partitions first seen in ``consumed_ranges`` are inserted; other rows,
    including other topics, are unchanged.
    """
    c = consumed_ranges.select("topic", "part_id", F.col("until_offset").alias("_until"))
    j = offsets.join(c, ["topic", "part_id"], "full_outer")
    new = F.greatest(F.col("offset"), F.col("_until"))
    return j.select("topic", "part_id", F.coalesce(new, F.col("offset"), F.col("_until")).alias("offset"))


def offset_gap_report(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """topic, part_id, gap_start, gap_end, missing for each hole in a partition's offsets.

    The neighbour of an offset is found within offset chunks of ``chunk``
    offsets, with the chunk's first offset paired to the last offset of the
    previous non-empty chunk, so a hot partition is spread over many tasks.
    """
    offs = messages.select("topic", "part_id", "msg_offset").distinct()
    offs = offs.withColumn("_chunk", F.floor(F.col("msg_offset") / chunk))
    prev = with_previous(offs, ["topic", "part_id"], ["msg_offset"], ["msg_offset"], "_chunk")
    a = F.col("_prev.msg_offset")
    gaps = prev.where(a.isNotNull() & (F.col("msg_offset") > a + 1))
    return gaps.select(
        "topic", "part_id", (a + 1).alias("gap_start"), (F.col("msg_offset") - 1).alias("gap_end"),
        (F.col("msg_offset") - a - 1).alias("missing"),
    )


def message_lag_report(messages: DataFrame) -> DataFrame:
    """topic, part_id, arrival_day, messages, parsed, avg_lag_seconds, max_lag_seconds."""
    t = F.when(is_valid_line("value"), event_time_value(nth_field("value", EVENT_TIME)))
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("msg_time") / 86_400_000_000).cast("int"))
    lag = F.unix_micros("msg_time") / 1e6 - t
    rows = messages.select("topic", "part_id", arrival.alias("arrival_day"), t.alias("_t"), lag.alias("_lag"))
    return rows.groupBy("topic", "part_id", "arrival_day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_t").alias("parsed"),
        F.avg("_lag").alias("avg_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def producer_retry_report(messages: DataFrame) -> DataFrame:
    """topic, part_id, msg_key, value, copies, first_offset, last_offset for repeated messages."""
    g = messages.groupBy("topic", "part_id", "msg_key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset")
    )
    return g.where(F.col("copies") > 1)


def first_copies(messages: DataFrame) -> DataFrame:
    """Each message once: the copy with the smallest offset of equal (topic, part_id, msg_key, value)."""
    keys = ["topic", "part_id", "msg_key", "value"]
    firsts = messages.groupBy(*keys).agg(F.min(F.struct("msg_offset", "msg_time")).alias("_m"))
    return firsts.select("topic", "part_id", F.col("_m.msg_offset").alias("msg_offset"), "msg_key", "value")
