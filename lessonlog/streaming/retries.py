"""The message stream without producer retries.

The table that the stream writes is also its memory: each batch leaves out what
the last hours of the table already hold. A retry that comes later than that
is written once more and folds when the table is read, so the result does not
depend on how messages are split into batches, and a batch that runs again,
also after a lost checkpoint, adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlog.sources.warehouse import path_exists
from lessonlog.streaming.runner import start

#: Messages that agree in these columns are copies; a missing key equals a missing key.
SAME = ["topic", "part_id", "msg_key", "value"]
WRITTEN_SCHEMA = "topic string, part_id int, msg_key string, value string, msg_offset long, hour long"


def drop_retries(
    stream: DataFrame, table: str, checkpoint: str, trigger: str | None = "15 seconds", memory_hours: int = 24
) -> StreamingQuery:
    """Start appending the first copy of each message to ``table``, partitioned by hour of arrival.

    A batch is compared with the messages that arrived up to ``memory_hours``
    before its first one. A copy with a smaller offset than the one written is
    written too.
    """
    spark = stream.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_micros("msg_time") / 3_600_000_000)
        first = batch.groupBy(*SAME).agg(F.min(F.struct("msg_offset", hour.alias("hour"))).alias("first"))
        fresh = first.select(*SAME, "first.*").persist()  # read for its first hour, then written
        try:
            if path_exists(spark, table):
                since = fresh.agg(F.min("hour")).first()[0]
                held = spark.read.schema(WRITTEN_SCHEMA).parquet(table).where(F.col("hour") >= F.lit(since).cast("long") - memory_hours)
                held = held.select(*[F.col(c).alias(f"_{c}") for c in (*SAME, "msg_offset")])
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SAME]
                new = fresh.join(held, [*same, F.col("_msg_offset") <= F.col("msg_offset")], "left_anti")
            else:
                new = fresh
            new.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(table)
        finally:
            fresh.unpersist()

    return start(stream.writeStream.foreachBatch(append), checkpoint, trigger)


def first_messages(spark: SparkSession, table: str) -> DataFrame:
    """topic, part_id, msg_offset, msg_key, value: of equal messages the one with the smallest offset."""
    copies = spark.read.schema(WRITTEN_SCHEMA).parquet(table).groupBy(*SAME).agg(F.min("msg_offset").alias("msg_offset"))
    return copies.select("topic", "part_id", "msg_offset", "msg_key", "value")
