"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``trigger`` is a processing-time interval such as "15 seconds"; ``None``
    processes everything available now and stops (for backfills and tests).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input, then stop; raises if the query failed."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
