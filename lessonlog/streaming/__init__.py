"""Structured Streaming jobs over the message stream.

Library functions take a streaming DataFrame of messages (from
``sources.messages``: files or Kafka) and either return a streaming
DataFrame for the caller's sink, or start a query with its sink and
checkpoint. The ``*_job`` functions of ``(spark, base_dir)`` read the
message table as a stream, drain it with an ``availableNow`` trigger into
a fresh folder, and return the sink's content.
"""
