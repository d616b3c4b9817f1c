"""Row predicates on the behaviour table. Event keys always match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_is(key: str) -> Column:
    """``event_key`` equals ``key`` exactly (case-sensitive, no trimming); NULL for a NULL key.

    Meant for ``where`` and ``when``, which treat NULL as false. A plain
    comparison reaches the Parquet scan as a pushed filter.
    """
    return F.col("event_key") == F.lit(key)


def watched_seconds() -> Column:
    """``end_video_time - start_video_time`` (NULL when either is NULL)."""
    return F.col("end_video_time") - F.col("start_video_time")


def is_completed_video() -> Column:
    """An 'endVideo' row watched for at least the video length, all three values present.

    Never NULL for an 'endVideo' row; like ``key_is`` it is meant for ``where`` and ``when``.
    """
    present = F.col("end_video_time").isNotNull() & F.col("start_video_time").isNotNull() & F.col("video_length").isNotNull()
    return key_is("endVideo") & present & (watched_seconds() >= F.col("video_length"))


def flag(c: Column) -> Column:
    """1 for true, 0 for false or NULL, as INT."""
    return F.when(c, 1).otherwise(0)
