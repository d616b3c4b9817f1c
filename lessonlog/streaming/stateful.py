"""De-duplication of producer retries with stream state.

``first_copies`` runs per key with ``applyInPandasWithState``: each micro-batch hands the
new rows of a key to a pandas function together with that key's state, and
state expires with event-time timeouts, so it stays bounded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The pandas functions below run in Python workers. Pickling this module's
# functions by value ships their code with the query, so executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUP_KEYS = ["topic", "part_id", "msg_key", "value"]
DEDUP_OUT = "topic string, part_id int, msg_offset long, msg_key string, value string"


def _seconds(delay: str) -> int:
    """Seconds of a delay such as '31 days', '6 hours' or '1800 seconds'."""
    n, unit = delay.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit.rstrip("s")]
    return int(n) * scale


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def first_arrivals(stream: DataFrame, retention: str = "31 days") -> DataFrame:
    """Messages without producer retries: the first copy to arrive of equal (topic, part_id, msg_key, value).

    Spark's own de-duplication, kept in the JVM state store. A key is kept
    until the arrival-time watermark (``msg_time`` minus ``retention``) passes
    its first arrival plus ``retention``. The first copy to arrive is the one
    with the smallest offset whenever a partition's messages arrive in offset
    order, as Kafka delivers them; use ``first_copies`` for a source that
    may deliver them out of order.
    """
    timed = stream.withWatermark("msg_time", retention)
    deduped = timed.dropDuplicatesWithinWatermark(DEDUP_KEYS)
    return deduped.select("topic", "part_id", "msg_offset", "msg_key", "value")


def first_copies(stream: DataFrame, retention: str = "31 days") -> DataFrame:
    """Messages without producer retries: of equal (topic, part_id, msg_key, value), the smallest offset.

    A key is remembered until ``retention`` of arrival time (``msg_time``)
    has passed its last copy; a copy arriving later than that passes again.
    Copies within one batch are compared directly, so the smallest offset of
    the batch is the one kept even when a source delivers a partition out of
    offset order. Each key costs one pandas call per batch it appears in,
    which makes this slower than ``first_arrivals``.
    """
    retention_ms = _seconds(retention) * 1000

    def keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True)
        last_seen = _ms(rows["msg_time"].max())
        deadline = max(last_seen + retention_ms, state.getCurrentWatermarkMs() + 1)
        if state.exists:
            state.update((max(state.get[0], deadline),))
            state.setTimeoutTimestamp(max(state.get[0], deadline))
            return
        first = rows.loc[[rows["msg_offset"].idxmin()], ["topic", "part_id", "msg_offset", "msg_key", "value"]]
        state.update((deadline,))
        state.setTimeoutTimestamp(deadline)
        yield first

    timed = stream.withWatermark("msg_time", retention)
    return timed.groupBy(*DEDUP_KEYS).applyInPandasWithState(
        keep_first, DEDUP_OUT, "expires long", "append", GroupStateTimeout.EventTimeTimeout
    )
