"""Jobs over the message table: offsets, gaps, lag, retries and line repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import offsets as ops
from lessonlog.operators.records import repair_lines
from lessonlog.plans.common import messages
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.tables import read_table

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, part_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
  CAST(count(*) AS BIGINT) AS messages
FROM behavior_messages GROUP BY topic, part_id
"""

RESUME_FROM_OFFSETS_SQL = """
SELECT m.topic, m.part_id, m.msg_offset, m.msg_key, m.value
FROM behavior_messages m LEFT JOIN topic_offsets o ON o.topic = m.topic AND o.part_id = m.part_id
WHERE m.topic = 'user-behavior' AND (o.offset IS NULL OR m.msg_offset >= o.offset)
"""

STORE_OFFSETS_SQL = """
WITH c AS (
  SELECT m.topic, m.part_id, max(m.msg_offset) + 1 AS until_offset
  FROM behavior_messages m LEFT JOIN topic_offsets o ON o.topic = m.topic AND o.part_id = m.part_id
  WHERE m.topic = 'user-behavior' AND (o.offset IS NULL OR m.msg_offset >= o.offset)
  GROUP BY m.topic, m.part_id)
SELECT coalesce(o.topic, c.topic) AS topic, coalesce(o.part_id, c.part_id) AS part_id,
  coalesce(greatest(o.offset, c.until_offset), o.offset, c.until_offset) AS offset
FROM topic_offsets o FULL OUTER JOIN c ON o.topic = c.topic AND o.part_id = c.part_id
"""

OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, part_id, msg_offset FROM behavior_messages),
l AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, part_id ORDER BY msg_offset) AS a FROM d)
SELECT topic, part_id, a + 1 AS gap_start, msg_offset - 1 AS gap_end, msg_offset - a - 1 AS missing
FROM l WHERE a IS NOT NULL AND msg_offset > a + 1
"""

MESSAGE_LAG_REPORT_SQL = """
WITH p AS (
  SELECT topic, part_id, CAST(msg_time AS DATE) AS arrival_day, msg_time,
    string_split(rtrim(value, chr(9)), chr(9)) AS f FROM behavior_messages),
q AS (
  SELECT *, CASE WHEN len(f) = 17 AND regexp_full_match(f[17], '[0-9]+') AND try_cast(f[17] AS BIGINT) <= 253402300799
    THEN try_cast(f[17] AS BIGINT) END AS t FROM p)
SELECT topic, part_id, arrival_day, CAST(count(*) AS BIGINT) AS messages, CAST(count(t) AS BIGINT) AS parsed,
  avg(epoch_us(msg_time) / 1e6 - t) AS avg_lag_seconds, max(epoch_us(msg_time) / 1e6 - t) AS max_lag_seconds
FROM q GROUP BY topic, part_id, arrival_day
"""

PRODUCER_RETRY_REPORT_SQL = """
SELECT topic, part_id, msg_key, value, CAST(count(*) AS BIGINT) AS copies,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM behavior_messages GROUP BY topic, part_id, msg_key, value HAVING count(*) > 1
"""

REPAIR_USERNAMES_SQL = """
WITH p AS (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM behavior_messages)
SELECT topic, part_id, msg_offset,
  CASE WHEN len(f) = 17 THEN array_to_string(
         list_concat([f[1], CASE WHEN f[2] IN ('', 'Null') THEN f[2] ELSE replace(f[2], chr(10), '') END], f[3:17]), chr(9))
       ELSE value END AS value
FROM p
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT topic, part_id, min(msg_offset) AS msg_offset, msg_key, value
FROM behavior_messages GROUP BY topic, part_id, msg_key, value
"""


def batch_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range covered per topic partition, the whole table taken as one batch."""
    return ops.batch_offset_ranges(messages(spark, base_dir))


def resume_from_offsets(spark: SparkSession, base_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Messages a restarted consumer of ``topic`` still has to read."""
    offsets = read_table(spark, base_dir, "topic_offsets")
    unread = ops.unread_messages(messages(spark, base_dir), offsets, topic)
    return unread.select("topic", "part_id", "msg_offset", "msg_key", "value")


def store_offsets(spark: SparkSession, base_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """The offset table after consuming ``topic`` from its stored offsets to the end."""
    offsets = read_table(spark, base_dir, "topic_offsets")
    consumed = ops.batch_offset_ranges(ops.unread_messages(messages(spark, base_dir), offsets, topic))
    return ops.advance_offsets(offsets, consumed)


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return ops.offset_gap_report(messages(spark, base_dir))


def message_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between event time and arrival in the stream, per partition and arrival day."""
    return ops.message_lag_report(messages(spark, base_dir))


def producer_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages sent more than once to one partition."""
    return ops.producer_retry_report(messages(spark, base_dir))


def repair_usernames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with line feeds removed from the user-name field of valid lines."""
    m = messages(spark, base_dir).select("topic", "part_id", "msg_offset", "value")
    return repair_lines(m)


def dedup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message table without producer retries: the first copy of each repeated message."""
    return ops.first_copies(messages(spark, base_dir))
