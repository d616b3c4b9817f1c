"""Batch order counts per day and province, and their reconciliation with the serving table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.operators import orders as ops
from lessonlog.plans.common import behavior, ip_ranges, messages
from lessonlog.plans.sqlparts import ip_number_sql, order_counts_sql, order_messages_sql, region_join_sql, utc_day_sql
from lessonlog.schema import EVENT_TOPIC
from lessonlog.sources.tables import read_table

ORDERS_BY_DAY_REGION_SQL = f"""
WITH k AS (
  SELECT strftime({utc_day_sql('b.event_time')}, '%Y-%m-%d') AS dt, coalesce(r.region, '未知') AS province
  FROM user_behavior b {region_join_sql('r', ip_number_sql('b.ip'))}
  WHERE b.event_key = 'completeOrder' AND b.event_time IS NOT NULL)
SELECT province, CAST(count(*) AS BIGINT) AS cnt, dt FROM k GROUP BY province, dt
"""

REGIONAL_ORDER_RESTATEMENT_SQL = order_counts_sql()

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH rc AS ({order_counts_sql()})
SELECT coalesce(s.province, rc.province) AS province, coalesce(s.dt, rc.dt) AS dt, s.cnt AS stored_cnt,
  CAST(coalesce(rc.cnt, 0) AS BIGINT) AS recounted, CAST(coalesce(rc.cnt, 0) - coalesce(s.cnt, 0) AS BIGINT) AS diff
FROM order_totals s FULL OUTER JOIN rc ON s.province = rc.province AND s.dt = rc.dt
"""

FILTER_RECENT_DAYS_SQL = """
WITH d AS (SELECT *, CASE WHEN strftime(try_strptime(dt, '%Y-%m-%d'), '%Y-%m-%d') = dt
                            THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day FROM order_totals),
now AS (SELECT (max(day) + 1 - DATE '1970-01-01') * 86400 AS s FROM d)
SELECT province, cnt, dt FROM d, now
WHERE day IS NOT NULL AND now.s - (day - DATE '1970-01-01') * 86400 < 172800
"""


FILTER_COMPLETED_ORDERS_SQL = """
WITH p AS (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM behavior_messages),
o AS (
  SELECT topic, part_id, msg_offset,
    CASE WHEN regexp_full_match(f[17], '[0-9]+') AND try_cast(f[17] AS BIGINT) <= 253402300799 THEN try_cast(f[17] AS BIGINT) END AS event_time,
    f[9] AS ip
  FROM p WHERE len(f) = 17 AND f[16] = 'completeOrder')
SELECT * FROM o WHERE event_time IS NOT NULL
"""

KEY_BY_DAY_REGION_SQL = f"""
WITH o AS ({order_messages_sql()})
SELECT topic, part_id, msg_offset, strftime({utc_day_sql('t')}, '%Y-%m-%d') AS dt, coalesce(r.region, '未知') AS province
FROM o {region_join_sql('r', ip_number_sql('o.ip'))}
WHERE t IS NOT NULL AND t <= 253402300799
"""

DECODE_MESSAGES_SQL = """
SELECT concat(topic, '-', CAST(part_id AS VARCHAR)) AS key, value AS text FROM behavior_messages
"""


def filter_completed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages of every topic: valid lines keyed 'completeOrder' with a usable event time."""
    return ops.order_messages(messages(spark, base_dir)).select("topic", "part_id", "msg_offset", "event_time", "ip")


def key_by_day_region(spark: SparkSession, base_dir: str, topic: str = EVENT_TOPIC, tz: str = "UTC") -> DataFrame:
    """Each order message of ``topic`` with its calendar day and province."""
    orders = ops.order_messages(messages(spark, base_dir).where(F.col("topic") == topic))
    keyed = ops.key_by_day_region(orders, ip_ranges(spark, base_dir), tz)
    return keyed.select("topic", "part_id", "msg_offset", "dt", "province")


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages as (key, text) pairs, the key naming the topic partition ('topic-part')."""
    m = messages(spark, base_dir)
    return m.select(F.concat_ws("-", "topic", F.col("part_id").cast("string")).alias("key"), F.col("value").alias("text"))


def orders_by_day_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events of the warehouse table per UTC day and CN province."""
    orders = ops.warehouse_orders(behavior(spark, base_dir))
    keyed = ops.key_by_day_region(orders, ip_ranges(spark, base_dir))
    return ops.orders_by_day_region(keyed)


def stream_order_counts(spark: SparkSession, base_dir: str, topic: str = EVENT_TOPIC, tz: str = "UTC") -> DataFrame:
    """province, cnt, dt: order messages of the whole topic history per day and province."""
    orders = ops.order_messages(messages(spark, base_dir).where(F.col("topic") == topic))
    return ops.orders_by_day_region(ops.key_by_day_region(orders, ip_ranges(spark, base_dir), tz))


def regional_order_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch recount of order messages per day and province over the whole stream history."""
    return stream_order_counts(spark, base_dir)


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published order totals next to a full recount from the stream history."""
    stored = read_table(spark, base_dir, "order_totals")
    return ops.reconcile_order_totals(stored, stream_order_counts(spark, base_dir))


def filter_recent_days(spark: SparkSession, base_dir: str, now: _dt.datetime | None = None, tz: str = "UTC") -> DataFrame:
    """Serving-table keys whose day began less than 48 hours before ``now``.

    Without ``now`` the job takes the instant the newest stored day ends, i.e.
    it shows what is still open once the latest published day is complete.
    """
    totals = read_table(spark, base_dir, "order_totals")
    if now is None:
        newest_end = totals.select(F.max(ops.day_start_seconds(F.col("dt"), tz)) + 86400).scalar()
        return ops.filter_recent_days(totals, newest_end, tz)
    now_s = F.lit(int(now.timestamp()))
    return ops.filter_recent_days(totals, now_s, tz)
