"""Jobs that place behaviour rows in regions through the IP geography table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import geo as ops
from lessonlog.plans.common import behavior, ip_ranges
from lessonlog.plans.sqlparts import ip_number_sql, region_join_sql

_PLACED = f"""
WITH p AS (
  SELECT b.*, coalesce(r.region, '未知') AS region, {ip_number_sql('b.ip')} AS n
  FROM user_behavior b {region_join_sql('r', ip_number_sql('b.ip'))})
"""

LOOKUP_REGION_SQL = _PLACED + "SELECT uid, event_key, event_time, ip, dt, region FROM p"

REGION_ACTIVITY_DAILY_SQL = _PLACED + """
SELECT dt, region, CAST(count(DISTINCT uid) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS events
FROM p GROUP BY dt, region
"""

UNKNOWN_REGION_SHARE_DAILY_SQL = _PLACED + """
SELECT dt, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS bad_ip,
  CAST(count(*) FILTER (WHERE n IS NOT NULL AND region = '未知') AS BIGINT) AS unplaced,
  (count(*) FILTER (WHERE n IS NULL) + count(*) FILTER (WHERE n IS NOT NULL AND region = '未知')) / count(*) AS unknown_share
FROM p GROUP BY dt
"""

ORDER_CONVERSION_BY_REGION_SQL = _PLACED + """,
c AS (
  SELECT region, count(DISTINCT uid) FILTER (WHERE event_key = 'enterOrderPage') AS visitors,
    count(DISTINCT uid) FILTER (WHERE event_key = 'completeOrder') AS buyers
  FROM p WHERE event_key IN ('enterOrderPage', 'completeOrder') GROUP BY region)
SELECT region, CAST(visitors AS BIGINT) AS visitors, CAST(buyers AS BIGINT) AS buyers,
  CASE WHEN visitors > 0 THEN buyers / visitors END AS conversion FROM c
"""

VALIDATE_IP_RANGES_SQL = """
SELECT lang, ip_start, ip_end, 'inverted' AS problem FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT lang, ip_start, ip_end, 'outside' FROM ip_ranges WHERE ip_start < 0 OR ip_end > 4294967295
UNION ALL
SELECT DISTINCT a.lang, a.ip_start, a.ip_end, 'overlap' FROM ip_ranges a JOIN ip_ranges b
  ON a.lang = b.lang AND (a.ip_start <> b.ip_start OR a.ip_end <> b.ip_end)
  AND a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end
  AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
"""


def lookup_region(spark: SparkSession, base_dir: str, lang: str = "CN") -> DataFrame:
    """Region of each behaviour row's IP address in ``lang``, or '未知'."""
    return ops.lookup_region(behavior(spark, base_dir), ip_ranges(spark, base_dir), lang)


def region_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users and events per region and day."""
    return ops.region_activity_daily(behavior(spark, base_dir), ip_ranges(spark, base_dir))


def unknown_region_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows per day that the IP geography cannot place."""
    return ops.unknown_region_share_daily(behavior(spark, base_dir), ip_ranges(spark, base_dir))


def order_conversion_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of order-page visitors who complete an order, per region."""
    return ops.order_conversion_by_region(behavior(spark, base_dir), ip_ranges(spark, base_dir))


def approx_users_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per region over the whole table."""
    return ops.approx_users_by_region(behavior(spark, base_dir), ip_ranges(spark, base_dir))


def validate_ip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the IP geography table: inverted, outside IPv4, or overlapping ranges."""
    return ops.validate_ip_ranges(ip_ranges(spark, base_dir))
