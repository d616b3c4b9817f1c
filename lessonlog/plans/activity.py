"""User activity jobs over the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import activity as ops
from lessonlog.plans.common import behavior

# The 'dt' of a row when it is a real yyyyMMdd calendar date, in SQL.
_REAL_DAY = "(CASE WHEN strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE) END)"

# Journey steps 1-8 in order, in SQL.
_STEPS = """(VALUES (1, 'registerAccount'), (2, 'startApp'), (3, 'startVideo'), (4, 'endVideo'),
  (5, 'startHomework'), (6, 'completeHomework'), (7, 'enterOrderPage'), (8, 'completeOrder')) AS s(step, event_key)"""

DAILY_ACTIVE_USERS_SQL = """
SELECT dt, CAST(count(DISTINCT uid) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS events
FROM user_behavior GROUP BY dt
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT {_REAL_DAY} AS d, dt, uid FROM user_behavior),
days AS (SELECT DISTINCT d, dt FROM r WHERE d IS NOT NULL),
p AS (SELECT DISTINCT d, uid FROM r WHERE d IS NOT NULL)
SELECT days.dt,
  CAST(count(DISTINCT p.uid) FILTER (WHERE p.d = days.d) AS BIGINT) AS dau,
  CAST(count(DISTINCT p.uid) FILTER (WHERE p.d > days.d - 7) AS BIGINT) AS wau,
  CAST(count(DISTINCT p.uid) AS BIGINT) AS mau
FROM days JOIN p ON p.d <= days.d AND p.d > days.d - 30
GROUP BY days.dt
"""

NEW_REGISTRATIONS_DAILY_SQL = """
WITH f AS (SELECT uid, min(dt) AS dt FROM user_behavior WHERE event_key = 'registerAccount' GROUP BY uid),
n AS (SELECT dt, count(*) AS new_users FROM f GROUP BY dt),
r AS (SELECT dt, count(*) AS registrations FROM user_behavior WHERE event_key = 'registerAccount' GROUP BY dt)
SELECT n.dt, CAST(new_users AS BIGINT) AS new_users, CAST(registrations AS BIGINT) AS registrations
FROM n JOIN r USING (dt)
"""

RETENTION_BY_REGISTRATION_DAY_SQL = f"""
WITH real AS (SELECT *, {_REAL_DAY} AS d FROM user_behavior),
c AS (SELECT uid, min(dt) AS cohort_dt FROM real WHERE d IS NOT NULL AND event_key = 'registerAccount' GROUP BY uid),
a AS (SELECT DISTINCT uid, d FROM real WHERE d IS NOT NULL),
j AS (SELECT c.cohort_dt, CAST(a.d - CAST(strptime(c.cohort_dt, '%Y%m%d') AS DATE) AS INTEGER) AS day_n, a.uid
      FROM a JOIN c USING (uid)),
sz AS (SELECT cohort_dt, count(*) AS cohort_size FROM c GROUP BY cohort_dt)
SELECT j.cohort_dt, day_n, CAST(max(cohort_size) AS BIGINT) AS cohort_size, CAST(count(DISTINCT uid) AS BIGINT) AS active_users
FROM j JOIN sz USING (cohort_dt) WHERE day_n >= 0 GROUP BY j.cohort_dt, day_n
"""

EVENT_FUNNEL_DAILY_SQL = f"""
SELECT dt, CAST(s.step AS INTEGER) AS step, s.event_key, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM user_behavior b JOIN {_STEPS} ON b.event_key = s.event_key GROUP BY dt, s.step, s.event_key
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH u AS (
  SELECT channel, s.step, s.event_key, count(DISTINCT uid) AS users
  FROM user_behavior b JOIN {_STEPS} ON b.event_key = s.event_key GROUP BY channel, s.step, s.event_key)
SELECT channel, CAST(step AS INTEGER) AS step, event_key, CAST(users AS BIGINT) AS users,
  users / max(users) FILTER (WHERE event_key = 'startApp') OVER (PARTITION BY channel) AS share
FROM u
"""

CHANNEL_ORDER_CONVERSION_SQL = """
WITH c AS (
  SELECT channel, app_version,
    count(DISTINCT uid) FILTER (WHERE event_key = 'startApp') AS starters,
    count(DISTINCT uid) FILTER (WHERE event_key = 'completeOrder') AS buyers
  FROM user_behavior WHERE event_key IN ('startApp', 'completeOrder') GROUP BY channel, app_version)
SELECT channel, app_version, CAST(starters AS BIGINT) AS starters, CAST(buyers AS BIGINT) AS buyers,
  CASE WHEN starters > 0 THEN buyers / starters END AS conversion FROM c
"""

APP_VERSION_ADOPTION_SQL = """
WITH v AS (SELECT dt, app_version, count(DISTINCT uid) AS users FROM user_behavior GROUP BY dt, app_version),
a AS (SELECT dt, count(DISTINCT uid) AS active FROM user_behavior GROUP BY dt)
SELECT dt, app_version, CAST(users AS BIGINT) AS users, users / active AS share FROM v JOIN a USING (dt)
"""

DEVICE_NETWORK_MIX_SQL = """
SELECT dt, os, network, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM user_behavior GROUP BY dt, os, network
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT make_timestamp(CAST((event_time - (event_time % 3600 + 3600) % 3600) * 1000000 AS BIGINT)) AS hour_start,
  event_key, CAST(count(*) AS BIGINT) AS events
FROM user_behavior WHERE event_time IS NOT NULL GROUP BY ALL
"""

TIME_TO_FIRST_ORDER_SQL = """
WITH s AS (SELECT uid, min(event_time) AS first_start FROM user_behavior
           WHERE event_key = 'startApp' AND event_time IS NOT NULL GROUP BY uid),
o AS (SELECT b.uid, min(b.event_time) AS first_order FROM user_behavior b JOIN s USING (uid)
      WHERE b.event_key = 'completeOrder' AND b.event_time >= s.first_start GROUP BY b.uid)
SELECT uid, first_start, first_order, first_order - first_start AS seconds_to_order FROM s JOIN o USING (uid)
"""

SUSPICIOUS_ACCOUNTS_SQL = """
WITH u AS (SELECT dt, uid, count(*) AS events FROM user_behavior GROUP BY dt, uid),
d AS (SELECT dt, count(*) AS n FROM user_behavior GROUP BY dt)
SELECT dt, uid, CAST(events AS BIGINT) AS events, events / n AS share FROM u JOIN d USING (dt)
WHERE events / n >= 0.05 AND events >= 20
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH e AS (SELECT {_REAL_DAY} AS d, dt, count(*) AS events FROM user_behavior GROUP BY ALL HAVING d IS NOT NULL),
b AS (
  SELECT e.dt, e.events, count(p.events) AS baseline_days, avg(p.events) AS baseline_mean,
    CASE WHEN count(p.events) > 0 THEN stddev_pop(p.events) END AS baseline_std
  FROM e LEFT JOIN e p ON p.d >= e.d - 7 AND p.d <= e.d - 1 GROUP BY e.dt, e.events)
SELECT dt, CAST(events AS BIGINT) AS events, CAST(baseline_days AS INTEGER) AS baseline_days, baseline_mean, baseline_std,
  CASE WHEN baseline_days >= 3 AND baseline_std > 0 THEN (events - baseline_mean) / baseline_std END AS z_score,
  coalesce(abs(CASE WHEN baseline_days >= 3 AND baseline_std > 0 THEN (events - baseline_mean) / baseline_std END) > 3, false) AS is_anomaly
FROM b
"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users and event volume per day partition."""
    return ops.daily_active_users(behavior(spark, base_dir))


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, 7-day and 30-day active users for each day partition."""
    return ops.rolling_active_users(behavior(spark, base_dir))


def new_registrations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users registering for the first time, per day partition."""
    return ops.new_registrations_daily(behavior(spark, base_dir))


def retention_by_registration_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-N retention of each registration day."""
    return ops.retention_by_registration_day(behavior(spark, base_dir))


def event_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users reaching each step of the app journey, per day."""
    return ops.event_funnel_daily(behavior(spark, base_dir))


def funnel_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journey funnel per acquisition channel, with each step's share of app starters."""
    return ops.funnel_by_channel(behavior(spark, base_dir))


def channel_order_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of app starters who buy, per channel and app version."""
    return ops.channel_order_conversion(behavior(spark, base_dir))


def app_version_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of active users on each app version."""
    return ops.app_version_adoption(behavior(spark, base_dir))


def device_network_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event volume and users per operating system and network type, per day."""
    return ops.device_network_mix(behavior(spark, base_dir))


def hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC hour of event time and event key."""
    return ops.hourly_event_counts(behavior(spark, base_dir))


def time_to_first_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from a user's first app start to their first later completed order."""
    return ops.time_to_first_order(behavior(spark, base_dir))


def suspicious_accounts(spark: SparkSession, base_dir: str, min_share: float = 0.05, min_events: int = 20) -> DataFrame:
    """Accounts producing an outsized share of a day's events."""
    return ops.suspicious_accounts(behavior(spark, base_dir), min_share, min_events)


def daily_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose event volume departs strongly from the previous week."""
    return ops.daily_volume_anomalies(behavior(spark, base_dir))


UNPAID_ORDER_REPORT_SQL = """
WITH v AS (
  SELECT uid, dt, min(event_time) AS t FROM user_behavior
  WHERE event_key = 'enterOrderPage' AND event_time IS NOT NULL GROUP BY uid, dt),
p AS (
  SELECT v.dt, EXISTS (SELECT 1 FROM user_behavior o WHERE o.uid = v.uid AND o.event_key = 'completeOrder'
                         AND o.event_time BETWEEN v.t AND v.t + 86400) AS paid
  FROM v)
SELECT dt, CAST(count(*) AS BIGINT) AS visitors, CAST(count(*) FILTER (WHERE NOT paid) AS BIGINT) AS unpaid,
  count(*) FILTER (WHERE NOT paid) / count(*) AS unpaid_share
FROM p GROUP BY dt
"""


def unpaid_order_report(spark: SparkSession, base_dir: str, window: int = 86400) -> DataFrame:
    """Order-page visitors per day who completed no order within ``window`` seconds of their visit."""
    return ops.unpaid_order_report(behavior(spark, base_dir), window)
