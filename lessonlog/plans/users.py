"""Per-user jobs: profiles, attribute history, sessions and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import users as ops
from lessonlog.plans.common import behavior

USER_ACTIVITY_SUMMARY_SQL = """
SELECT uid, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT dt) AS BIGINT) AS active_days,
  CAST(count(DISTINCT video_id) FILTER (WHERE event_key = 'startVideo') AS BIGINT) AS videos_started,
  CAST(count(DISTINCT video_id) FILTER (WHERE event_key = 'endVideo' AND end_video_time - start_video_time >= video_length) AS BIGINT) AS videos_completed,
  CAST(count(*) FILTER (WHERE event_key = 'completeOrder') AS BIGINT) AS orders
FROM user_behavior GROUP BY uid
"""

USER_PROFILE_LATEST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_time DESC NULLS LAST, dt DESC NULLS LAST,
    app_version DESC NULLS LAST, channel DESC NULLS LAST, os DESC NULLS LAST, network DESC NULLS LAST,
    ip DESC NULLS LAST, phone DESC NULLS LAST, username DESC NULLS LAST, gender DESC NULLS LAST,
    user_level DESC NULLS LAST) AS rn
  FROM user_behavior)
SELECT uid, username, gender, user_level, os, channel, network, ip, phone, app_version, event_time AS last_event_time
FROM r WHERE rn = 1
"""

USER_ATTRIBUTE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT uid, event_time, app_version, channel FROM user_behavior WHERE event_time IS NOT NULL),
l AS (
  SELECT *, lag(app_version) OVER w AS pa, lag(channel) OVER w AS pc, row_number() OVER w AS rn FROM d
  WINDOW w AS (PARTITION BY uid ORDER BY event_time, app_version NULLS FIRST, channel NULLS FIRST)),
s AS (SELECT * FROM l WHERE rn = 1 OR pa IS DISTINCT FROM app_version OR pc IS DISTINCT FROM channel)
SELECT uid, app_version, channel, event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY uid ORDER BY event_time, app_version NULLS FIRST, channel NULLS FIRST) AS valid_to
FROM s
"""

_SESSIONS = """
WITH t AS (SELECT uid, event_time, event_key FROM user_behavior WHERE event_time IS NOT NULL),
l AS (SELECT *, lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) AS p FROM t),
g AS (SELECT *, sum(CASE WHEN p IS NULL OR event_time - p > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY uid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM l),
s AS (SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end,
        CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT event_key) AS BIGINT) AS distinct_keys
      FROM g GROUP BY uid, sid)
"""

USER_SESSIONS_SQL = _SESSIONS + "SELECT * FROM s"

SESSION_SUMMARY_DAILY_SQL = _SESSIONS + """
SELECT DATE '1970-01-01' + CAST(floor(session_start / 86400) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(DISTINCT uid) AS BIGINT) AS users, avg(session_end - session_start) AS avg_session_seconds,
  avg(events) AS avg_events
FROM s GROUP BY day
"""

USER_JOURNEY_PATHS_SQL = """
WITH d AS (
  SELECT DISTINCT uid, DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS day, event_time, event_key
  FROM user_behavior WHERE event_time IS NOT NULL AND event_key IS NOT NULL),
l AS (SELECT *, lag(event_key) OVER (PARTITION BY uid, day ORDER BY event_time, event_key) AS pk FROM d),
p AS (SELECT uid, day, string_agg(event_key, '>' ORDER BY event_time, event_key) AS path
      FROM l WHERE pk IS NULL OR pk <> event_key GROUP BY uid, day)
SELECT path, CAST(count(*) AS BIGINT) AS journeys FROM p GROUP BY path
"""


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One activity profile row per user over the whole table."""
    return ops.user_activity_summary(behavior(spark, base_dir))


def user_profile_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current attributes of every user, from their most recent event."""
    return ops.user_profile_latest(behavior(spark, base_dir))


def user_attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each user's (app_version, channel)."""
    return ops.user_attribute_history(behavior(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's events split into sessions at more than ``gap`` seconds of inactivity."""
    return ops.user_sessions(behavior(spark, base_dir), gap).select(
        "uid", "session_start", "session_end", "events", "distinct_keys"
    )


def session_summary_daily(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions, users, mean session length and mean events per UTC day of session start."""
    return ops.session_summary_daily(ops.user_sessions(behavior(spark, base_dir), gap))


def user_journey_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many user-days followed each path of event keys."""
    return ops.user_journey_paths(behavior(spark, base_dir))
