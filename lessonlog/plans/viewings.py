"""Jobs on videos watched at the same time, and on what buyers watched last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import viewings as ops
from lessonlog.operators.orders import orders_by_last_video as credited
from lessonlog.plans.common import behavior

_VIEWINGS = """
v AS (
  SELECT DISTINCT uid, video_id, start_video_time AS s, end_video_time AS e FROM user_behavior
  WHERE event_key = 'endVideo' AND 0 < start_video_time AND start_video_time < end_video_time AND end_video_time <= 253402300799
)
"""

# The count at a moment only rises where a viewing starts or a day begins, so these are the moments to count at.
PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH {_VIEWINGS},
moments AS (SELECT DISTINCT s AS t FROM v UNION SELECT DISTINCT s - s % 86400 FROM v),
counts AS (SELECT t, count(DISTINCT uid) AS n FROM moments LEFT JOIN v ON s <= t AND t < e GROUP BY t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t // 86400 ORDER BY n DESC, t) AS place FROM counts)
SELECT DATE '1970-01-01' + CAST(t // 86400 AS INTEGER) AS day, n AS peak_viewers, t AS peak_time FROM ranked WHERE place = 1
"""

SIMULTANEOUS_VIEWINGS_SQL = f"""
WITH {_VIEWINGS},
w AS (SELECT * FROM v WHERE video_id > 0),
edges AS (SELECT uid, s AS t FROM w UNION SELECT uid, e FROM w),
pieces AS (SELECT uid, t, lead(t) OVER (PARTITION BY uid ORDER BY t) AS u FROM edges),
counts AS (
  SELECT p.uid, p.t, p.u, count(DISTINCT video_id) AS n FROM pieces p JOIN w ON w.uid = p.uid AND s <= p.t AND p.t < e GROUP BY ALL
)
SELECT uid, CAST(sum(u - t) AS BIGINT) AS overlap_seconds, max(n) AS most_videos, min(t) AS first_overlap
FROM counts WHERE n >= 2 GROUP BY uid
"""

ORDERS_BY_LAST_VIDEO_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS id, uid, event_time AS t FROM user_behavior WHERE event_key = 'completeOrder' AND event_time IS NOT NULL
),
s AS (SELECT DISTINCT uid, event_time AS st, video_id FROM user_behavior WHERE event_key = 'startVideo' AND event_time IS NOT NULL AND video_id > 0),
c AS (SELECT id, o.uid, t, max(struct_pack(st := st, video := video_id)) AS b FROM o LEFT JOIN s ON s.uid = o.uid AND st <= t GROUP BY ALL)
SELECT b.video AS video_id, count(*) AS orders, count(DISTINCT uid) AS buyers, avg(t - b.st) AS avg_seconds FROM c GROUP BY ALL
"""


def peak_concurrent_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most users watching video at the same moment, per day, to size video delivery."""
    return ops.peak_concurrent_viewers(behavior(spark, base_dir))


def simultaneous_viewings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that play different videos at the same time, a sign that several people share them."""
    return ops.simultaneous_viewings(behavior(spark, base_dir))


def orders_by_last_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders credited to the video their buyer started last."""
    return credited(behavior(spark, base_dir))
