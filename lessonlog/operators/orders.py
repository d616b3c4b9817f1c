"""Order events keyed by calendar day and province, from messages or the warehouse table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.dates import day_text, local_day, parse_day
from lessonlog.functions.fields import event_time_value, is_valid_line, nth_field
from lessonlog.operators.geo import RangeBlocks, with_region
from lessonlog.operators.predicates import key_is
from lessonlog.operators.sequences import with_running_last
from lessonlog.schema import EVENT_KEY, EVENT_TIME, IP, OPEN_DAY_SECONDS


def order_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines whose event key is exactly 'completeOrder' with a usable event time.

    Output: ``keep`` columns, ``event_time`` and ``ip`` (field 9 as text).
    Copies of a message at other offsets stay: each counts as an order.
    """
    keep = keep if keep is not None else ["topic", "part_id", "msg_offset"]
    v = F.col("value")
    orders = messages.where(is_valid_line(v) & (nth_field(v, EVENT_KEY) == "completeOrder"))
    timed = orders.select(*keep, event_time_value(nth_field(v, EVENT_TIME)).alias("event_time"), nth_field(v, IP).alias("ip"))
    return timed.where(F.col("event_time").isNotNull())


def key_by_day_region(orders: DataFrame, ranges: DataFrame | RangeBlocks, tz: str = "UTC", lang: str = "CN") -> DataFrame:
    """Add ``dt`` (yyyy-MM-dd day of event_time in ``tz``) and ``province`` (region of ip or '未知')."""
    dated = orders.withColumn("dt", day_text(local_day(F.col("event_time"), tz), "yyyy-MM-dd"))
    return with_region(dated, ranges, "ip", lang, out="province")


def orders_by_day_region(keyed: DataFrame) -> DataFrame:
    """province, cnt, dt: orders per day and province (copies count)."""
    return keyed.groupBy("province", "dt").agg(F.count(F.lit(1)).alias("cnt")).select("province", "cnt", "dt")


def warehouse_orders(df: DataFrame) -> DataFrame:
    """'completeOrder' rows of the behaviour table with an event time: event_time, ip."""
    return df.where(key_is("completeOrder") & F.col("event_time").isNotNull()).select("event_time", "ip")


def day_start_seconds(dt: Column, tz: str = "UTC") -> Column:
    """Epoch seconds of local midnight of a yyyy-MM-dd day in ``tz``; NULL if it does not parse."""
    d = parse_day(dt, "yyyy-MM-dd")
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return F.unix_date(d).cast("bigint") * 86400
    local_midnight = d.cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_midnight)
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc_wall)


def filter_recent_days(df: DataFrame, now_seconds: Column, tz: str = "UTC", horizon: int = OPEN_DAY_SECONDS) -> DataFrame:
    """Keep rows whose ``dt`` began less than ``horizon`` seconds before ``now``.

    Days after ``now`` are kept; exactly ``horizon`` seconds is dropped, and so
    is a ``dt`` that is not a yyyy-MM-dd date.
    """
    start = day_start_seconds(F.col("dt"), tz)
    return df.where(start.isNotNull() & ((now_seconds - start) < horizon))


def reconcile_order_totals(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """province, dt, stored_cnt, recounted, diff for every key stored or recounted."""
    s = stored.select("province", "dt", F.col("cnt").alias("stored_cnt"))
    r = recount.select("province", "dt", F.col("cnt").alias("recounted"))
    j = s.join(r, ["province", "dt"], "full_outer")
    rec = F.coalesce(F.col("recounted"), F.lit(0)).cast("bigint")
    return j.select("province", "dt", "stored_cnt", rec.alias("recounted"), (rec - F.coalesce(F.col("stored_cnt"), F.lit(0))).alias("diff"))


def orders_by_last_video(events: DataFrame) -> DataFrame:
    """video_id, orders, buyers, avg_seconds: completed orders by the video their buyer had started last.

    Of videos started in the same second the largest video_id is taken. Orders
    of users who had started none are counted under a NULL video_id.
    """
    timed = events.where(F.col("event_time").isNotNull())
    started = F.struct(F.col("event_time").alias("at"), "video_id")
    starts = timed.where(key_is("startVideo") & (F.col("video_id") > 0)).groupBy("uid", "event_time").agg(F.max("video_id").alias("video_id"))
    starts = starts.select("uid", "event_time", F.lit(0).alias("orders"), started.alias("start"))
    orders = timed.where(key_is("completeOrder")).groupBy("uid", "event_time").agg(F.count(F.lit(1)).alias("orders"))
    both = starts.unionByName(orders, allowMissingColumns=True).withColumn("_hour", F.floor(F.col("event_time") / 3600))
    # At equal times the row that starts a video, which has no orders, comes first.
    credited = with_running_last(both, ["uid"], ["event_time", "orders"], "start", "_hour", "last").where("orders > 0")
    waited = F.col("orders") * (F.col("event_time") - F.col("last.at"))
    return credited.groupBy(F.col("last.video_id").alias("video_id")).agg(
        F.sum("orders").alias("orders"), F.countDistinct("uid").alias("buyers"), (F.sum(waited) / F.sum("orders")).alias("avg_seconds")
    )
