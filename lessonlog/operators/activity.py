"""User activity: active users, registrations, retention, funnels and traffic mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlog.functions.dates import parse_day, utc_hour_start
from lessonlog.operators.engagement import distinct_users_by
from lessonlog.operators.predicates import key_is
from lessonlog.schema import JOURNEY_KEYS


def daily_active_users(df: DataFrame) -> DataFrame:
    """dt, active_users (distinct uid), events (rows, repeats included)."""
    return df.groupBy("dt").agg(
        F.countDistinct("uid").alias("active_users"), F.count(F.lit(1)).alias("events")
    )


def _coverage_deltas(pairs: DataFrame, span: int, name: str) -> DataFrame:
    """+1/-1 events marking the days each user counts in a ``span``-day active window.

    A user active on day d counts on target days d .. d+span-1. Consecutive
    active days of a user give overlapping spans, so each active day only adds
    the part not already covered by the user's previous active day. Coverage
    intervals of one user are then disjoint, and the active count of a target
    day is the running sum of the deltas up to it.
    """
    w = Window.partitionBy("uid").orderBy("day")
    prev = F.lag("day").over(w)
    start = F.when(prev.isNull(), F.col("day")).otherwise(F.greatest(F.col("day"), F.date_add(prev, span)))
    end_excl = F.date_add(F.col("day"), span)
    spans = pairs.select(start.alias("s"), end_excl.alias("e")).where(F.col("s") < F.col("e"))
    return spans.select(
        F.explode(F.array(F.struct(F.col("s").alias("day"), F.lit(1).alias(name)),
                          F.struct(F.col("e").alias("day"), F.lit(-1).alias(name)))).alias("x")
    ).select("x.day", f"x.{name}")


def rolling_active_users(df: DataFrame) -> DataFrame:
    """dt, dau, wau, mau for each real day present: distinct users over 1, 7 and 30 days.

    Work is linear in distinct (day, uid) pairs: no pair is copied once per
    window day. The final running sum runs over one row per calendar day.
    """
    days = df.select(parse_day(F.col("dt")).alias("day"), "dt", "uid").where(F.col("day").isNotNull())
    pairs = days.select("day", "uid").distinct()
    dau = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    deltas = (
        _coverage_deltas(pairs, 7, "w").select("day", "w", F.lit(0).alias("m"))
        .unionByName(_coverage_deltas(pairs, 30, "m").select("day", F.lit(0).alias("w"), "m"))
        # A day on which nobody's coverage starts or ends still needs its row.
        .unionByName(dau.select("day", F.lit(0).alias("w"), F.lit(0).alias("m")))
        .groupBy("day").agg(F.sum("w").alias("w"), F.sum("m").alias("m"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = deltas.select("day", F.sum("w").over(running).alias("wau"), F.sum("m").over(running).alias("mau"))
    present = days.select("day", "dt").distinct()
    out = present.join(dau, "day").join(totals, "day")
    return out.select("dt", "dau", F.col("wau").cast("bigint"), F.col("mau").cast("bigint"))


def registration_days(df: DataFrame, real_days_only: bool = False) -> DataFrame:
    """uid, reg_dt: each user's smallest dt (as text) with a 'registerAccount' row."""
    regs = df.where(key_is("registerAccount"))
    if real_days_only:
        regs = regs.where(parse_day(F.col("dt")).isNotNull())
    return regs.groupBy("uid").agg(F.min("dt").alias("reg_dt"))


def new_registrations_daily(df: DataFrame) -> DataFrame:
    """dt, new_users (first registrations), registrations (all 'registerAccount' rows)."""
    firsts = registration_days(df).groupBy(F.col("reg_dt").alias("dt")).agg(F.count(F.lit(1)).alias("new_users"))
    rows = df.where(key_is("registerAccount")).groupBy("dt").agg(F.count(F.lit(1)).alias("registrations"))
    return firsts.join(rows, "dt").select("dt", "new_users", "registrations")


def retention_by_registration_day(df: DataFrame) -> DataFrame:
    """cohort_dt, day_n, cohort_size, active_users: users of a registration day back n days later."""
    real = df.where(parse_day(F.col("dt")).isNotNull())
    cohorts = registration_days(real).select("uid", F.col("reg_dt").alias("cohort_dt"))
    active = real.select("uid", "dt").distinct()
    joined = active.join(cohorts, "uid").select(
        "cohort_dt", F.datediff(parse_day(F.col("dt")), parse_day(F.col("cohort_dt"))).alias("day_n"), "uid"
    ).where(F.col("day_n") >= 0)
    per_day = joined.groupBy("cohort_dt", "day_n").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_dt").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_day.join(sizes, "cohort_dt").select(
        "cohort_dt", F.col("day_n").cast("int"), "cohort_size", "active_users"
    )


def _step_of_key():
    return F.array_position(F.array(*[F.lit(k) for k in JOURNEY_KEYS]), F.col("event_key")).cast("int")


def event_funnel_daily(df: DataFrame) -> DataFrame:
    """dt, step, event_key, users: distinct users per journey step and day."""
    rows = df.where(F.col("event_key").isin(JOURNEY_KEYS))
    users = rows.groupBy("dt", "event_key").agg(F.countDistinct("uid").alias("users"))
    return users.select("dt", _step_of_key().alias("step"), "event_key", "users")


def funnel_by_channel(df: DataFrame) -> DataFrame:
    """channel, step, event_key, users, share of the channel's app starters."""
    rows = df.where(F.col("event_key").isin(JOURNEY_KEYS))
    users = rows.groupBy("channel", "event_key").agg(F.countDistinct("uid").alias("users"))
    starters = F.max(F.when(F.col("event_key") == "startApp", F.col("users"))).over(Window.partitionBy("channel"))
    return users.select(
        "channel", _step_of_key().alias("step"), "event_key", "users",
        (F.col("users") / starters).alias("share"),
    )


def channel_order_conversion(df: DataFrame) -> DataFrame:
    """channel, app_version, starters, buyers, conversion over the whole table."""
    counts = distinct_users_by(
        df, ["channel", "app_version"], {"starters": key_is("startApp"), "buyers": key_is("completeOrder")}
    )
    conv = F.when(F.col("starters") > 0, F.col("buyers") / F.col("starters"))
    return counts.select("channel", "app_version", "starters", "buyers", conv.alias("conversion"))


def app_version_adoption(df: DataFrame) -> DataFrame:
    """dt, app_version, users, share of the day's active users (NULL version is a group)."""
    per_version = df.groupBy("dt", "app_version").agg(F.countDistinct("uid").alias("users"))
    active = df.groupBy("dt").agg(F.countDistinct("uid").alias("_active"))
    # One row per day: adaptive execution sees its measured size and broadcasts it.
    out = per_version.join(active, "dt")
    return out.select("dt", "app_version", "users", (F.col("users") / F.col("_active")).alias("share"))


def device_network_mix(df: DataFrame) -> DataFrame:
    """dt, os, network, events, users."""
    return df.groupBy("dt", "os", "network").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("uid").alias("users")
    )


def hourly_event_counts(df: DataFrame) -> DataFrame:
    """hour_start, event_key, events: rows per UTC hour of event time and key."""
    rows = df.where(F.col("event_time").isNotNull())
    return rows.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "event_key").agg(
        F.count(F.lit(1)).alias("events")
    )


def time_to_first_order(df: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """uid, first_start, first_order, seconds_to_order: first app start to first later order.

    A user's orders are folded to their earliest time per hour. Hours after
    the hour of the first start need only that minimum; only the first
    start's own hour is compared order by order. So a user with millions of
    orders brings one row per active hour to the join, not one per order.
    """
    timed = df.where(F.col("event_time").isNotNull())
    hour = F.floor(F.col("event_time") / chunk_seconds)
    starts = timed.where(key_is("startApp")).groupBy("uid").agg(F.min("event_time").alias("first_start"))
    starts = starts.withColumn("_h", F.floor(F.col("first_start") / chunk_seconds))
    orders = timed.where(key_is("completeOrder")).select("uid", hour.alias("_h"), "event_time")
    hourly = orders.groupBy("uid", "_h").agg(F.min("event_time").alias("_min"))
    later = hourly.join(starts.select("uid", F.col("_h").alias("_sh")), "uid").where(F.col("_h") > F.col("_sh"))
    later = later.groupBy("uid").agg(F.min("_min").alias("_later"))
    same = orders.join(starts, ["uid", "_h"]).where(F.col("event_time") >= F.col("first_start"))
    same = same.groupBy("uid").agg(F.min("event_time").alias("_same"))
    firsts = starts.join(later, "uid", "left").join(same, "uid", "left").select(
        "uid", "first_start", F.least("_later", "_same").alias("first_order")
    ).where(F.col("first_order").isNotNull())
    return firsts.select("uid", "first_start", "first_order", (F.col("first_order") - F.col("first_start")).alias("seconds_to_order"))


def suspicious_accounts(df: DataFrame, min_share: float = 0.05, min_events: int = 20) -> DataFrame:
    """dt, uid, events, share: accounts with an outsized share of a day's rows."""
    per_user = df.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("events"))
    per_day = df.groupBy("dt").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per day: adaptive execution sees its measured size and broadcasts it.
    out = per_user.join(per_day, "dt").withColumn("share", F.col("events") / F.col("_rows"))
    return out.where((F.col("share") >= min_share) & (F.col("events") >= min_events)).select("dt", "uid", "events", "share")


def daily_volume_anomalies(df: DataFrame, z_limit: float = 3.0, min_days: int = 3) -> DataFrame:
    """dt, events and a z-score against the present days of the previous week."""
    per_day = (
        df.select(parse_day(F.col("dt")).alias("day"), "dt").where(F.col("day").isNotNull())
        .groupBy("day", "dt").agg(F.count(F.lit(1)).alias("events"))
        .withColumn("dn", F.unix_date("day"))
    )
    # One row per day, so a single ordered window is small.
    w = Window.orderBy("dn").rangeBetween(-7, -1)
    ev = F.col("events").cast("double")
    stats = per_day.select(
        "dt", "events",
        F.count(ev).over(w).cast("int").alias("baseline_days"),
        F.avg(ev).over(w).alias("baseline_mean"),
        F.stddev_pop(ev).over(w).alias("baseline_std"),
    )
    z = F.when(
        (F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0),
        (F.col("events") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    return stats.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > z_limit, F.lit(False))
    )


def unpaid_order_report(df: DataFrame, window: int = 86400, chunk_seconds: int = 3600) -> DataFrame:
    """dt, visitors, unpaid, unpaid_share: order-page visitors with no order within ``window`` seconds.

    A visitor of day dt is a user with an exact 'enterOrderPage' row that day;
    the visit time is the first such row of the day. The visit is paid when
    the user has an exact 'completeOrder' row at or after the visit time and
    at most ``window`` seconds later. The next order after each visit is
    found by scanning each user's visits and orders backwards in time in
    hourly chunks, so no visit is paired with every order of its user.
    """
    from lessonlog.operators.sequences import with_running_last

    timed = df.where(F.col("event_time").isNotNull())
    visits = timed.where(key_is("enterOrderPage")).groupBy("uid", "dt").agg(F.min("event_time").alias("t"))
    orders = timed.where(key_is("completeOrder")).select("uid", F.lit(None).cast("string").alias("dt"), F.col("event_time").alias("t")).distinct()
    both = visits.withColumn("kind", F.lit(0)).unionByName(orders.withColumn("kind", F.lit(1)))
    both = both.select(
        "uid", "dt", "t", "kind",
        (-F.col("t")).alias("_nt"), (-F.col("kind")).alias("_nk"),
        F.when(F.col("kind") == 1, F.col("t")).alias("_order"),
        F.floor(-F.col("t") / chunk_seconds).alias("_chunk"),
    )
    scanned = with_running_last(both, ["uid"], ["_nt", "_nk"], "_order", "_chunk", "next_order")
    per_visit = scanned.where(F.col("kind") == 0).select(
        "dt", (~F.coalesce(F.col("next_order") <= F.col("t") + window, F.lit(False))).alias("_unpaid")
    )
    agg = per_visit.groupBy("dt").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum(F.col("_unpaid").cast("int")).cast("bigint").alias("unpaid")
    )
    return agg.withColumn("unpaid_share", F.col("unpaid") / F.col("visitors"))
