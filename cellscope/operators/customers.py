"""Customer reports: the subscriber base, per-user averages, plans, cities and top users.

The subscriber base obeys only the plan, city and subscriber lists of a
selection. Per-subscriber usage is aggregated by ``subscriber_key`` before any
attribute is joined; the partial aggregation before the shuffle collapses a
hot subscriber's rows on each partition, so no task receives its raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.functions.rounding import exact_ratio
from cellscope.operators.network import search_table
from cellscope.operators.selection import ALL, Selection
from cellscope.operators.sqltext import BYTES, SUM_BYTES, SUM_DURATION, SUM_SMS, WIDE, gb, mb, minutes, r
from cellscope.operators.star import Star


def subscriber_base(star: Star, sel: Selection = ALL) -> DataFrame:
    """Selected subscribers and how many accounts are active."""
    return star.selected_subscribers(sel).agg(
        F.count(F.lit(1)).alias("total_subscribers"),
        F.count_if(F.col("is_active")).alias("active_subscribers"),
    )


SUBSCRIBER_BASE_SQL = """
SELECT count(*) AS total_subscribers, count(*) FILTER (WHERE is_active) AS active_subscribers FROM subscribers
"""


def avg_usage_per_active_user(star: Star, sel: Selection = ALL) -> DataFrame:
    """Average data MB and voice minutes per subscriber with any selected event."""
    agg = star.by_keys(sel).agg(F.sum("bytes").alias("b"), F.sum("duration").alias("d"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        exact_ratio(F.col("b"), F.col("n") * M.BYTES_PER_MB).alias("avg_data_mb"),
        exact_ratio(F.col("d"), F.col("n") * 60).alias("avg_voice_minutes"),
    )


AVG_USAGE_PER_ACTIVE_USER_SQL = f"""
SELECT {r(SUM_BYTES, f'count(DISTINCT subscriber_key) * {1 << 20}')} AS avg_data_mb,
       {r(SUM_DURATION, 'count(DISTINCT subscriber_key) * 60')} AS avg_voice_minutes
FROM {WIDE} w
"""


def avg_usage_per_subscriber(star: Star, sel: Selection = ALL) -> DataFrame:
    """Average data and voice use over the whole selected base, as the dashboard cards define it.

    Each base subscriber is paired with its facts of the type (data for MB,
    voice for minutes); without a date range idle subscribers stay in the
    divisor, with one they drop out. Type, region and tower lists are ignored.
    """
    base_sel = Selection.of(plan=sel.plan, city=sel.city)
    base = star.selected_subscribers(base_sel).select("subscriber_key")
    facts = star.dated_facts(sel).where(F.col("event_type").isin("data", "voice"))
    per_sub = facts.groupBy("subscriber_key").agg(
        F.sum(F.when(F.col("event_type") == "data", M.total_bytes())).alias("b"),
        F.count_if(F.col("event_type") == "data").alias("nd"),
        F.sum(F.when(F.col("event_type") == "voice", F.coalesce(F.col("duration_sec").cast("long"), F.lit(0)))).alias("d"),
        F.count_if(F.col("event_type") == "voice").alias("nv"),
    )
    joined = base.join(per_sub, "subscriber_key", "left")
    if sel.has_dates:
        kept_d, kept_v = F.count_if(F.col("nd") > 0), F.count_if(F.col("nv") > 0)
    else:
        kept_d = kept_v = F.count(F.lit(1))
    agg = joined.agg(F.sum("b").alias("b"), kept_d.alias("kd"), F.sum("d").alias("d"), kept_v.alias("kv"))
    return agg.select(
        exact_ratio(F.coalesce(F.col("b"), F.lit(0)), F.col("kd") * M.BYTES_PER_MB).alias("avg_data_mb"),
        exact_ratio(F.coalesce(F.col("d"), F.lit(0)), F.col("kv") * 60).alias("avg_voice_minutes"),
    )


AVG_USAGE_PER_SUBSCRIBER_SQL = f"""
WITH d AS (
  SELECT s.subscriber_key, f.bytes_up, f.bytes_down FROM subscribers s
  LEFT JOIN usage_facts f ON f.subscriber_key = s.subscriber_key AND f.event_type = 'data'
), v AS (
  SELECT s.subscriber_key, f.duration_sec FROM subscribers s
  LEFT JOIN usage_facts f ON f.subscriber_key = s.subscriber_key AND f.event_type = 'voice'
)
SELECT (SELECT {r(f'coalesce({SUM_BYTES}, 0)', f'count(DISTINCT subscriber_key) * {1 << 20}')} FROM d) AS avg_data_mb,
       (SELECT {r(f'coalesce({SUM_DURATION}, 0)', 'count(DISTINCT subscriber_key) * 60')} FROM v) AS avg_voice_minutes
"""


def _per_subscriber(star: Star, sel: Selection, extra=()) -> DataFrame:
    """Selected usage per subscriber (the cells of :meth:`Star.by_keys` without further keys)."""
    return star.by_keys(sel, extra=extra)


def plan_usage(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per plan: events, distinct active users and data GB."""
    subs = star.selected_subscribers(sel).select("subscriber_key", "plan_type")
    return (
        _per_subscriber(star, sel)
        .join(subs, "subscriber_key")
        .groupBy("plan_type")
        .agg(*M.resum(), F.count(F.lit(1)).alias("active_users"))
        .select(
            "plan_type",
            F.col("events").alias("event_count"),
            "active_users",
            M.gb(F.col("bytes")).alias("data_gb"),
        )
        .orderBy(F.desc("event_count"), "plan_type")
    )


PLAN_USAGE_SQL = f"""
SELECT plan_type, count(*) AS event_count, count(DISTINCT subscriber_key) AS active_users, {gb()} AS data_gb
FROM {WIDE} w GROUP BY plan_type ORDER BY event_count DESC, plan_type
"""


def plan_data_consumption(star: Star, sel: Selection = ALL, keep_idle: bool = True) -> DataFrame:
    """Per plan: mean and total data MB per selected subscriber, and the subscriber count.

    Each subscriber's MB is unrounded; only the per-plan mean and total are
    rounded. Type, region and tower lists do not apply. Without a date range,
    or with ``keep_idle``, idle subscribers count with 0 MB.
    """
    subs = star.selected_subscribers(sel).select("subscriber_key", "plan_type")
    data = star.dated_facts(sel).where(F.col("event_type") == "data")
    per_sub = data.groupBy("subscriber_key").agg(M.sum_bytes().alias("b"), F.count(F.lit(1)).alias("n"))
    how = "left" if keep_idle or not sel.has_dates else "inner"
    joined = subs.join(per_sub, "subscriber_key", how)
    return (
        joined.groupBy("plan_type")
        .agg(F.sum(F.coalesce(F.col("b"), F.lit(0))).alias("b"), F.count(F.lit(1)).alias("subscriber_count"))
        .select(
            "plan_type",
            exact_ratio(F.col("b"), F.col("subscriber_count") * M.BYTES_PER_MB).alias("avg_mb_per_subscriber"),
            M.mb(F.col("b")).alias("total_data_mb"),
            "subscriber_count",
        )
        .orderBy(F.desc("avg_mb_per_subscriber"), "plan_type")
    )


PLAN_DATA_CONSUMPTION_SQL = f"""
WITH p AS (
  SELECT s.subscriber_key, s.plan_type, coalesce(sum({BYTES}), 0) AS b
  FROM subscribers s LEFT JOIN usage_facts f ON f.subscriber_key = s.subscriber_key AND f.event_type = 'data'
  GROUP BY s.subscriber_key, s.plan_type
)
SELECT plan_type, {r('sum(b)', f'count(*) * {1 << 20}')} AS avg_mb_per_subscriber,
       {r('sum(b)', str(1 << 20))} AS total_data_mb, count(*) AS subscriber_count
FROM p GROUP BY plan_type ORDER BY avg_mb_per_subscriber DESC, plan_type
"""


def subscribers_by_city(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per city of the selected base: subscribers, active accounts and active rate in percent."""
    return (
        star.selected_subscribers(sel)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("subscriber_count"), F.count_if(F.col("is_active")).alias("active_subscribers"))
        .withColumn("active_rate_pct", exact_ratio(F.col("active_subscribers") * 100, F.col("subscriber_count")))
        .orderBy(F.desc("subscriber_count"), "city")
    )


SUBSCRIBERS_BY_CITY_SQL = f"""
SELECT city, count(*) AS subscriber_count, count(*) FILTER (WHERE is_active) AS active_subscribers,
       {r('100 * count(*) FILTER (WHERE is_active)', 'count(*)')} AS active_rate_pct
FROM subscribers GROUP BY city ORDER BY subscriber_count DESC, city
"""


def weekday_vs_weekend(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per day type (Weekday, Weekend) and service: events, GB (3 decimals), minutes, messages.

    The day comes from the fact's ``date_key``; keys that name no real day are left out.
    """
    day = F.to_date(F.try_to_timestamp(F.col("date_key").cast("string"), F.lit("yyyyMMdd")))
    cells = star.by_keys(sel, day.alias("day"), "event_type").where(F.col("day").isNotNull())
    per_day = cells.groupBy("day", "event_type").agg(*M.resum())
    day_type = F.when(F.weekday("day") >= 5, "Weekend").otherwise("Weekday")
    return (
        per_day.groupBy(day_type.alias("day_type"), "event_type")
        .agg(*M.resum())
        .select(
            "day_type",
            "event_type",
            F.col("events").alias("event_count"),
            M.gb(F.col("bytes"), 3).alias("data_gb"),
            M.minutes(F.col("duration")).alias("voice_minutes"),
            F.col("sms").alias("sms_messages"),
        )
        .orderBy("day_type", "event_type")
    )


WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT CASE WHEN isodow(d) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, event_type,
       count(*) AS event_count, {gb(scale=3)} AS data_gb, {minutes()} AS voice_minutes, {SUM_SMS} AS sms_messages
FROM (SELECT w.*, try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d FROM {WIDE} w) x
WHERE d IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def subscriber_detail(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per subscriber with traffic: attributes, counts per service, volumes and last activity."""
    subs = star.selected_subscribers(sel).select(
        "subscriber_key", "subscriber_id", "plan_type", "city", "activation_date", "is_active"
    )
    per_sub = _per_subscriber(
        star,
        sel,
        extra=[
            F.count_if(F.col("event_type") == "data").alias("data_events"),
            F.count_if(F.col("event_type") == "voice").alias("voice_events"),
            F.count_if(F.col("event_type") == "sms").alias("sms_events"),
            F.max("event_ts").alias("last_activity_utc"),
        ],
    )
    return (
        per_sub.join(subs, "subscriber_key")
        .select(
            "subscriber_id",
            "plan_type",
            "city",
            "activation_date",
            "is_active",
            F.col("events").alias("event_count"),
            "data_events",
            "voice_events",
            "sms_events",
            M.mb(F.col("bytes")).alias("data_mb"),
            M.minutes(F.col("duration")).alias("voice_minutes"),
            F.col("sms").alias("sms_messages"),
            "last_activity_utc",
        )
        .orderBy(F.desc("event_count"), "subscriber_id")
    )


SUBSCRIBER_DETAIL_SQL = f"""
SELECT subscriber_id, any_value(plan_type) AS plan_type, any_value(city) AS city,
       any_value(activation_date) AS activation_date, any_value(is_active) AS is_active,
       count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'data') AS data_events,
       count(*) FILTER (WHERE event_type = 'voice') AS voice_events,
       count(*) FILTER (WHERE event_type = 'sms') AS sms_events,
       {mb()} AS data_mb, {minutes()} AS voice_minutes, {SUM_SMS} AS sms_messages,
       max(event_ts) AS last_activity_utc
FROM (SELECT w.*, s.activation_date, s.is_active FROM {WIDE} w JOIN subscribers s USING (subscriber_key)) x
GROUP BY subscriber_id ORDER BY event_count DESC, subscriber_id
"""


def top_subscribers(star: Star, sel: Selection = ALL, n: int = 50) -> DataFrame:
    """The ``n`` most active subscribers, by events and then id."""
    return subscriber_detail(star, sel).select(
        "subscriber_id",
        "plan_type",
        "city",
        "event_count",
        "data_mb",
        "voice_minutes",
        "sms_messages",
        F.col("last_activity_utc").alias("last_activity"),
    ).limit(n)


TOP_SUBSCRIBERS_SQL = f"""
SELECT subscriber_id, plan_type, city, event_count, data_mb, voice_minutes, sms_messages,
       last_activity_utc AS last_activity
FROM ({SUBSCRIBER_DETAIL_SQL}) d ORDER BY event_count DESC, subscriber_id LIMIT 50
"""


def search_subscribers(
    star: Star, sel: Selection = ALL, q: str = "", sort: str = "event_count", descending: bool = True, n: int = 50
) -> DataFrame:
    """Top-50 subscribers whose id, city or plan contains ``q``, sorted and limited."""
    return search_table(
        top_subscribers(star, sel, 50), q, ["subscriber_id", "city", "plan_type"], sort, descending, n, "subscriber_id"
    )


SEARCH_SUBSCRIBERS_SQL = TOP_SUBSCRIBERS_SQL


def city_sms_usage(star: Star, sel: Selection = ALL) -> DataFrame:
    """SMS messages and SMS events per subscriber home city."""
    subs = star.selected_subscribers(sel).select("subscriber_key", "city")
    per_sub = _per_subscriber(star, sel, extra=[F.count_if(F.col("event_type") == "sms").alias("sms_events")])
    return (
        per_sub.join(subs, "subscriber_key")
        .groupBy("city")
        .agg(F.sum("sms").alias("sms_messages"), F.sum("sms_events").alias("sms_events"))
        .orderBy(F.desc("sms_messages"), "city")
    )


CITY_SMS_USAGE_SQL = f"""
SELECT city, {SUM_SMS} AS sms_messages, count(*) FILTER (WHERE event_type = 'sms') AS sms_events
FROM {WIDE} w GROUP BY city ORDER BY sms_messages DESC, city
"""


def usage_per_subscriber(star: Star, sel: Selection = ALL) -> DataFrame:
    """Every selected subscriber with its event count and raw usage totals, zero when idle.

    Dates and event types restrict the facts that count, not the subscribers,
    so idle subscribers stay with zeros.
    """
    subs = star.selected_subscribers(sel).select("subscriber_key", "subscriber_id", "plan_type", "city")
    facts = star.dated_facts(sel).where(sel.list_predicate(["event_type"]))
    per_sub = facts.groupBy("subscriber_key").agg(*M.usage_sums())
    zero = F.lit(0).cast("long")
    return subs.join(per_sub, "subscriber_key", "left").select(
        "subscriber_id",
        "plan_type",
        "city",
        F.coalesce("events", zero).alias("event_count"),
        F.coalesce("bytes", zero).alias("total_bytes"),
        F.coalesce("duration", zero).alias("total_duration_sec"),
        F.coalesce("sms", zero).alias("total_sms"),
    )


USAGE_PER_SUBSCRIBER_SQL = f"""
SELECT s.subscriber_id, s.plan_type, s.city, count(f.event_id) AS event_count,
       CAST(coalesce(sum({BYTES}) FILTER (WHERE f.event_id IS NOT NULL), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(f.duration_sec), 0) AS BIGINT) AS total_duration_sec,
       CAST(coalesce(sum(f.sms_count), 0) AS BIGINT) AS total_sms
FROM subscribers s LEFT JOIN usage_facts f ON f.subscriber_key = s.subscriber_key
GROUP BY s.subscriber_key, s.subscriber_id, s.plan_type, s.city
"""
