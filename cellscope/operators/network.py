"""Network reports: KPIs, traffic over time, service mix, regions and towers.

Every report starts from the selected facts aggregated by a key (tower,
event type, hour, ...) and only then joins dimension attributes, so the join
input is bounded by the number of keys, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.operators.selection import ALL, Selection
from cellscope.functions.rounding import exact_ratio
from cellscope.operators.sqltext import SUM_BYTES, SUM_DURATION, SUM_SMS, WIDE, gb, mb, minutes, r
from cellscope.operators.star import Star

GRAINS = ("hour", "day")


def _kpis(distinct=F.count_distinct) -> list:
    """Network KPIs over subscriber-by-tower cells."""
    return [
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        M.gb(F.sum("bytes")).alias("data_gb"),
        M.minutes(F.sum("duration")).alias("voice_minutes"),
        F.sum("sms").alias("sms_messages"),
        distinct("tower_key").alias("active_towers"),
        distinct("subscriber_key").alias("active_subscribers"),
    ]


def network_kpis(star: Star, sel: Selection = ALL) -> DataFrame:
    """One row: events, data GB, voice minutes, messages, active towers and subscribers.

    Computed over subscriber-by-tower cells: the distinct counts see one row
    per cell instead of one per event.
    """
    return star.by_keys(sel, "tower_key").agg(*_kpis())


NETWORK_KPIS_SQL = f"""
SELECT count(*) AS total_events, {gb()} AS data_gb, {minutes()} AS voice_minutes,
       {SUM_SMS} AS sms_messages, count(DISTINCT tower_key) AS active_towers,
       count(DISTINCT subscriber_key) AS active_subscribers
FROM {WIDE} w
"""


def approx_network_kpis(star: Star, sel: Selection = ALL, rsd: float = 0.01) -> DataFrame:
    """:func:`network_kpis` with HyperLogLog++ distinct counts.

    For very large selections the two exact distinct counts are the costly
    part (each needs its own shuffle by key); ``approx_count_distinct`` keeps a
    fixed-size sketch per partition instead. With ``rsd=0.01`` the relative
    error stays well inside 5%; an empty selection still gives exactly 0.
    """
    return star.events(sel).agg(*_kpis(lambda c: F.approx_count_distinct(c, rsd)))


def _bucket(grain: str):
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return F.date_trunc(grain, "event_ts")


def traffic_trend(star: Star, sel: Selection = ALL, grain: str = "hour") -> DataFrame:
    """Events per hour (or day) and event type; empty buckets are absent."""
    cells = star.events(sel).withColumn("hour_utc", _bucket(grain))
    return cells.groupBy("hour_utc", "event_type").agg(F.sum("events").alias("event_count"))


TRAFFIC_TREND_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_utc, event_type, count(*) AS event_count
FROM {WIDE} w GROUP BY 1, 2
"""


def traffic_trend_pivot(star: Star, sel: Selection = ALL, grain: str = "hour") -> DataFrame:
    """The trend in wide form: one row per bucket, one count column per type."""
    counts = [F.sum(F.when(F.col("event_type") == t, F.col("events")).otherwise(0)).alias(t) for t in M.EVENT_TYPES]
    cells = star.events(sel).withColumn("hour_utc", _bucket(grain))
    wide = cells.groupBy("hour_utc").agg(*counts)
    return wide.withColumn("total", sum((F.col(t) for t in M.EVENT_TYPES), F.lit(0)).cast("long"))


TRAFFIC_TREND_PIVOT_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_utc,
       count(*) FILTER (WHERE event_type = 'data') AS data,
       count(*) FILTER (WHERE event_type = 'sms') AS sms,
       count(*) FILTER (WHERE event_type = 'voice') AS voice,
       count(*) FILTER (WHERE event_type IN ('data', 'sms', 'voice')) AS total
FROM {WIDE} w GROUP BY 1
"""


def traffic_heatmap(star: Star, sel: Selection = ALL) -> DataFrame:
    """Events by ISO weekday (1 = Monday) and UTC hour of day."""
    hours = {"day_of_week": (F.weekday("event_ts") + 1).cast("int"), "hour_of_day": F.hour("event_ts").cast("int")}
    cells = star.events(sel).withColumns(hours)
    return cells.groupBy("day_of_week", "hour_of_day").agg(F.sum("events").alias("event_count"))


TRAFFIC_HEATMAP_SQL = f"""
SELECT CAST(isodow(event_ts) AS INTEGER) AS day_of_week, CAST(hour(event_ts) AS INTEGER) AS hour_of_day,
       count(*) AS event_count
FROM {WIDE} w GROUP BY 1, 2
"""


def heatmap_intensity(star: Star, sel: Selection = ALL) -> DataFrame:
    """All 168 weekday-by-hour cells, each scaled by the busiest cell.

    The grid is generated by Spark and the heatmap joined to it; the largest
    count is a window over the 168 cells, so the facts are aggregated once.
    """
    spark = star.facts.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_of_week_0"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    ).select((F.col("day_of_week_0") + 1).alias("day_of_week"), "hour_of_day")
    filled = grid.join(traffic_heatmap(star, sel), ["day_of_week", "hour_of_day"], "left").select(
        "day_of_week", "hour_of_day", F.coalesce("event_count", F.lit(0)).alias("event_count")
    )
    # a window over the 168 grid cells: one pass over the facts, one small task
    peak = F.greatest(F.max("event_count").over(Window.partitionBy()), F.lit(1))
    return filled.withColumn("intensity", F.col("event_count") / peak)


HEATMAP_INTENSITY_SQL = f"""
WITH h AS (
  SELECT CAST(isodow(event_ts) AS INTEGER) AS day_of_week, CAST(hour(event_ts) AS INTEGER) AS hour_of_day,
         count(*) AS event_count
  FROM {WIDE} w GROUP BY 1, 2
), g AS (
  SELECT CAST(d AS INTEGER) AS day_of_week, CAST(hh AS INTEGER) AS hour_of_day
  FROM range(1, 8) t1(d), range(0, 24) t2(hh)
)
SELECT g.day_of_week, g.hour_of_day, coalesce(h.event_count, 0) AS event_count,
       coalesce(h.event_count, 0) / greatest(coalesce((SELECT max(event_count) FROM h), 0), 1)::DOUBLE AS intensity
FROM g LEFT JOIN h USING (day_of_week, hour_of_day)
"""


def service_mix(star: Star, sel: Selection = ALL) -> DataFrame:
    """Events per service type, largest first."""
    return _mix(star, sel).orderBy(F.desc("event_count"), "event_type")


def _mix(star: Star, sel: Selection) -> DataFrame:
    return star.events(sel).groupBy("event_type").agg(F.sum("events").alias("event_count"))


SERVICE_MIX_SQL = f"""
SELECT event_type, count(*) AS event_count FROM {WIDE} w GROUP BY 1 ORDER BY 2 DESC, 1
"""


def service_share(star: Star, sel: Selection = ALL) -> DataFrame:
    """Service mix with each type's share of all events, in percent to one decimal."""
    mix = _mix(star, sel)
    # a window over the per-type rows (one per service type)
    total = F.sum("event_count").over(Window.partitionBy())
    return mix.withColumn("share_pct", exact_ratio(F.col("event_count") * 100, total, 1)).orderBy(
        F.desc("event_count"), "event_type"
    )


SERVICE_SHARE_SQL = f"""
WITH m AS (SELECT event_type, count(*) AS event_count FROM {WIDE} w GROUP BY 1)
SELECT event_type, event_count,
       {r('100 * event_count', '(SELECT sum(event_count) FROM m)', 1)} AS share_pct
FROM m ORDER BY event_count DESC, event_type
"""


def _by_tower(star: Star, sel: Selection, extra=(), final=()) -> DataFrame:
    """Selected usage per tower key, before any attribute is attached.

    ``extra`` aggregates run on events (per subscriber cell), ``final`` ones
    combine the cells of a tower; ``subscribers`` counts its cells, one per
    distinct subscriber.
    """
    cells = star.by_keys(sel, "tower_key", extra=extra)
    return cells.groupBy("tower_key").agg(*M.resum(), F.count(F.lit(1)).alias("subscribers"), *final)


def regional_performance(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per region: events, data GB, voice minutes, messages and active towers.

    Aggregated per tower first (at most one row per tower), then rolled up to
    regions; active towers are the tower rows of a region, so the distinct
    count needs no second pass over the events.
    """
    towers = star.towers.select("tower_key", "region")
    per_tower = star.events(sel).groupBy("tower_key").agg(*M.resum()).join(towers, "tower_key")
    return (
        per_tower.groupBy("region")
        .agg(*M.resum(), F.count(F.lit(1)).alias("active_towers"))
        .select(
            "region",
            F.col("events").alias("event_count"),
            M.gb(F.col("bytes")).alias("data_gb"),
            M.minutes(F.col("duration")).alias("voice_minutes"),
            F.col("sms").alias("sms_messages"),
            "active_towers",
        )
        .orderBy(F.desc("event_count"), "region")
    )


REGIONAL_PERFORMANCE_SQL = f"""
SELECT region, count(*) AS event_count, {gb()} AS data_gb, {minutes()} AS voice_minutes,
       {SUM_SMS} AS sms_messages, count(DISTINCT tower_key) AS active_towers
FROM {WIDE} w GROUP BY region ORDER BY event_count DESC, region
"""


def _tower_rows(star: Star, sel: Selection, extra=(), final=()) -> DataFrame:
    towers = star.towers.select("tower_key", "cell_tower_id", "region", "latitude", "longitude")
    return _by_tower(star, sel, extra, final).join(towers, "tower_key")


def tower_summary(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per tower with traffic: position, events, unique subscribers, MB, minutes, messages."""
    rows = _tower_rows(star, sel).withColumnRenamed("subscribers", "unique_subscribers")
    return rows.select(
        "cell_tower_id",
        "region",
        "latitude",
        "longitude",
        F.col("events").alias("event_count"),
        "unique_subscribers",
        M.mb(F.col("bytes")).alias("data_mb"),
        M.minutes(F.col("duration")).alias("voice_minutes"),
        F.col("sms").alias("sms_messages"),
    ).orderBy(F.desc("event_count"), "cell_tower_id")


TOWER_SUMMARY_SQL = f"""
SELECT cell_tower_id, region, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       count(*) AS event_count, count(DISTINCT subscriber_key) AS unique_subscribers,
       {mb()} AS data_mb, {minutes()} AS voice_minutes, {SUM_SMS} AS sms_messages
FROM (SELECT w.*, t.latitude, t.longitude FROM {WIDE} w JOIN towers t USING (tower_key)) x
GROUP BY cell_tower_id, region ORDER BY event_count DESC, cell_tower_id
"""


def tower_detail(star: Star, sel: Selection = ALL) -> DataFrame:
    """Tower summary with data in GB (three decimals) and first and last event times."""
    rows = _tower_rows(
        star,
        sel,
        extra=[F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")],
        final=[F.min("first_ts").alias("first_event_utc"), F.max("last_ts").alias("last_event_utc")],
    ).withColumnRenamed("subscribers", "unique_subscribers")
    return rows.select(
        "cell_tower_id",
        "region",
        "latitude",
        "longitude",
        F.col("events").alias("event_count"),
        "unique_subscribers",
        M.gb(F.col("bytes"), 3).alias("data_gb"),
        M.minutes(F.col("duration")).alias("voice_minutes"),
        F.col("sms").alias("sms_messages"),
        "first_event_utc",
        "last_event_utc",
    ).orderBy(F.desc("event_count"), "cell_tower_id")


TOWER_DETAIL_SQL = f"""
SELECT cell_tower_id, region, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       count(*) AS event_count, count(DISTINCT subscriber_key) AS unique_subscribers,
       {gb(scale=3)} AS data_gb, {minutes()} AS voice_minutes, {SUM_SMS} AS sms_messages,
       min(event_ts) AS first_event_utc, max(event_ts) AS last_event_utc
FROM (SELECT w.*, t.latitude, t.longitude FROM {WIDE} w JOIN towers t USING (tower_key)) x
GROUP BY cell_tower_id, region ORDER BY event_count DESC, cell_tower_id
"""


def tower_coverage(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per tower with traffic: position, events and data MB, for a coverage map."""
    towers = star.towers.select("tower_key", "cell_tower_id", "region", "latitude", "longitude")
    return star.events(sel).groupBy("tower_key").agg(*M.resum()).join(towers, "tower_key").select(
        "cell_tower_id",
        "region",
        "latitude",
        "longitude",
        F.col("events").alias("event_count"),
        M.mb(F.col("bytes")).alias("data_mb"),
    ).orderBy(F.desc("event_count"), "cell_tower_id")


TOWER_COVERAGE_SQL = f"""
SELECT cell_tower_id, region, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       count(*) AS event_count, {mb()} AS data_mb
FROM (SELECT w.*, t.latitude, t.longitude FROM {WIDE} w JOIN towers t USING (tower_key)) x
GROUP BY cell_tower_id, region ORDER BY event_count DESC, cell_tower_id
"""


def tower_intensity(star: Star, sel: Selection = ALL) -> DataFrame:
    """Coverage rows with traffic intensity and position scaled to 0-1 for a map.

    The extremes are windows over the per-tower rows; the span is floored at
    0.001 degrees.
    """
    cov = tower_coverage(star, sel)
    # windows over the per-tower rows (at most one per tower of the fixed-size
    # dimension): the facts are aggregated once
    everywhere = Window.partitionBy()
    peak = F.greatest(F.max("event_count").over(everywhere), F.lit(1))
    x0, x1 = F.min("longitude").over(everywhere), F.max("longitude").over(everywhere)
    y0, y1 = F.min("latitude").over(everywhere), F.max("latitude").over(everywhere)
    return cov.select(
        "cell_tower_id",
        "event_count",
        (F.col("event_count") / peak).alias("intensity"),
        ((F.col("longitude") - x0) / F.greatest(x1 - x0, F.lit(0.001))).alias("x"),
        ((F.col("latitude") - y0) / F.greatest(y1 - y0, F.lit(0.001))).alias("y"),
    )


TOWER_INTENSITY_SQL = f"""
WITH c AS ({TOWER_COVERAGE_SQL})
SELECT cell_tower_id, event_count,
       event_count / greatest((SELECT max(event_count) FROM c), 1)::DOUBLE AS intensity,
       (longitude - (SELECT min(longitude) FROM c)) / greatest((SELECT max(longitude) - min(longitude) FROM c), 0.001) AS x,
       (latitude - (SELECT min(latitude) FROM c)) / greatest((SELECT max(latitude) - min(latitude) FROM c), 0.001) AS y
FROM c
"""


def top_towers(star: Star, sel: Selection = ALL, n: int = 10) -> DataFrame:
    """The ``n`` busiest towers, by events and then id."""
    return tower_summary(star, sel).select(
        "cell_tower_id",
        "region",
        "event_count",
        F.col("data_mb").alias("total_data_mb"),
        "voice_minutes",
        "sms_messages",
    ).limit(n)


TOP_TOWERS_SQL = f"""
SELECT cell_tower_id, region, event_count, data_mb AS total_data_mb, voice_minutes, sms_messages
FROM ({TOWER_SUMMARY_SQL}) s ORDER BY event_count DESC, cell_tower_id LIMIT 10
"""


def search_table(df: DataFrame, q: str, columns, sort: str, descending: bool, n: int, tie: str) -> DataFrame:
    """Case-blind literal substring filter on any of ``columns``, then sort and limit."""
    if sort not in df.columns:
        raise ValueError(f"cannot sort by {sort!r}; columns are {df.columns}")
    needle = (q or "").strip().lower()
    if needle:
        hit = F.lit(False)
        for c in columns:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        df = df.where(hit)
    order = F.col(sort).desc_nulls_last() if descending else F.col(sort).asc_nulls_first()
    return df.orderBy(order, F.col(tie).asc()).limit(n)


def search_towers(
    star: Star, sel: Selection = ALL, q: str = "", sort: str = "event_count", descending: bool = True, n: int = 25
) -> DataFrame:
    """Tower summary rows whose id or region contains ``q``, sorted and limited."""
    return search_table(tower_summary(star, sel), q, ["cell_tower_id", "region"], sort, descending, n, "cell_tower_id")


SEARCH_TOWERS_SQL = f"""
SELECT * FROM ({TOWER_SUMMARY_SQL}) s ORDER BY event_count DESC, cell_tower_id LIMIT 25
"""


def approx_daily_subscribers(star: Star, sel: Selection = ALL, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and tower region: exact events and estimated distinct subscribers.

    Each region-day keeps a fixed-size HyperLogLog++ sketch of its
    subscribers, merged map-side, instead of shuffling every distinct
    (day, region, subscriber); ``rsd=0.01`` keeps the estimate well within 5%
    of the exact count.
    """
    towers = star.towers.select("tower_key", "region")
    cells = star.events(sel).withColumn("day", F.to_date("event_ts"))
    return (
        cells.join(towers, "tower_key")
        .groupBy("day", "region")
        .agg(
            F.sum("events").alias("event_count"),
            F.approx_count_distinct("subscriber_key", rsd).alias("active_subscribers"),
        )
    )


def daily_network_report(star: Star, load_metrics: DataFrame) -> DataFrame:
    """Per UTC day with traffic: the network KPIs plus the load quality recorded that day."""
    cells = star.by_keys(ALL, F.to_date("event_ts").alias("day"), "tower_key")
    kpis = cells.groupBy("day").agg(*_kpis())
    quality = load_metrics.groupBy(F.to_date("run_start").alias("day")).agg(
        F.count(F.lit(1)).alias("recorded_intervals"),
        F.sum("quarantine_rows").alias("q"),
        F.sum("raw_rows").alias("r"),
    )
    return kpis.join(quality, "day", "left").select(
        "day",
        "total_events",
        "data_gb",
        "voice_minutes",
        "sms_messages",
        "active_towers",
        "active_subscribers",
        F.coalesce("recorded_intervals", F.lit(0)).cast("long").alias("recorded_intervals"),
        exact_ratio(F.col("q") * 100, F.col("r")).alias("quarantine_rate_pct"),
    )


DAILY_NETWORK_REPORT_SQL = f"""
WITH k AS (
  SELECT CAST(event_ts AS DATE) AS day, count(*) AS total_events, {gb()} AS data_gb, {minutes()} AS voice_minutes,
         {SUM_SMS} AS sms_messages, count(DISTINCT tower_key) AS active_towers,
         count(DISTINCT subscriber_key) AS active_subscribers
  FROM {WIDE} w GROUP BY 1
), q AS (
  SELECT CAST(timezone('UTC', run_start) AS DATE) AS day, count(*) AS n, sum(quarantine_rows) AS q, sum(raw_rows) AS r
  FROM load_metrics GROUP BY 1
)
SELECT k.*, coalesce(q.n, 0) AS recorded_intervals, {r('100 * q.q', 'q.r')} AS quarantine_rate_pct
FROM k LEFT JOIN q USING (day)
"""


def tower_busy_hours(star: Star, sel: Selection = ALL) -> DataFrame:
    """Per tower with traffic: its busiest UTC hour of day and that hour's share of its events.

    Ties go to the earlier hour. Usage is reduced per tower and hour first
    (at most 24 rows per tower), then ``max_by`` picks the busiest hour.
    """
    cells = star.by_keys(sel, "tower_key", F.hour("event_ts").cast("int").alias("hour_of_day"))
    per_hour = cells.groupBy("tower_key", "hour_of_day").agg(F.sum("events").alias("n"))
    busiest = per_hour.groupBy("tower_key").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour_of_day")).alias("neg_hour"))).alias("top"),
        F.sum("n").alias("event_count"),
    )
    towers = star.towers.select("tower_key", "cell_tower_id", "region")
    return (
        busiest.join(towers, "tower_key")
        .select(
            "cell_tower_id",
            "region",
            "event_count",
            (-F.col("top.neg_hour")).cast("int").alias("busy_hour"),
            F.col("top.n").alias("busy_hour_events"),
            exact_ratio(F.col("top.n") * 100, F.col("event_count"), 1).alias("busy_hour_share_pct"),
        )
        .orderBy(F.desc("event_count"), "cell_tower_id")
    )


TOWER_BUSY_HOURS_SQL = f"""
WITH h AS (
  SELECT cell_tower_id, region, CAST(hour(event_ts) AS INTEGER) AS hr, count(*) AS n FROM {WIDE} w GROUP BY 1, 2, 3
), t AS (
  SELECT cell_tower_id, region, sum(n) AS event_count, arg_max(hr, n * 100 - hr) AS busy_hour, max(n) AS busy_hour_events
  FROM h GROUP BY 1, 2
)
SELECT cell_tower_id, region, CAST(event_count AS BIGINT) AS event_count, busy_hour,
       busy_hour_events, {r('100 * busy_hour_events', 'event_count', 1)} AS busy_hour_share_pct
FROM t ORDER BY event_count DESC, cell_tower_id
"""
