"""Exploration: cross analysis, facets, value search, drill-down, comparisons and alerts.

These reports run on the ``cells`` grain of the star -- usage aggregated by
subscriber, tower and service -- so attribute joins see one row per cell, not
per event, while distinct subscriber counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.functions.rounding import exact_ratio
from cellscope.operators import customers as C
from cellscope.operators import network as N
from cellscope.operators.quality import latest_quality
from cellscope.operators.selection import (
    ALL,
    EVENT_TYPE_VALUES,
    FIELD_COLUMNS,
    FIELDS,
    MAX_TEXT,
    PLAN_VALUES,
    REGION_VALUES,
    Selection,
)
from cellscope.operators.sqltext import SUM_SMS, WIDE, gb, mb, minutes, r
from cellscope.operators.star import Star

METRICS = ("events", "data_mb", "voice_minutes", "sms_messages", "subscribers")
DIMENSIONS = FIELDS
DRILL_PATHS = {
    "geography": ("region", "tower"),
    "customer": ("plan", "city", "subscriber"),
    "service": ("event_type", "region", "tower"),
}


def _metric(metric: str) -> Column:
    """A measure over rows of the cells grain."""
    if metric == "events":
        return F.sum("events").cast("double")
    if metric == "data_mb":
        return M.mb(F.sum("bytes"))
    if metric == "voice_minutes":
        return M.minutes(F.sum("duration"))
    if metric == "sms_messages":
        return F.sum("sms").cast("double")
    if metric == "subscribers":
        return F.count_distinct("subscriber_key").cast("double")
    raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")


def cross_analysis(
    star: Star,
    sel: Selection = ALL,
    dimension: str = "region",
    split_by: str | None = None,
    metric: str = "events",
    limit: int = 10,
) -> DataFrame:
    """One measure by one or two dimensions, for the top ``limit`` values of the first.

    ``total_value`` is the measure over all rows of a dimension value,
    recomputed rather than summed from cells, since distinct subscribers are
    not additive. The kept values (at most 20) are joined back to the cells.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    if split_by is not None and (split_by not in DIMENSIONS or split_by == dimension):
        raise ValueError(f"split_by must be another of {DIMENSIONS}, got {split_by!r}")
    _metric(metric)
    if not 3 <= int(limit) <= 20:
        raise ValueError("limit must be between 3 and 20")
    cells = star.cells(sel)
    dim = F.col(FIELD_COLUMNS[dimension]).cast("string").alias("dimension_value")
    series = (F.col(FIELD_COLUMNS[split_by]).cast("string") if split_by else F.lit("All")).alias("series_value")
    totals = cells.groupBy(dim).agg(_metric(metric).alias("total_value"))
    top = totals.orderBy(F.desc("total_value"), F.asc("dimension_value")).limit(int(limit))
    values = cells.groupBy(dim, series).agg(_metric(metric).alias("metric_value"))
    return (
        values.join(F.broadcast(top), "dimension_value")
        .select("dimension_value", "series_value", "metric_value", "total_value")
        .orderBy(F.desc("total_value"), "dimension_value", F.desc("metric_value"), "series_value")
    )


CROSS_ANALYSIS_SQL = f"""
WITH t AS (
  SELECT region AS dimension_value, count(*)::DOUBLE AS total_value FROM {WIDE} w
  GROUP BY 1 ORDER BY total_value DESC, dimension_value LIMIT 10
)
SELECT dimension_value, 'All' AS series_value, total_value AS metric_value, total_value FROM t
ORDER BY total_value DESC, dimension_value
"""


def facet_counts(star: Star, sel: Selection = ALL) -> DataFrame:
    """For event type, region, plan and city: every domain value with its event count.

    A field's counts ignore that field's own list but obey all other filters.
    One scan: the selected usage is reduced to one row per combination of the
    four facet values (a few hundred rows at most), then each row is exploded
    into one entry per facet it counts for.
    """
    facets = ("event_type", "region", "plan", "city")
    free = Selection.of(sel.date_from, sel.date_to, tower=sel.tower, subscriber=sel.subscriber)
    cells = star.cells(free)
    combos = cells.groupBy("event_type", "region", "plan_type", "city").agg(F.sum("events").alias("n"))
    entries = []
    for i, name in enumerate(facets):
        others = F.lit(True)
        for other in facets:
            if other != name and sel.values(other):
                others = others & F.col(FIELD_COLUMNS[other]).isin(list(sel.values(other)))
        entries.append(
            F.struct(F.lit(name).alias("field"), F.col(FIELD_COLUMNS[name]).alias("value"), others.alias("ok"))
        )
    counts = (
        combos.select("n", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.ok"))
        .groupBy(F.col("e.field").alias("field"), F.col("e.value").alias("value"))
        .agg(F.sum("n").alias("event_count"))
    )
    spark = star.facts.sparkSession
    fixed = [("event_type", v) for v in EVENT_TYPE_VALUES]
    fixed += [("region", v) for v in REGION_VALUES] + [("plan", v) for v in PLAN_VALUES]
    domains = spark.createDataFrame(fixed, "field string, value string").unionByName(
        star.subscribers.select(F.lit("city").alias("field"), F.col("city").alias("value")).distinct()
    )
    selected = F.lit(False)
    for name in facets:
        if sel.values(name):
            selected = selected | ((F.col("field") == name) & F.col("value").isin(list(sel.values(name))))
    order = F.array_position(F.array(*[F.lit(f) for f in facets]), F.col("field"))
    return (
        domains.join(counts, ["field", "value"], "left")
        .select(
            "field",
            "value",
            F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
            selected.alias("selected"),
            (F.coalesce("event_count", F.lit(0)) > 0).alias("possible"),
            order.alias("_order"),
        )
        .orderBy("_order", "value")
        .drop("_order")
    )


FACET_COUNTS_SQL = f"""
WITH w AS {WIDE},
d AS (
  SELECT 'event_type' AS field, v AS value, 1 AS o FROM (VALUES ('data'), ('sms'), ('voice')) t(v)
  UNION ALL SELECT 'region', v, 2 FROM (VALUES ('Central'), ('East'), ('North'), ('South'), ('West')) t(v)
  UNION ALL SELECT 'plan', v, 3 FROM (VALUES ('business'), ('postpaid'), ('prepaid')) t(v)
  UNION ALL SELECT DISTINCT 'city', city, 4 FROM subscribers
),
c AS (
  SELECT 'event_type' AS field, event_type AS value, count(*) AS n FROM w GROUP BY 2
  UNION ALL SELECT 'region', region, count(*) FROM w GROUP BY 2
  UNION ALL SELECT 'plan', plan_type, count(*) FROM w GROUP BY 2
  UNION ALL SELECT 'city', city, count(*) FROM w GROUP BY 2
)
SELECT d.field, d.value, coalesce(c.n, 0) AS event_count, false AS selected, coalesce(c.n, 0) > 0 AS possible
FROM d LEFT JOIN c USING (field, value) ORDER BY d.o, d.value
"""


def value_search(
    star: Star, sel: Selection = ALL, field: str = "tower", q: str = "", limit: int = 30
) -> DataFrame:
    """Tower or subscriber ids occurring under the selection (minus the field's own list).

    Ids match ``%q%`` ignoring case, where ``%`` and ``_`` in ``q`` act as
    wildcards. The id filter is applied to the dimension first, so only the
    matching keys meet the facts.
    """
    if field not in ("tower", "subscriber"):
        raise ValueError("field must be tower or subscriber")
    q = (q or "").strip()
    if len(q) > MAX_TEXT:
        raise ValueError(f"q must be at most {MAX_TEXT} characters")
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    pattern = q.replace("\\", "\\\\")  # a backslash stands for itself
    free = sel.without(field)
    key, id_col = ("tower_key", "cell_tower_id") if field == "tower" else ("subscriber_key", "subscriber_id")
    dim = star.towers if field == "tower" else star.subscribers
    ids = dim.where(F.col(id_col).ilike(f"%{pattern}%")).select(key, F.col(id_col).alias("value"))
    if field == "tower":
        cells = star.by_keys(free, "tower_key").join(ids.select(key), key, "left_semi")
    else:
        cells = star.by_keys(free).join(ids.select(key), key, "left_semi")
    counts = cells.groupBy(key).agg(F.sum("events").alias("event_count"))
    chosen = list(sel.values(field))
    return (
        counts.join(ids, key)
        .select(
            "value",
            "event_count",
            (F.col("value").isin(chosen) if chosen else F.lit(False)).alias("selected"),
            F.lit(True).alias("possible"),
        )
        .orderBy(F.desc("event_count"), "value")
        .limit(int(limit))
    )


VALUE_SEARCH_SQL = f"""
SELECT cell_tower_id AS value, count(*) AS event_count, false AS selected, true AS possible
FROM {WIDE} w GROUP BY 1 ORDER BY event_count DESC, value LIMIT 30
"""


def smart_search(star: Star, sel: Selection = ALL, q: str = "a", max_hits: int = 12) -> DataFrame:
    """Search the values of all six selection fields by a literal, case-blind substring.

    Facet values come first (event type, region, plan, city; alphabetical),
    then tower and subscriber ids from :func:`value_search` (busiest first),
    the latter only for queries of two characters or more.
    """
    q = (q or "").strip()
    if not q:
        raise ValueError("q must not be empty")
    needle = q.lower()
    order = {name: i for i, name in enumerate(FIELDS)}
    facets = facet_counts(star, sel).select(
        "field",
        "value",
        "event_count",
        "selected",
        F.array_position(F.array(*[F.lit(f) for f in FIELDS]), F.col("field")).alias("k1"),
        F.lit(0).cast("long").alias("k2"),
    )
    parts = [facets]
    if len(q) >= 2:
        for field in ("tower", "subscriber"):
            hits = value_search(star, sel, field, q, 30).select(
                F.lit(field).alias("field"),
                "value",
                "event_count",
                "selected",
                F.lit(order[field] + 1).cast("int").alias("k1"),
                (-F.col("event_count")).alias("k2"),
            )
            parts.append(hits)
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    hits = cands.where(F.lower(F.col("value")).contains(needle))
    top = hits.orderBy("k1", "k2", "value").limit(int(max_hits))
    w = Window.orderBy("k1", "k2", "value")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "field", "value", "event_count", "selected")


SMART_SEARCH_SQL = f"""
WITH f AS ({FACET_COUNTS_SQL}),
k AS (
  SELECT field, value, event_count, selected,
         CASE field WHEN 'event_type' THEN 1 WHEN 'region' THEN 2 WHEN 'plan' THEN 3 ELSE 4 END AS k1,
         0 AS k2 FROM f
  UNION ALL
  SELECT 'tower', value, event_count, false, 5, -event_count FROM (
    SELECT cell_tower_id AS value, count(*) AS event_count FROM {WIDE} w
    WHERE cell_tower_id ILIKE '%%00%%' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 30)
  UNION ALL
  SELECT 'subscriber', value, event_count, false, 6, -event_count FROM (
    SELECT subscriber_id AS value, count(*) AS event_count FROM {WIDE} w
    WHERE subscriber_id ILIKE '%%00%%' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 30)
)
SELECT CAST(row_number() OVER (ORDER BY k1, k2, value) AS INTEGER) AS rank, field, value, event_count, selected
FROM k WHERE contains(lower(value), '00') ORDER BY k1, k2, value LIMIT 12
""".replace("%%", "%")


def drill_down(
    star: Star,
    sel: Selection = ALL,
    path: str = "geography",
    chosen=("North",),
    metric: str = "events",
    limit: int = 10,
) -> DataFrame:
    """Add each chosen value to the selection and break the next level of the path down."""
    if path not in DRILL_PATHS:
        raise ValueError(f"path must be one of {sorted(DRILL_PATHS)}, got {path!r}")
    levels = DRILL_PATHS[path]
    chosen = list(chosen)
    if not 1 <= len(chosen) < len(levels):
        raise ValueError(f"choose between 1 and {len(levels) - 1} values for path {path!r}")
    for level, value in zip(levels, chosen):
        sel = sel.with_only(level, value)
    return cross_analysis(star, sel, dimension=levels[len(chosen)], metric=metric, limit=limit)


DRILL_DOWN_SQL = f"""
WITH t AS (
  SELECT cell_tower_id AS dimension_value, count(*)::DOUBLE AS total_value FROM {WIDE} w
  WHERE region = 'North' GROUP BY 1 ORDER BY total_value DESC, dimension_value LIMIT 10
)
SELECT dimension_value, 'All' AS series_value, total_value AS metric_value, total_value FROM t
ORDER BY total_value DESC, dimension_value
"""

# -- comparisons and alerts --------------------------------------------------

COMPARE_METRICS = (
    "total_events",
    "data_gb",
    "voice_minutes",
    "sms_messages",
    "active_subscribers",
    "quarantine_rate_pct",
)


def _row(df: DataFrame, *columns: str) -> Column:
    """An at-most-one-row frame as one struct-valued scalar subquery (null fields when empty)."""
    return df.agg(F.struct(*[F.max(c).alias(c) for c in columns]).alias("r")).scalar()


def _one(df: DataFrame, column: str) -> Column:
    """A scalar subquery over an at-most-one-row frame; null when it is empty."""
    return df.agg(F.max(column).alias(column)).scalar()


def headline_kpis(star: Star, load_metrics: DataFrame, sel: Selection = ALL) -> DataFrame:
    """One row with the KPIs comparisons and alerts use, nulls as 0.

    ``active_subscribers`` is the subscriber base's ``is_active`` count, and
    ``quarantine_rate_pct`` the newest recorded rate in the selected dates.
    """
    net = N.network_kpis(star, sel)
    base = C.subscriber_base(star, sel)
    quality = latest_quality(load_metrics, sel)
    zero = F.lit(0)
    return net.select(
        F.coalesce("total_events", zero).cast("double").alias("total_events"),
        F.coalesce("data_gb", zero).cast("double").alias("data_gb"),
        F.coalesce("voice_minutes", zero).cast("double").alias("voice_minutes"),
        F.coalesce("sms_messages", zero).cast("double").alias("sms_messages"),
        F.coalesce("active_towers", zero).cast("double").alias("active_towers"),
        F.coalesce(_one(base, "active_subscribers"), zero).cast("double").alias("active_subscribers"),
        F.coalesce(_one(quality, "quarantine_rate_pct"), zero).cast("double").alias("quarantine_rate_pct"),
    )


def _long(kpis: DataFrame, names, value: str) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return kpis.select(F.expr(f"stack({len(names)}, {stack}) AS (metric, {value})"))


def _side_kpis(side: str) -> list[Column]:
    """Headline traffic KPIs of one side of a comparison, from flagged cells."""
    flag = F.col(f"in_{side}")

    def total(c: str) -> Column:
        return F.sum(F.when(flag, F.col(c)))

    return [
        F.coalesce(total("events"), F.lit(0)).cast("double").alias(f"total_events_{side}"),
        F.coalesce(M.gb(total("bytes")), F.lit(0)).cast("double").alias(f"data_gb_{side}"),
        F.coalesce(M.minutes(total("duration")), F.lit(0)).cast("double").alias(f"voice_minutes_{side}"),
        F.coalesce(total("sms"), F.lit(0)).cast("double").alias(f"sms_messages_{side}"),
    ]


def compare_kpis(star: Star, load_metrics: DataFrame, sel_a: Selection, sel_b: Selection) -> DataFrame:
    """Six headline KPIs under two selections, with percentage change and direction.

    Both selections come from one pass over the events (flagged cells and
    conditional sums); the subscriber base and the recorded quality are small
    per-selection lookups.
    """
    cells = star.flagged_cells({"a": sel_a, "b": sel_b}, "tower_key")
    traffic = cells.agg(*_side_kpis("a"), *_side_kpis("b"))
    base = star.subscribers.agg(
        *[
            F.count_if(F.col("is_active") & sel.subscriber_predicate()).cast("double").alias(f"active_subscribers_{side}")
            for side, sel in (("a", sel_a), ("b", sel_b))
        ]
    )
    quality = {
        side: _one(latest_quality(load_metrics, sel), "quarantine_rate_pct") for side, sel in (("a", sel_a), ("b", sel_b))
    }
    wide = traffic.select(
        "*",
        *[_one(base, f"active_subscribers_{s}").alias(f"active_subscribers_{s}") for s in ("a", "b")],
        *[F.coalesce(quality[s], F.lit(0.0)).cast("double").alias(f"quarantine_rate_pct_{s}") for s in ("a", "b")],
    )
    stack = ", ".join(f"'{m}', `{m}_a`, `{m}_b`" for m in COMPARE_METRICS)
    rows = wide.select(F.expr(f"stack({len(COMPARE_METRICS)}, {stack}) AS (metric, value_a, value_b)"))
    delta = (
        F.when(F.col("value_a") == 0, F.when(F.col("value_b") == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise((F.col("value_b") - F.col("value_a")) / F.col("value_a") * 100)
    )
    order = F.array_position(F.array(*[F.lit(m) for m in COMPARE_METRICS]), F.col("metric"))
    return (
        rows.withColumn("delta_pct", delta)
        .withColumn(
            "direction",
            F.when(F.col("delta_pct") > 0.05, "up").when(F.col("delta_pct") < -0.05, "down").otherwise("flat"),
        )
        .orderBy(order)
    )


def compare_trend(star: Star, sel_a: Selection, sel_b: Selection, grain: str = "hour") -> DataFrame:
    """Selection B's trend by type beside selection A's total on B's buckets.

    One pass over the events: per bucket and type, conditional counts for A
    and B; A's total per bucket is a window over that bucket's types.
    """
    if grain not in N.GRAINS:
        raise ValueError(f"grain must be one of {N.GRAINS}, got {grain!r}")
    cells = star.flagged_cells({"a": sel_a, "b": sel_b}, F.date_trunc(grain, "event_ts").alias("hour_utc"), "event_type")
    per_type = cells.groupBy("hour_utc", "event_type").agg(
        F.coalesce(F.sum(F.when(F.col("in_a"), F.col("events"))), F.lit(0)).alias("a_count"),
        F.coalesce(F.sum(F.when(F.col("in_b"), F.col("events"))), F.lit(0)).alias("event_count"),
    )
    a_total = F.sum("a_count").over(Window.partitionBy("hour_utc"))
    return (
        per_type.withColumn("a_total", a_total.cast("long"))
        .where(F.col("event_count") > 0)
        .select("hour_utc", "event_type", "event_count", "a_total")
    )


#: Alert metric names and the KPI column each one reads.
ALERT_METRICS = {
    "events": "total_events",
    "data_gb": "data_gb",
    "voice_minutes": "voice_minutes",
    "sms_messages": "sms_messages",
    "active_towers": "active_towers",
    "active_subscribers": "active_subscribers",
    "quarantine_pct": "quarantine_rate_pct",
}


def _triggered() -> Column:
    v, t = F.col("value"), F.col("threshold")
    fired = F.when(F.col("op") == ">", v > t).when(F.col("op") == "<", v < t)
    return F.coalesce(fired, F.lit(False))


def evaluate_alerts(star: Star, load_metrics: DataFrame, rules: DataFrame, sel: Selection = ALL) -> DataFrame:
    """Every stored rule against the current KPIs; unknown metric names give no value."""
    kpis = headline_kpis(star, load_metrics, sel).select(
        *[F.col(c).alias(n) for n, c in ALERT_METRICS.items()]
    )
    values = _long(kpis, list(ALERT_METRICS), "value")
    return (
        rules.join(F.broadcast(values), "metric", "left")
        .select("rule_id", "metric", "op", "threshold", "value")
        .withColumn("triggered", _triggered())
        .orderBy("rule_id")
    )


def hourly_usage(star: Star) -> DataFrame:
    """Star usage per UTC hour: count, raw sums and distinct active towers."""
    cells = star.by_keys(ALL, F.date_trunc("hour", "event_ts").alias("reading_hour"), "tower_key")
    return cells.groupBy("reading_hour").agg(*M.resum(), F.count_distinct("tower_key").alias("active_towers"))


def hourly_readings(star: Star, load_metrics: DataFrame) -> DataFrame:
    """Alert KPIs per UTC hour with traffic, one row per hour."""
    return readings_from_hourly(hourly_usage(star), load_metrics, star.subscribers)


def readings_from_hourly(hourly: DataFrame, load_metrics: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Alert KPIs per hour from hourly usage (``reading_hour, events, bytes, duration, sms, active_towers``).

    ``active_subscribers`` comes from the whole subscriber base;
    ``quarantine_pct`` from the newest load metrics row starting before the
    hour ends (0 when there is none). That as-of lookup runs as a running
    ``last`` over the hourly series -- one row per hour, so its size is
    bounded by the time span, not by the data volume.
    """
    latest = (
        load_metrics.groupBy(F.date_trunc("hour", "run_start").alias("reading_hour"))
        .agg(F.max_by(F.struct("quarantine_rows", "raw_rows"), "run_start").alias("m"))
        .select(
            "reading_hour",
            exact_ratio(F.col("m.quarantine_rows") * 100, F.col("m.raw_rows")).alias("pct"),
            F.lit(True).alias("has_m"),
        )
    )
    timeline = hourly.join(latest, "reading_hour", "full_outer")
    w = Window.orderBy("reading_hour").rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.withColumn(
        "q", F.last(F.when(F.col("has_m"), F.coalesce(F.col("pct"), F.lit(0.0))), ignorenulls=True).over(w)
    )
    active = subscribers.agg(F.count_if(F.col("is_active")).alias("a"))
    zero = F.lit(0)
    return timeline.where(F.col("events").isNotNull()).select(
        "reading_hour",
        F.col("events").cast("double").alias("events"),
        F.coalesce(M.gb(F.col("bytes")), zero).cast("double").alias("data_gb"),
        F.coalesce(M.minutes(F.col("duration")), zero).cast("double").alias("voice_minutes"),
        F.coalesce(F.col("sms"), zero).cast("double").alias("sms_messages"),
        F.col("active_towers").cast("double").alias("active_towers"),
        F.coalesce(active.scalar(), zero).cast("double").alias("active_subscribers"),
        F.coalesce(F.col("q"), zero).cast("double").alias("quarantine_pct"),
    )


def transitions(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules evaluated at every reading, with ``fired`` when a rule turns on.

    Each rule meets exactly one value per reading through an equi-join on the
    metric name; rules naming an unknown metric meet a null value. A rule
    starts untriggered, so it fires at its first triggered reading.
    """
    names = list(ALERT_METRICS)
    stack = ", ".join(f"'{n}', `{n}`" for n in names) + ", '', CAST(NULL AS DOUBLE)"
    values = readings.select("reading_hour", F.expr(f"stack({len(names) + 1}, {stack}) AS (metric_key, value)"))
    keyed = rules.select(
        "rule_id",
        "op",
        "threshold",
        F.when(F.col("metric").isin(names), F.col("metric")).otherwise(F.lit("")).alias("metric_key"),
    )
    evaluated = values.join(keyed, "metric_key").withColumn("triggered", _triggered())
    w = Window.partitionBy("rule_id").orderBy("reading_hour")
    previous = F.lag("triggered", 1, False).over(w)
    return evaluated.select(
        "rule_id",
        "reading_hour",
        "value",
        "triggered",
        (F.col("triggered") & ~previous).alias("fired"),
    )


def alert_transitions(star: Star, load_metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert rules over successive hourly readings, reporting when each starts firing."""
    return transitions(hourly_readings(star, load_metrics), rules).orderBy("rule_id", "reading_hour")


def executive_summary(star: Star, load_metrics: DataFrame, sel: Selection = ALL) -> DataFrame:
    """One row: network KPIs, newest quality, subscriber base, per-user averages and the selection.

    The KPIs and the per-user averages share one aggregate over the
    subscriber-by-tower cells (the averages divide the same sums by the
    distinct subscribers); quality and the base are lookups in small tables.
    """
    sums = star.by_keys(sel, "tower_key").agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.sum("bytes").alias("b"),
        F.sum("duration").alias("d"),
        F.sum("sms").alias("sms_messages"),
        F.count_distinct("tower_key").alias("active_towers"),
        F.count_distinct("subscriber_key").alias("subscribers_with_traffic"),
    )
    q = _row(latest_quality(load_metrics, sel), "quarantine_rate_pct", "latest_interval")
    base = _row(C.subscriber_base(star, sel), "total_subscribers", "active_subscribers")
    n = F.col("subscribers_with_traffic")
    return sums.select(
        "total_events",
        M.gb(F.col("b")).alias("data_gb"),
        M.minutes(F.col("d")).alias("voice_minutes"),
        "sms_messages",
        "active_towers",
        "subscribers_with_traffic",
        q.getField("quarantine_rate_pct").alias("quarantine_rate_pct"),
        q.getField("latest_interval").alias("latest_interval"),
        base.getField("total_subscribers").alias("total_subscribers"),
        base.getField("active_subscribers").alias("active_subscribers"),
        exact_ratio(F.col("b"), n * M.BYTES_PER_MB).alias("avg_data_mb"),
        exact_ratio(F.col("d"), n * 60).alias("avg_voice_minutes"),
        F.lit(sel.describe()).alias("selection_text"),
    )


# -- SQL twins of the comparison and alert reports (fixed example parameters) --

_KPI_SQL = f"""
SELECT count(*)::DOUBLE AS total_events, coalesce({gb()}, 0) AS data_gb,
       coalesce({minutes()}, 0) AS voice_minutes, coalesce({SUM_SMS}, 0)::DOUBLE AS sms_messages,
       count(DISTINCT tower_key)::DOUBLE AS active_towers,
       (SELECT count(*) FILTER (WHERE is_active) FROM subscribers)::DOUBLE AS active_subscribers,
       coalesce((SELECT {r('100 * quarantine_rows', 'raw_rows')} FROM load_metrics
                 WHERE run_start >= TIMESTAMPTZ '{{lo}} 00:00:00+00' AND run_start < TIMESTAMPTZ '{{hi}} 00:00:00+00'
                 ORDER BY run_start DESC LIMIT 1), 0) AS quarantine_rate_pct
FROM {WIDE} w WHERE event_ts >= TIMESTAMP '{{lo}}' AND event_ts < TIMESTAMP '{{hi}}'
"""

COMPARE_KPIS_SQL = f"""
WITH a AS ({_KPI_SQL.format(lo='2026-07-01', hi='2026-07-07')}),
b AS ({_KPI_SQL.format(lo='2026-07-07', hi='2026-07-13')}),
la AS (SELECT metric, value_a, o FROM (UNPIVOT a ON total_events, data_gb, voice_minutes, sms_messages,
       active_subscribers, quarantine_rate_pct INTO NAME metric VALUE value_a) x
       JOIN (VALUES ('total_events', 1), ('data_gb', 2), ('voice_minutes', 3), ('sms_messages', 4),
             ('active_subscribers', 5), ('quarantine_rate_pct', 6)) o(m, o) ON o.m = x.metric),
lb AS (UNPIVOT b ON total_events, data_gb, voice_minutes, sms_messages, active_subscribers,
       quarantine_rate_pct INTO NAME metric VALUE value_b)
SELECT metric, value_a, value_b,
       CASE WHEN value_a = 0 THEN CASE WHEN value_b = 0 THEN 0.0 ELSE 100.0 END
            ELSE (value_b - value_a) / value_a * 100 END AS delta_pct,
       CASE WHEN delta_pct > 0.05 THEN 'up' WHEN delta_pct < -0.05 THEN 'down' ELSE 'flat' END AS direction
FROM la JOIN lb USING (metric) ORDER BY o
"""

COMPARE_TREND_SQL = f"""
WITH b AS (SELECT date_trunc('hour', event_ts) AS hour_utc, event_type, count(*) AS event_count
           FROM {WIDE} w WHERE region = 'South' GROUP BY 1, 2),
a AS (SELECT date_trunc('hour', event_ts) AS hour_utc, count(*) AS a_total
      FROM {WIDE} w WHERE region = 'North' GROUP BY 1)
SELECT b.hour_utc, b.event_type, b.event_count, coalesce(a.a_total, 0) AS a_total
FROM b LEFT JOIN a USING (hour_utc)
"""

_ALL_KPI_SQL = _KPI_SQL.format(lo='1970-01-01', hi='2999-01-01')

EVALUATE_ALERTS_SQL = f"""
WITH k AS ({_ALL_KPI_SQL})
SELECT r.rule_id, r.metric, r.op, r.threshold, v.value,
       coalesce(CASE r.op WHEN '>' THEN v.value > r.threshold WHEN '<' THEN v.value < r.threshold END, false) AS triggered
FROM alert_rules r LEFT JOIN (
  SELECT 'events' AS metric, total_events AS value FROM k UNION ALL SELECT 'data_gb', data_gb FROM k
  UNION ALL SELECT 'voice_minutes', voice_minutes FROM k UNION ALL SELECT 'sms_messages', sms_messages FROM k
  UNION ALL SELECT 'active_towers', active_towers FROM k UNION ALL SELECT 'active_subscribers', active_subscribers FROM k
  UNION ALL SELECT 'quarantine_pct', quarantine_rate_pct FROM k
) v ON v.metric = r.metric ORDER BY r.rule_id
"""

ALERT_TRANSITIONS_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', event_ts) AS reading_hour, count(*)::DOUBLE AS events, coalesce({gb()}, 0) AS data_gb,
         coalesce({minutes()}, 0) AS voice_minutes, coalesce({SUM_SMS}, 0)::DOUBLE AS sms_messages,
         count(DISTINCT tower_key)::DOUBLE AS active_towers
  FROM {WIDE} w GROUP BY 1
), m AS (
  SELECT timezone('UTC', run_start) AS rs, {r('100 * quarantine_rows', 'raw_rows')} AS pct FROM load_metrics
), hr AS (
  SELECT h.*, coalesce((SELECT pct FROM m WHERE m.rs < h.reading_hour + INTERVAL 1 HOUR ORDER BY m.rs DESC LIMIT 1), 0) AS quarantine_pct,
         (SELECT count(*) FILTER (WHERE is_active) FROM subscribers)::DOUBLE AS active_subscribers
  FROM h
), e AS (
  SELECT r.rule_id, hr.reading_hour,
         CASE r.metric WHEN 'events' THEN events WHEN 'data_gb' THEN data_gb WHEN 'voice_minutes' THEN voice_minutes
           WHEN 'sms_messages' THEN sms_messages WHEN 'active_towers' THEN active_towers
           WHEN 'active_subscribers' THEN active_subscribers WHEN 'quarantine_pct' THEN quarantine_pct END AS value,
         r.op, r.threshold
  FROM alert_rules r, hr
), t AS (
  SELECT rule_id, reading_hour, value,
         coalesce(CASE op WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold END, false) AS triggered
  FROM e
)
SELECT rule_id, reading_hour, value, triggered,
       triggered AND NOT coalesce(lag(triggered) OVER (PARTITION BY rule_id ORDER BY reading_hour), false) AS fired
FROM t ORDER BY rule_id, reading_hour
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, {gb()} AS data_gb, {minutes()} AS voice_minutes, {SUM_SMS} AS sms_messages,
       count(DISTINCT tower_key) AS active_towers, count(DISTINCT subscriber_key) AS subscribers_with_traffic,
       (SELECT {r('100 * quarantine_rows', 'raw_rows')} FROM load_metrics ORDER BY run_start DESC LIMIT 1) AS quarantine_rate_pct,
       (SELECT timezone('UTC', max(run_start)) FROM load_metrics) AS latest_interval,
       (SELECT count(*) FROM subscribers) AS total_subscribers,
       (SELECT count(*) FILTER (WHERE is_active) FROM subscribers) AS active_subscribers,
       {r('sum(coalesce(bytes_up, 0) + coalesce(bytes_down, 0))', f'count(DISTINCT subscriber_key) * {1 << 20}')} AS avg_data_mb,
       {r('sum(coalesce(duration_sec, 0))', 'count(DISTINCT subscriber_key) * 60')} AS avg_voice_minutes,
       'All live data' AS selection_text
FROM {WIDE} w
"""


def pivot_series(df: DataFrame, row: str, series: str, value: str, values=None) -> DataFrame:
    """Long to wide: one row per ``row`` value, one column per ``series`` value, 0 where absent.

    Pass the series ``values`` when they are known (event types, day types);
    otherwise Spark first collects the distinct series values, which must be
    few.
    """
    wide = df.groupBy(row).pivot(series, list(values) if values is not None else None).agg(F.sum(value))
    return wide.fillna(0, subset=[c for c in wide.columns if c != row])
