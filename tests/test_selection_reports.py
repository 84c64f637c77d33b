"""Reports under non-empty selections against DuckDB with the same filters."""

import datetime as dt
import math
import os
import time

import duckdb
import pytest

from cellscope.functions.rounding import exact_ratio_sql as r
from cellscope.operators import customers, explore, network
from cellscope.operators.selection import FIELD_COLUMNS, Selection
from cellscope.operators.sqltext import SUM_SMS, WIDE, gb, mb, minutes
from cellscope.operators.star import Star
from cellscope.sources.tables import TABLES

SELECTIONS = [
    Selection.of("2026-07-01", "2026-07-05", region=["North", "South"]),
    Selection.of(event_type=["data"], plan=["prepaid"], city=["Northport", "Lakeside"]),
    Selection.of("2026-06-20", "2026-06-20"),
    Selection.of(tower=["TWR-0001", "TWR-0002", "TWR-0010", "TWR-1075"], subscriber=["SUB-000007", "SUB-000016", "SUB-000002"]),
    Selection.of("2026-06-15", None, event_type=["voice", "sms"], region=["Central"], plan=["business", "postpaid"]),
]


def quote(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def where(sel: Selection, skip=(), ts="event_ts") -> str:
    cond = ["TRUE"]
    if sel.date_from:
        cond.append(f"{ts} >= TIMESTAMP '{sel.date_from}'")
    if sel.date_to:
        cond.append(f"{ts} < TIMESTAMP '{sel.date_to + dt.timedelta(days=1)}'")
    for field, column in FIELD_COLUMNS.items():
        if field not in skip and sel.values(field):
            cond.append(f"{column} IN ({quote(sel.values(field))})")
    return " AND ".join(cond)


def base_filter(sel: Selection) -> str:
    """The subscriber base: plan, city and subscriber lists only."""
    return where(Selection.of(plan=sel.plan, city=sel.city, subscriber=sel.subscriber))


def norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def same(df, duck, sql):
    got = sorted(repr(tuple(norm(v) for v in row)) for row in df.collect())
    want = sorted(repr(tuple(norm(v) for v in row)) for row in duck.execute(sql).fetchall())
    assert got == want


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(medium, table)}.parquet')")
    yield con
    con.close()


@pytest.fixture(scope="module")
def star(spark, medium):
    return Star.load(spark, medium)


@pytest.mark.parametrize("i", range(len(SELECTIONS)))
def test_network_reports(star, duck, i):
    sel = SELECTIONS[i]
    w = where(sel)
    same(network.network_kpis(star, sel), duck, f"""
        SELECT count(*), {gb()}, {minutes()}, {SUM_SMS}, count(DISTINCT tower_key), count(DISTINCT subscriber_key)
        FROM {WIDE} w WHERE {w}""")
    same(network.regional_performance(star, sel), duck, f"""
        SELECT region, count(*), {gb()}, {minutes()}, {SUM_SMS}, count(DISTINCT tower_key) FROM {WIDE} w WHERE {w} GROUP BY 1""")
    same(network.traffic_trend(star, sel, "day"), duck, f"""
        SELECT date_trunc('day', event_ts), event_type, count(*) FROM {WIDE} w WHERE {w} GROUP BY 1, 2""")
    same(network.tower_summary(star, sel).select("cell_tower_id", "event_count", "unique_subscribers", "data_mb"), duck, f"""
        SELECT cell_tower_id, count(*), count(DISTINCT subscriber_key), {mb()} FROM {WIDE} w WHERE {w} GROUP BY 1""")


@pytest.mark.parametrize("i", range(len(SELECTIONS)))
def test_customer_reports(star, duck, i):
    sel = SELECTIONS[i]
    w = where(sel)
    same(customers.subscriber_detail(star, sel).select("subscriber_id", "event_count", "data_events", "data_mb", "last_activity_utc"), duck, f"""
        SELECT subscriber_id, count(*), count(*) FILTER (WHERE event_type = 'data'), {mb()}, max(event_ts)
        FROM {WIDE} w WHERE {w} GROUP BY 1""")
    same(customers.weekday_vs_weekend(star, sel).select("day_type", "event_type", "event_count"), duck, f"""
        SELECT CASE WHEN isodow(event_ts) >= 6 THEN 'Weekend' ELSE 'Weekday' END, event_type, count(*)
        FROM {WIDE} w WHERE {w} GROUP BY 1, 2""")
    subs = base_filter(sel)
    facts = where(Selection.of(sel.date_from, sel.date_to, event_type=sel.event_type), ts="f.event_ts")
    same(customers.usage_per_subscriber(star, sel), duck, f"""
        SELECT s.subscriber_id, s.plan_type, s.city, count(f.event_id),
               CAST(coalesce(sum(coalesce(f.bytes_up, 0) + coalesce(f.bytes_down, 0)) FILTER (WHERE f.event_id IS NOT NULL), 0) AS BIGINT),
               CAST(coalesce(sum(f.duration_sec), 0) AS BIGINT), CAST(coalesce(sum(f.sms_count), 0) AS BIGINT)
        FROM (SELECT * FROM subscribers WHERE {subs}) s
        LEFT JOIN (SELECT * FROM (SELECT *, timezone('UTC', event_ts) AS ts FROM usage_facts) x
                   WHERE {facts.replace('f.event_ts', 'ts')}) f ON f.subscriber_key = s.subscriber_key
        GROUP BY s.subscriber_key, s.subscriber_id, s.plan_type, s.city""")


@pytest.mark.parametrize("i", range(len(SELECTIONS)))
def test_dated_averages_follow_the_cards(star, duck, i):
    sel = SELECTIONS[i]
    base = where(Selection.of(plan=sel.plan, city=sel.city))
    dates = where(Selection.of(sel.date_from, sel.date_to), ts="timezone('UTC', f.event_ts)")
    join = "LEFT JOIN" if not sel.has_dates else "JOIN"
    def part(kind, value, den):
        return f"""(SELECT {r(f'coalesce(sum({value}), 0)', f'count(DISTINCT s.subscriber_key) * {den}')}
                   FROM (SELECT * FROM subscribers WHERE {base}) s
                   {join} (SELECT * FROM usage_facts f WHERE event_type = '{kind}' AND {dates}) f
                   ON f.subscriber_key = s.subscriber_key)"""
    same(customers.avg_usage_per_subscriber(star, sel), duck,
         f"SELECT {part('data', 'coalesce(f.bytes_up, 0) + coalesce(f.bytes_down, 0)', 1 << 20)}, "
         f"{part('voice', 'coalesce(f.duration_sec, 0)', 60)}")
    plans = base_filter(sel)
    for keep_idle in (True, False):
        inner = "JOIN" if (not keep_idle and sel.has_dates) else "LEFT JOIN"
        same(customers.plan_data_consumption(star, sel, keep_idle=keep_idle), duck, f"""
            WITH p AS (
              SELECT s.subscriber_key, s.plan_type, coalesce(sum(coalesce(f.bytes_up, 0) + coalesce(f.bytes_down, 0)), 0) AS b
              FROM (SELECT * FROM subscribers WHERE {plans}) s
              {inner} (SELECT * FROM usage_facts f WHERE event_type = 'data' AND {dates}) f ON f.subscriber_key = s.subscriber_key
              GROUP BY 1, 2)
            SELECT plan_type, {r('sum(b)', f'count(*) * {1 << 20}')}, {r('sum(b)', str(1 << 20))}, count(*) FROM p GROUP BY 1""")


@pytest.mark.parametrize("i", range(len(SELECTIONS)))
def test_facets_ignore_their_own_list(star, duck, i):
    sel = SELECTIONS[i]
    got = {(r.field, r.value): (r.event_count, r.selected) for r in explore.facet_counts(star, sel).collect()}
    for field, column in (("event_type", "event_type"), ("region", "region"), ("plan", "plan_type"), ("city", "city")):
        counts = dict(duck.execute(f"SELECT {column}, count(*) FROM {WIDE} w WHERE {where(sel, skip=(field,))} GROUP BY 1").fetchall())
        for (f, value), (n, selected) in got.items():
            if f == field:
                assert n == counts.get(value, 0), (field, value)
                assert selected == (value in sel.values(field))


@pytest.mark.parametrize("metric", ["events", "data_mb", "subscribers"])
def test_cross_analysis_with_split(star, duck, metric):
    sel = SELECTIONS[0]
    m = {"events": "count(*)::DOUBLE", "data_mb": mb(), "subscribers": "count(DISTINCT subscriber_key)::DOUBLE"}[metric]
    same(explore.cross_analysis(star, sel, "city", "event_type", metric, 3), duck, f"""
        WITH t AS (SELECT city AS d, {m} AS total FROM {WIDE} w WHERE {where(sel)} GROUP BY 1 ORDER BY total DESC, d LIMIT 3)
        SELECT city, event_type, {m}, any_value(t.total) FROM {WIDE} w JOIN t ON t.d = w.city
        WHERE {where(sel)} GROUP BY 1, 2""")


def test_value_search_skips_its_own_list(star, duck):
    sel = SELECTIONS[3]
    same(explore.value_search(star, sel, "tower", "1", 5).select("value", "event_count"), duck, f"""
        SELECT cell_tower_id, count(*) AS n FROM {WIDE} w WHERE {where(sel, skip=("tower",))} AND cell_tower_id ILIKE '%1%'
        GROUP BY 1 ORDER BY n DESC, 1 LIMIT 5""")


@pytest.mark.parametrize("i,j", [(0, 1), (2, 4), (3, 0), (1, 1)])
def test_comparisons_equal_separate_reports(spark, medium, star, i, j):
    from pyspark.sql import functions as F

    from cellscope.sources.tables import read_table

    a, b = SELECTIONS[i], SELECTIONS[j]
    metrics = read_table(spark, medium, "load_metrics")
    got = {r.metric: (r.value_a, r.value_b) for r in explore.compare_kpis(star, metrics, a, b).collect()}
    ka = explore.headline_kpis(star, metrics, a).first().asDict()
    kb = explore.headline_kpis(star, metrics, b).first().asDict()
    assert got == {m: (ka[m], kb[m]) for m in explore.COMPARE_METRICS}
    trend_a = network.traffic_trend(star, a).groupBy("hour_utc").agg(F.sum("event_count").alias("a_total"))
    want = network.traffic_trend(star, b).join(trend_a, "hour_utc", "left").select(
        "hour_utc", "event_type", "event_count", F.coalesce("a_total", F.lit(0)).cast("long").alias("a_total")
    )
    assert sorted(map(repr, explore.compare_trend(star, a, b).collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("i", range(len(SELECTIONS)))
def test_executive_summary_equals_its_parts(spark, medium, star, i):
    from cellscope.operators.quality import latest_quality
    from cellscope.sources.tables import read_table

    sel = SELECTIONS[i]
    metrics = read_table(spark, medium, "load_metrics")
    row = explore.executive_summary(star, metrics, sel).first().asDict()
    kpis = network.network_kpis(star, sel).first().asDict()
    kpis["subscribers_with_traffic"] = kpis.pop("active_subscribers")
    quality = latest_quality(metrics, sel).first()
    parts = {
        **kpis,
        "quarantine_rate_pct": quality.quarantine_rate_pct if quality else None,
        "latest_interval": quality.latest_interval if quality else None,
        **customers.subscriber_base(star, sel).first().asDict(),
        **customers.avg_usage_per_active_user(star, sel).first().asDict(),
    }
    assert {k: v for k, v in row.items() if k != "selection_text"} == parts
    assert row["selection_text"] == sel.describe()


def test_unknown_cities_are_rejected_in_reports(spark, small):
    with pytest.raises(ValueError, match="unknown city"):
        network.traffic_trend(Star.load(spark, small), Selection.of(city="Nowhere"))


def test_a_backslash_in_a_search_is_literal(spark, small):
    assert explore.value_search(Star.load(spark, small), field="tower", q="a\\b").count() == 0


def test_dates_are_utc_days_in_every_time_zone(spark, monkeypatch):
    rows = [(dt.datetime(2026, 7, 1, h, tzinfo=dt.timezone.utc),) for h in (0, 12, 23)]
    events = spark.createDataFrame(rows, "event_ts timestamp")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert events.where(Selection.of("2026-07-01", "2026-07-01").date_predicate()).count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()
