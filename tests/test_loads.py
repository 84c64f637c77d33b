"""Interval loads: idempotent replacement, aborts that leave facts alone, gate and metrics, backfill."""

import contextlib
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cellscope.functions.intervals import parse_start
from cellscope.operators import gate
from cellscope.plans import load as L
from cellscope.sources import lake
from cellscope.sources.tables import read_table

START = "2026-07-13T03:00:00Z"


def warehouse(spark, folder, root, subscribers=None):
    wh = L.Warehouse.at(
        spark, root, subscribers if subscribers is not None else read_table(spark, folder, "subscribers"), read_table(spark, folder, "towers")
    )
    # only the first two days of stored facts, to keep the test store small
    facts = read_table(spark, folder, "usage_facts").where(F.col("event_ts") >= F.lit("2026-07-12").cast("timestamp"))
    wh.facts.create(facts)
    wh.metrics.write_next(read_table(spark, folder, "load_metrics"))
    return wh


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rows(df):
    return sorted(map(repr, df.drop("load_ts").collect()))


def test_rerun_is_idempotent(spark, small, scratch):
    wh = warehouse(spark, small, scratch)
    raw = read_table(spark, small, "usage_raw")
    first = L.load_interval(raw, START, wh).first()
    state = rows(wh.facts.read())
    second = L.load_interval(raw, START, wh).first()
    assert rows(wh.facts.read()) == state
    assert first.status == second.status and first.fact_rows == second.fact_rows
    if first.status in ("loaded", "gate_failed"):
        assert second.deleted_rows == first.fact_rows
    lines = raw.where(F.col("run_start") == F.lit(parse_start(START)).cast("timestamp")).count()
    assert first.raw_rows == lines


def test_unaligned_start_is_rejected(spark, small, scratch):
    wh = warehouse(spark, small, scratch)
    with pytest.raises(ValueError):
        L.load_interval(read_table(spark, small, "usage_raw"), "2026-07-13T03:05:00Z", wh)


def test_unknown_ids_abort_before_facts_change(spark, small, scratch):
    subs = read_table(spark, small, "subscribers").limit(0)
    wh = warehouse(spark, small, scratch, subscribers=subs)
    before = rows(wh.facts.read())
    out = L.load_interval(read_table(spark, small, "usage_raw"), START, wh).first()
    assert out.status == "lookup_failed" and out.fact_rows == 0
    assert rows(wh.facts.read()) == before
    written = lake.read_quarantine(spark, wh.quarantine_root).count()
    assert written == out.quarantine_rows


def test_facts_outside_the_interval_are_untouched(spark, small, scratch):
    wh = warehouse(spark, small, scratch)
    start = parse_start(START)
    end = datetime(2026, 7, 13, 3, 10, tzinfo=timezone.utc)
    outside = F.col("event_ts") < F.lit(start).cast("timestamp")
    outside = outside | (F.col("event_ts") >= F.lit(end).cast("timestamp"))
    before = rows(wh.facts.read().where(outside))
    L.load_interval(read_table(spark, small, "usage_raw"), START, wh)
    assert rows(wh.facts.read().where(outside)) == before


def test_backfill_equals_interval_by_interval(spark, small, scratch):
    raw = read_table(spark, small, "usage_raw")
    a, b = "2026-07-13T00:00:00Z", "2026-07-13T01:00:00Z"
    one = warehouse(spark, small, f"{scratch}/one")
    together = L.backfill(raw, a, b, one)
    two = warehouse(spark, small, f"{scratch}/two")
    alone = [L.load_interval(raw, t, two).first() for t in
             ["2026-07-13T00:00:00Z", "2026-07-13T00:10:00Z", "2026-07-13T00:20:00Z",
              "2026-07-13T00:30:00Z", "2026-07-13T00:40:00Z", "2026-07-13T00:50:00Z"]]
    got = [(r.status, r.raw_rows, r.quarantine_rows, r.fact_rows, r.deleted_rows) for r in together.orderBy("run_start").collect()]
    want = [(r.status, r.raw_rows, r.quarantine_rows, r.fact_rows, r.deleted_rows) for r in alone]
    assert got == want
    assert rows(one.facts.read()) == rows(two.facts.read())
    assert rows(one.metrics.read()) == rows(two.metrics.read())


def test_gate_matches_load_verdicts(spark, small, scratch):
    raw = read_table(spark, small, "usage_raw")
    wh = warehouse(spark, small, scratch)
    result = L.backfill(raw, "2026-07-13T00:00:00Z", "2026-07-13T04:00:00Z", wh)
    verdict = gate.interval_quality_gate(raw, read_table(spark, small, "subscribers"), read_table(spark, small, "towers"))
    joined = result.join(verdict, "run_start").select("status", "passed").collect()
    assert joined
    for r in joined:
        if r.status in ("loaded", "gate_failed"):
            assert (r.status == "loaded") == r.passed


def test_land_raw_replaces_only_relanded_intervals(spark, small, scratch):
    raw = read_table(spark, small, "usage_raw")
    lake.land_raw(raw, scratch)
    one = raw.where(F.col("run_start") == F.lit(parse_start(START)).cast("timestamp"))
    lake.land_raw(one, scratch)
    counts = {r.run_start: r.line_count for r in lake.landed_line_counts(spark, scratch).collect()}
    want = {r.run_start: r["count"] for r in raw.groupBy("run_start").count().collect()}
    assert counts == want
    leaf = lake.read_raw_interval(spark, scratch, parse_start(START))
    assert sorted(r.raw_record for r in leaf.collect()) == sorted(r.raw_record for r in one.collect())


def test_replace_interval_reports_counts_and_keeps_other_intervals(spark, small, scratch):
    wh = warehouse(spark, small, scratch)
    start = parse_start("2026-07-13T00:00:00Z")
    inside = F.col("event_ts") < F.lit("2026-07-13 00:10:00").cast("timestamp")
    inside = inside & (F.col("event_ts") >= F.lit(start).cast("timestamp"))
    before_other = rows(wh.facts.read().where(~inside))
    old = wh.facts.read().where(inside).drop("load_ts")
    n_old = old.count()
    deleted, inserted = wh.facts.replace_interval(old.limit(1), start)
    assert (deleted, inserted) == (n_old, min(n_old, 1))
    assert wh.facts.read().where(inside).count() == min(n_old, 1)
    assert rows(wh.facts.read().where(~inside)) == before_other


def test_reports_over_the_store_prune_date_folders(spark, small, scratch):
    from datetime import date

    from cellscope.operators import network
    from cellscope.operators.selection import Selection
    from cellscope.operators.star import Star

    wh = warehouse(spark, small, scratch)
    star = Star.from_store(wh.facts, read_table(spark, small, "subscribers"), read_table(spark, small, "towers"))
    sel = Selection.of(date(2026, 7, 12), date(2026, 7, 12))
    df = network.network_kpis(star, sel)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(ts_date" in plan
    flat = Star(wh.facts.read(), star.subscribers, star.towers)
    assert df.collect() == network.network_kpis(flat, sel).collect()


def test_loading_from_the_lake_equals_loading_from_the_table(spark, small, scratch):
    raw = read_table(spark, small, "usage_raw")
    lake.land_raw(raw, f"{scratch}/lake")
    from_lake = lake.read_raw(spark, f"{scratch}/lake")
    a = warehouse(spark, small, f"{scratch}/a")
    b = warehouse(spark, small, f"{scratch}/b")
    start, end = "2026-07-13T00:00:00Z", "2026-07-13T02:00:00Z"
    got = L.backfill(from_lake, start, end, a).orderBy("run_start").collect()
    want = L.backfill(raw, start, end, b).orderBy("run_start").collect()
    assert [r.asDict() for r in got] == [r.asDict() for r in want]
    assert rows(a.facts.read()) == rows(b.facts.read())
    qa = lake.read_quarantine(spark, a.quarantine_root).drop("quarantine_ts")
    qb = lake.read_quarantine(spark, b.quarantine_root).drop("quarantine_ts")
    assert sorted(map(repr, qa.collect())) == sorted(map(repr, qb.collect()))


def test_hour_long_intervals_replace_all_their_slots(spark, small, scratch):
    # legacy hour files: every line of an hour lands in the hour's folder
    raw = read_table(spark, small, "usage_raw").withColumn("run_start", F.date_trunc("hour", "run_start"))
    wh = warehouse(spark, small, scratch)
    a, b = "2026-07-13T00:00:00Z", "2026-07-13T03:00:00Z"
    lo, hi = F.lit(parse_start(a)).cast("timestamp"), F.lit(parse_start(b)).cast("timestamp")
    inside = (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)
    outside_before = rows(wh.facts.read().where(~inside))
    old_inside = wh.facts.read().where(inside).count()
    result = L.backfill(raw, a, b, wh, minutes=60).orderBy("run_start").collect()
    assert [r.run_start.hour for r in result] == [0, 1, 2]
    assert all(r.status in ("loaded", "gate_failed") for r in result)
    assert sum(r.deleted_rows for r in result) == old_inside
    assert rows(wh.facts.read().where(~inside)) == outside_before
    new = gate.resolve_fact_keys(
        raw.where((F.col("run_start") >= lo) & (F.col("run_start") < hi)),
        read_table(spark, small, "subscribers"),
        read_table(spark, small, "towers"),
        minutes=60,
    )
    assert rows(wh.facts.read().where(inside).drop("load_ts")) == rows(new)


def test_folders_that_do_not_fit_are_refused(spark, small, scratch):
    # an hourly backfill over ten-minute folders would replace facts that it did not read
    raw = read_table(spark, small, "usage_raw")
    wh = warehouse(spark, small, scratch)
    before = rows(wh.facts.read())
    with pytest.raises(ValueError, match="60 minutes"):
        L.backfill(raw, "2026-07-13T00:00:00Z", "2026-07-13T02:00:00Z", wh, minutes=60)
    assert rows(wh.facts.read()) == before


def test_days_after_the_built_calendar_load(spark, small, scratch):
    wh = warehouse(spark, small, scratch)
    subscriber, tower = wh.subscribers.first().subscriber_id, wh.towers.first().cell_tower_id
    # made up for the test
    line = f'{{"event_id":"0f3c8a52-97d1-4e6b-8c24-5b9e7a1d3f60","subscriber_id":"{subscriber}","event_type":"sms","cell_tower_id":"{tower}","event_ts":"2031-02-03T04:05:06Z","sms_count":2}}'
    raw = spark.createDataFrame([(line, datetime(2031, 2, 3, 4, 0, tzinfo=timezone.utc))], "raw_record string, run_start timestamp")
    assert L.load_interval(raw, "2031-02-03T04:00:00Z", wh).first().status == "loaded"
