"""Interval assignment, coverage and the gate threshold under non-default parameters."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cellscope.operators import gate, intake
from cellscope.sources.tables import read_table


@pytest.mark.parametrize("minutes", [10, 60, 1440])
def test_assign_usage_intervals_floors_to_the_length(spark, small, minutes):
    raw = read_table(spark, small, "usage_raw")
    rows = intake.assign_usage_intervals(raw, minutes).collect()
    assert len(rows) == raw.count()
    seconds = minutes * 60
    for r in rows:
        if r.event_ts is None:
            assert r.interval_start is None and r.part_date is None
            continue
        epoch = int(r.event_ts.replace(tzinfo=timezone.utc).timestamp())
        start = datetime.fromtimestamp(epoch - epoch % seconds, timezone.utc).replace(tzinfo=None)
        assert r.interval_start == start
        assert (r.part_date, r.part_hour, r.part_minute) == (f"{start:%Y-%m-%d}", f"{start:%H}", f"{start:%M}")


def test_interval_length_must_divide_a_day(spark, small):
    with pytest.raises(ValueError):
        intake.assign_usage_intervals(read_table(spark, small, "usage_raw"), 7)


def test_coverage_of_a_custom_range(spark, small):
    raw = read_table(spark, small, "usage_raw")
    out = gate.interval_coverage(raw, "2026-07-13T06:00:00Z", "2026-07-13T09:00:00Z").orderBy("run_start").collect()
    assert len(out) == 18
    assert out[0].run_start == datetime(2026, 7, 13, 6, 0) and out[-1].run_start == datetime(2026, 7, 13, 8, 50)
    landed = {r.run_start for r in raw.select("run_start").distinct().collect()}
    assert all(r.present == (r.run_start in landed) for r in out)
    with pytest.raises(ValueError):
        gate.interval_coverage(raw, "2026-07-13T06:05:00Z", "2026-07-13T09:00:00Z")


def test_gate_threshold_is_inclusive(spark, small):
    raw = read_table(spark, small, "usage_raw")
    subs, towers = read_table(spark, small, "subscribers"), read_table(spark, small, "towers")
    rates = gate.interval_quality_gate(raw, subs, towers).where(F.col("failure").isNull() | (F.col("failure") == "quarantine_rate"))
    some = rates.where(F.col("quarantine_rate") > 0).orderBy("quarantine_rate").first()
    at = gate.interval_quality_gate(raw, subs, towers, max_rate=some.quarantine_rate)
    row = at.where(F.col("run_start") == F.lit(some.run_start)).first()
    assert row.failure == "quarantine_rate" and not row.passed
    above = gate.interval_quality_gate(raw, subs, towers, max_rate=some.quarantine_rate + 1e-9)
    assert above.where(F.col("run_start") == F.lit(some.run_start)).first().passed


def test_repeated_dimension_ids_do_not_inflate_gate_counts(spark, small):
    raw = read_table(spark, small, "usage_raw")
    subs, towers = read_table(spark, small, "subscribers"), read_table(spark, small, "towers")
    once = gate.interval_quality_gate(raw, subs, towers)
    twice = gate.interval_quality_gate(raw, subs.unionByName(subs), towers.unionByName(towers))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    misses = gate.dimension_misses(raw, subs, towers)
    misses_twice = gate.dimension_misses(raw, subs.unionByName(subs), towers.unionByName(towers))
    assert sorted(map(repr, misses.collect())) == sorted(map(repr, misses_twice.collect()))
