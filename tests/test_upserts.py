"""Dimension and metrics upserts, checked against a plain-Python merge of the same rows."""

from cellscope.operators import gate
from cellscope.plans import upserts as U
from cellscope.plans.stores import VersionedTable
from cellscope.schemas import LOAD_METRICS_SCHEMA, SUBSCRIBER_SCHEMA
from cellscope.sources.tables import read_table

ATTRS = ("plan_type", "city", "activation_date", "is_active")


def python_merge(current, updates):
    by_id = {r.subscriber_id: (r.subscriber_key, tuple(r[a] for a in ATTRS)) for r in current}
    latest = {}
    for u in updates:
        if u.subscriber_id not in latest or u.updated_at > latest[u.subscriber_id][0]:
            latest[u.subscriber_id] = (u.updated_at, tuple(u[a] for a in ATTRS))
    top = max((k for k, _ in by_id.values()), default=0)
    out = {i: (k, a) for i, (k, a) in by_id.items()}
    for i, (_, attrs) in latest.items():
        if i in out:
            out[i] = (out[i][0], attrs)
    for n, i in enumerate(sorted(i for i in latest if i not in by_id), start=1):
        out[i] = (top + n, latest[i][1])
    return out


def test_upsert_subscribers_matches_python_and_is_idempotent(spark, medium, scratch):
    current = read_table(spark, medium, "subscribers")
    updates = read_table(spark, medium, "subscriber_updates")
    store = VersionedTable(spark, scratch, SUBSCRIBER_SCHEMA)
    store.write_next(current)
    merged = U.upsert_subscribers(store, updates)
    got = {r.subscriber_id: (r.subscriber_key, tuple(r[a] for a in ATTRS)) for r in merged.collect()}
    assert got == python_merge(current.collect(), updates.collect())
    again = U.upsert_subscribers(store, updates)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))
    assert store.current_version() == 3


def test_ranked_keys_are_dense_and_ordered(spark):
    # made-up subscriber ids, spread over several partitions
    ids = spark.createDataFrame([(f"SUB-{i:06d}",) for i in range(997, 0, -7)], "subscriber_id string").repartition(5)
    from pyspark.sql import functions as F

    ranked = U.ranked_keys(ids, "subscriber_id", F.lit(100)).orderBy("subscriber_id").collect()
    assert [r._rank for r in ranked] == list(range(101, 101 + len(ranked)))


def test_upsert_load_metrics_replaces_by_interval(spark, small, scratch):
    store = VersionedTable(spark, scratch, LOAD_METRICS_SCHEMA)
    stored = read_table(spark, small, "load_metrics")
    store.write_next(stored)
    g = gate.interval_quality_gate(
        read_table(spark, small, "usage_raw"), read_table(spark, small, "subscribers"), read_table(spark, small, "towers")
    )
    new = U.passing_interval_metrics(g)
    out = {r.run_start: r for r in U.upsert_load_metrics(store, new).collect()}
    fresh = {r.run_start: r for r in new.collect()}
    old = {r.run_start: r for r in stored.collect()}
    assert set(out) == set(fresh) | set(old)
    for k, r in out.items():
        src = fresh.get(k) or old[k]
        assert (r.raw_rows, r.quarantine_rows, r.fact_rows) == (src.raw_rows, src.quarantine_rows, src.fact_rows)
