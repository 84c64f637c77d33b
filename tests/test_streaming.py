"""Streaming jobs end where their batch twins are, across micro-batches and a restart."""

from pathlib import Path

from pyspark.sql import functions as F

from cellscope import entrypoints
from cellscope.operators import gate
from cellscope.operators import network
from cellscope.operators.star import Star
from cellscope.sources.tables import read_table
from cellscope.streaming import jobs as S


def two_waves(df, column):
    cut = df.agg(F.percentile_approx(column, 0.5)).scalar()
    return [df.where(F.col(column) <= cut), df.where(~(F.col(column) <= cut))]


def run_in_waves(df, column, root, run):
    src, ckpt, sink = f"{root}/src", f"{root}/ckpt", f"{root}/sink"
    for wave in two_waves(df, column):
        wave.repartitionByRange(2, column).write.mode("append").parquet(src)
        run(src, ckpt, sink)
        run(src, ckpt, sink)  # a restart with nothing new changes nothing
    return sink


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_interval_metrics_stream_equals_batch(spark, small, scratch):
    raw = read_table(spark, small, "usage_raw")
    sink = run_in_waves(raw, "run_start", scratch, lambda s, c, k: S.stream_interval_metrics(spark, s, c, k, files_per_batch=1))
    assert same(S.interval_metrics_result(spark, sink), gate.interval_load_metrics(raw))


def test_traffic_trend_stream_counts_late_rows(spark, small, scratch):
    facts = read_table(spark, small, "usage_facts")
    subs, towers = read_table(spark, small, "subscribers"), read_table(spark, small, "towers")
    sink = run_in_waves(
        facts, "load_ts", scratch, lambda s, c, k: S.stream_traffic_trend(spark, s, subs, towers, c, k, files_per_batch=1)
    )
    assert same(S.traffic_trend_result(spark, sink), network.traffic_trend(Star.load(spark, small)))


def test_alert_stream_keeps_few_files(spark, small, scratch):
    tables = [read_table(spark, small, t) for t in ("subscribers", "towers", "load_metrics", "alert_rules")]
    facts = read_table(spark, small, "usage_facts")
    facts.coalesce(1).write.parquet(f"{scratch}/src")
    S.stream_alert_transitions(spark, f"{scratch}/src", *tables, f"{scratch}/ckpt", f"{scratch}/sink")
    days = facts.select(F.to_date("event_ts")).distinct().count()
    assert 0 < len(list(Path(f"{scratch}/sink/cells").rglob("*.parquet"))) <= days
    assert same(S.alert_transitions_result(spark, f"{scratch}/sink"), entrypoints.alert_transitions(spark, small))


def test_ingest_from_the_lake_equals_a_backfill(spark, small, scratch):
    from cellscope.plans import load as L
    from cellscope.sources import lake

    raw = read_table(spark, small, "usage_raw")
    subs, towers = read_table(spark, small, "subscribers"), read_table(spark, small, "towers")
    streamed = L.Warehouse.at(spark, f"{scratch}/streamed", subs, towers)
    batch = L.Warehouse.at(spark, f"{scratch}/batch", subs, towers)
    for wh in (streamed, batch):
        wh.facts.create(read_table(spark, small, "usage_facts").where(F.col("event_ts") >= F.lit("2026-07-12").cast("timestamp")))
    root, ckpt, sink = f"{scratch}/lake", f"{scratch}/ckpt", f"{scratch}/sink"
    for wave in two_waves(raw, "run_start"):
        lake.land_raw(wave, root)
        S.stream_usage_ingest(spark, root, streamed, ckpt, sink, files_per_batch=20, layout="lake")
    got = S.ingest_result(spark, sink)
    want = L.backfill(raw, "2026-07-13T00:00:00Z", "2026-07-15T00:00:00Z", batch)
    want = want.where(F.col("status") != "no_input").drop("deleted_rows")
    assert same(got, want)
    assert sorted(map(repr, streamed.facts.read().drop("load_ts").collect())) == sorted(
        map(repr, batch.facts.read().drop("load_ts").collect())
    )
