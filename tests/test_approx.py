"""Approximate distinct counts stay within 5% of the exact ones."""

from pyspark.sql import functions as F

from cellscope.operators import network
from cellscope.operators.star import Star


def within(estimate, exact, tolerance=0.05):
    return estimate == exact if exact == 0 else abs(estimate - exact) <= tolerance * exact


def test_approx_network_kpis(spark, data_dir):
    for sf in ("sf0.01", "sf0.1"):
        star = Star.load(spark, f"{data_dir}/{sf}")
        exact = network.network_kpis(star).first()
        approx = network.approx_network_kpis(star).first()
        for col in ("total_events", "data_gb", "voice_minutes", "sms_messages"):
            assert approx[col] == exact[col]
        assert within(approx.active_towers, exact.active_towers)
        assert within(approx.active_subscribers, exact.active_subscribers)


def test_approx_daily_subscribers(spark, data_dir):
    star = Star.load(spark, f"{data_dir}/sf0.1")
    exact = (
        star.wide()
        .groupBy(F.to_date("event_ts").alias("day"), "region")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("subscriber_id").alias("d"))
    )
    approx = network.approx_daily_subscribers(star)
    joined = exact.join(approx, ["day", "region"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.n == r.event_count and within(r.active_subscribers, r.d)
