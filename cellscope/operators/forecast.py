"""Forecast of the hourly events of each tower, and how it fares against a simple one.

Traffic repeats by week. The simple forecast of an hour is the tower's own mean at that
weekday and time, but a few weeks give it only a few values to average. The shared
forecast spreads the region's mean at that time over its towers by their share of the
region's events, which is steadier but ignores a tower's own rhythm. The forecast lies between
both. How far is learned from the last week of the history, forecast from the weeks before. The
sum over a region is the same wherever it lies.

Events are counted by tower and hour of the week first, so all later steps grow with the towers.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.intervals import parse_start

WEEK = timedelta(days=7)
_HOURS = 168


def _slot(seconds: Column) -> Column:
    """The hour of the week, from 0 to 167."""
    return F.pmod(F.floor(seconds / 3600), F.lit(_HOURS))


def _slot_counts(facts: DataFrame, towers: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Events (n) in [start, end) for every tower and hour of the week, silent ones included."""
    within = (F.col("event_ts") >= F.lit(start).cast("timestamp")) & (F.col("event_ts") < F.lit(end).cast("timestamp"))
    counts = facts.where(within).groupBy("tower_key", _slot(F.unix_seconds("event_ts")).alias("slot")).agg(F.count("*").alias("n"))
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_HOURS - 1).cast("long")))
    grid = towers.select("tower_key", "cell_tower_id", "region", slots.alias("slot"))
    return grid.join(counts, ["tower_key", "slot"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def _forecasts(facts: DataFrame, towers: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per tower and hour of the week, the tower's ``own`` mean in [start, end) and its ``shared`` one."""
    hours = int((end - start).total_seconds()) // 3600
    since = F.pmod(F.col("slot") - _slot(F.lit(int(start.timestamp()))), F.lit(_HOURS))
    times = F.lit(hours // _HOURS) + (since < hours % _HOURS).cast("int")
    total = lambda *by: F.sum("n").over(Window.partitionBy(*by))
    sums = _slot_counts(facts, towers, start, end).withColumns(
        {"times": times, "tower": total("tower_key"), "slot_sum": total("region", "slot"), "all": total("region")}
    )
    flat = F.col("tower") / hours  # for an hour of the week that a short history doesn't hold
    own = F.when(F.col("times") > 0, F.col("n") / F.col("times")).otherwise(flat)
    shared = F.when((F.col("times") > 0) & (F.col("all") > 0), F.col("slot_sum") / F.col("times") * F.col("tower") / F.col("all")).otherwise(flat)
    return sums.select("tower_key", "cell_tower_id", "region", "slot", own.alias("own"), shared.alias("shared"))


def _own_share(facts: DataFrame, towers: DataFrame, start: datetime, end: datetime) -> float:
    """How much the tower's own mean counts: the share with the least squared error in the last week before ``end``."""
    if end - start < 2 * WEEK:
        return 1.0
    real = _slot_counts(facts, towers, end - WEEK, end).select("tower_key", "slot", "n")
    tried = _forecasts(facts, towers, start, end - WEEK).join(real, ["tower_key", "slot"])
    apart = F.col("own") - F.col("shared")
    row = tried.agg(F.sum((F.col("n") - F.col("shared")) * apart).alias("a"), F.sum(apart * apart).alias("b")).first()
    # rounded, as the order in which sums are added up must not show
    return round(min(1.0, max(0.0, row.a / row.b)), 2) if row.b else 1.0


def forecast_tower_traffic(
    facts: DataFrame, towers: DataFrame, start: datetime | str = "2026-06-13T00:00:00Z", end: datetime | str = "2026-07-06T00:00:00Z"
) -> DataFrame:
    """Expected events of every tower in each hour of the week from ``end`` on, learned from [start, end).

    Both are whole hours in UTC. Facts of other times or of unknown towers change nothing.
    """
    a, b = parse_start(start, 60), parse_start(end, 60)
    if not a < b:
        raise ValueError("start must be before end")
    share = _own_share(facts, towers, a, b)
    first = int(b.timestamp())
    hour = F.timestamp_seconds(F.lit(first) + 3600 * F.pmod(F.col("slot") - _slot(F.lit(first)), F.lit(_HOURS)))
    expected = share * F.col("own") + (1 - share) * F.col("shared")
    return _forecasts(facts, towers, a, b).select("tower_key", "cell_tower_id", "region", hour.alias("hour_utc"), expected.alias("expected_events"))


def backtest(facts: DataFrame, towers: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Mean squared error by region of the forecast for the week from ``end`` on, and of the towers' own means."""
    a, b = parse_start(start, 60), parse_start(end, 60)
    real = _slot_counts(facts, towers, b, b + WEEK).select("tower_key", "slot", "n")
    own = _forecasts(facts, towers, a, b).select("tower_key", "slot", "own")
    made = forecast_tower_traffic(facts, towers, a, b).withColumn("slot", _slot(F.unix_seconds("hour_utc")))
    error = lambda c: F.avg((F.col("n") - F.col(c)) ** 2)
    tried = made.join(real, ["tower_key", "slot"]).join(own, ["tower_key", "slot"])
    return tried.groupBy("region").agg(error("expected_events").alias("squared_error"), error("own").alias("simple_squared_error"))
