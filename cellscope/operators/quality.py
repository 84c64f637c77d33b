"""Recorded load quality: the newest metrics row and the quarantine-rate trend.

Both read the stored per-interval load metrics, never estimates from facts,
and obey only the selection's dates (inclusive UTC days on ``run_start``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.rounding import exact_ratio
from cellscope.operators.selection import ALL, Selection
from cellscope.operators.sqltext import r


def _rate_pct() -> F.Column:
    return exact_ratio(F.col("quarantine_rows") * 100, F.col("raw_rows"))


def latest_quality(load_metrics: DataFrame, sel: Selection = ALL) -> DataFrame:
    """At most one row: the newest load metrics in the selected dates."""
    return (
        load_metrics.where(sel.date_predicate("run_start"))
        .orderBy(F.desc("run_start"))
        .limit(1)
        .select(
            _rate_pct().alias("quarantine_rate_pct"),
            "raw_rows",
            "fact_rows",
            F.col("run_start").alias("latest_interval"),
        )
    )


LATEST_QUALITY_SQL = f"""
SELECT {r('100 * quarantine_rows', 'raw_rows')} AS quarantine_rate_pct, raw_rows, fact_rows,
       timezone('UTC', run_start) AS latest_interval
FROM load_metrics ORDER BY run_start DESC LIMIT 1
"""


def quarantine_trend(load_metrics: DataFrame, sel: Selection = ALL) -> DataFrame:
    """Recorded quarantine rate per interval over the selected dates, in time order."""
    return (
        load_metrics.where(sel.date_predicate("run_start"))
        .select(
            F.col("run_start").alias("interval_start"),
            "raw_rows",
            "fact_rows",
            "quarantine_rows",
            _rate_pct().alias("quarantine_rate_pct"),
        )
        .orderBy("interval_start")
    )


QUARANTINE_TREND_SQL = f"""
SELECT timezone('UTC', run_start) AS interval_start, raw_rows, fact_rows, quarantine_rows,
       {r('100 * quarantine_rows', 'raw_rows')} AS quarantine_rate_pct
FROM load_metrics ORDER BY run_start
"""


def load_latency(facts: DataFrame, sel: Selection = ALL, accuracy: int = 10000) -> DataFrame:
    """How long facts took to reach the warehouse, per UTC day of the event.

    Delay is ``load_ts - event_ts`` in seconds. Quantiles use
    ``percentile_approx`` (a mergeable sketch per partition, rank error about
    1/``accuracy``); counts and the maximum are exact. ``late_rows`` counts
    facts loaded a day or more after their event.
    """
    delay = (F.unix_seconds("load_ts") - F.unix_seconds("event_ts")).alias("delay")
    rows = facts.where(sel.date_predicate("event_ts")).select(F.to_date("event_ts").alias("day"), delay)
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (
        rows.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            q.alias("q"),
            F.max("delay").alias("max_delay_sec"),
            F.count_if(F.col("delay") >= 86400).alias("late_rows"),
        )
        .select(
            "day",
            "fact_rows",
            F.col("q")[0].alias("p50_delay_sec"),
            F.col("q")[1].alias("p95_delay_sec"),
            "max_delay_sec",
            "late_rows",
        )
        .orderBy("day")
    )
