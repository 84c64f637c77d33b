"""Loading intervals of raw usage lines into the warehouse.

One run handles a set of intervals together -- one interval, a backfill range,
or the intervals a streaming micro-batch touched -- with the same outcome as
loading each interval alone in time order. Intervals are independent: a load
replaces only facts inside its own interval, and a valid line always lies in
the interval it landed in.

Per interval, in order:

1. judge every line and write the interval's quarantine (replacing any
   earlier one, also when it is now empty);
2. abort (facts untouched) on a repeated ``event_id`` among the valid rows
   (``duplicate_ids``) or on an id, tower or day without a dimension row
   (``lookup_failed``);
3. replace the interval's facts with the valid rows, stamped with the load time;
4. gate: ``gate_failed`` when no fact was stored or the quarantine reaches
   ``max_rate`` of the non-blank lines, else ``loaded`` and the interval's
   metrics row is upserted.

Only per-interval verdicts (a few numbers per interval) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.intervals import DEFAULT_MINUTES, UTC, aligned_starts, parse_start
from cellscope.operators import gate, intake
from cellscope.plans.stores import FactStore, VersionedTable, utc_now
from cellscope.schemas import FACT_COLUMNS, LOAD_METRICS_SCHEMA, LOAD_RESULT_SCHEMA
from cellscope.sources.lake import write_quarantine

DEFAULT_MAX_RATE = gate.DEFAULT_MAX_RATE


@dataclass(frozen=True)
class Warehouse:
    """Where a load reads dimensions and writes facts, quarantine and metrics."""

    facts: FactStore
    metrics: VersionedTable
    quarantine_root: str
    subscribers: DataFrame
    towers: DataFrame
    calendar: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str, subscribers: DataFrame, towers: DataFrame, minutes: int = DEFAULT_MINUTES):
        root = root.rstrip("/")
        return cls(
            FactStore(spark, f"{root}/facts", minutes),
            VersionedTable(spark, f"{root}/load_metrics", LOAD_METRICS_SCHEMA),
            f"{root}/quarantine",
            subscribers,
            towers,
        )


def _key(ts) -> str:
    return ts.strftime("%Y-%m-%d %H:%M")


def load_intervals(
    raw: DataFrame,
    starts: list[datetime],
    wh: Warehouse,
    max_rate: float = DEFAULT_MAX_RATE,
    minutes: int = DEFAULT_MINUTES,
    load_time: datetime | None = None,
    report_missing: bool = True,
) -> DataFrame:
    """Load the given aligned intervals from ``raw`` (``raw_record, run_start``)."""
    spark = raw.sparkSession
    starts = sorted({parse_start(s, minutes) for s in starts})
    if not starts:
        return spark.createDataFrame([], LOAD_RESULT_SCHEMA)
    load_time = load_time or utc_now()
    lo, hi = starts[0], starts[-1]
    keys = [s.strftime("%Y-%m-%d %H:%M:%S") for s in starts]
    lines = raw.where(
        (F.col("run_start") >= F.lit(lo).cast("timestamp")) & (F.col("run_start") <= F.lit(hi).cast("timestamp"))
    )
    if len(starts) == len(aligned_starts(lo, hi, minutes)) + 1:
        within = (F.col("run_start") >= F.lit(lo).cast("timestamp")) & (F.col("run_start") < F.lit(hi + timedelta(minutes=minutes)).cast("timestamp"))
        odd = raw.where(within & (F.unix_seconds("run_start") % (minutes * 60) != 0)).select("run_start").first()
        if odd:
            # an interval replaces all facts of its time, so lines of shorter ones must not be left out
            raise ValueError(f"lines of {odd.run_start} do not fit intervals of {minutes} minutes; nothing was loaded")
    else:
        lines = lines.where(F.date_format("run_start", "yyyy-MM-dd HH:mm:ss").isin(keys))
    judged = intake.judge(lines, minutes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load(spark, judged, starts, wh, max_rate, minutes, load_time, report_missing)
    finally:
        judged.unpersist()


def _load(spark, judged, starts, wh, max_rate, minutes, load_time, report_missing, record=True) -> DataFrame:
    keyed = gate.resolve_keys(intake.valid_events(judged), wh.subscribers, wh.towers)
    if wh.calendar is None:
        keyed = keyed.withColumn("_in_cal", F.lit(True))
    else:
        days = wh.calendar.select(F.col("date_key").alias("_cal"), F.lit(True).alias("_in_cal"))
        keyed = keyed.join(days, F.col("date_key") == F.col("_cal"), "left")
    line_stats = judged.groupBy("run_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~intake.is_blank(F.col("raw_record"))).alias("nonblank"),
        F.count_if(~F.col("valid")).alias("bad"),
    )
    key_stats = keyed.groupBy("run_start").agg(
        F.count(F.lit(1)).alias("good"),
        F.count_distinct("event_id").alias("ids"),
        F.count_if(F.col("subscriber_key").isNull() | F.col("tower_key").isNull() | F.col("_in_cal").isNull()).alias("misses"),
    )
    # The first job fills the cache and the second reads it. In one job the stages of both would
    # run at once, and executors that don't hold a partition yet would judge its lines again.
    line_stats = line_stats.persist()
    try:
        line_stats.count()
        rows = (
            line_stats.join(key_stats, "run_start", "left")
            .select(F.date_format("run_start", "yyyy-MM-dd HH:mm").alias("k"), "lines", "nonblank", "bad", "good", "ids", "misses")
            .collect()
        )
    finally:
        line_stats.unpersist()
    stats = {r.k: r for r in rows}

    landed = [s for s in starts if _key(s) in stats]
    # 1. quarantine of every interval with lines
    bad_counts = {k: r.bad for k, r in stats.items()}
    write_quarantine(
        intake.quarantine_rows(judged, F.lit(load_time).cast("timestamp")),
        wh.quarantine_root,
        [t for s in landed for t in wh.facts.slots(s, minutes) if t != s or bad_counts[_key(s)] == 0],
    )
    # 2. verdicts before facts change
    verdict = {}
    for s in landed:
        r = stats[_key(s)]
        good = r.good or 0
        if good and r.ids < good:
            verdict[s] = "duplicate_ids"
        elif good and r.misses:
            verdict[s] = "lookup_failed"
        else:
            verdict[s] = "replace"
    to_replace = [s for s in landed if verdict[s] == "replace"]
    # 3. replace facts
    # An interval covers one or more of the store's slots (hour-long legacy
    # intervals cover six ten-minute slots); all of them are replaced.
    slots = {s: wh.facts.slots(s, minutes) for s in to_replace}
    per_slot = wh.facts.rows_per_interval([t for s in to_replace for t in slots[s]])
    deleted = {s: sum(per_slot[t] for t in slots[s]) for s in to_replace}
    if to_replace:
        new_facts = keyed.where(
            F.date_format("run_start", "yyyy-MM-dd HH:mm").isin([_key(s) for s in to_replace])
        ).withColumn("load_ts", F.lit(load_time).cast("timestamp"))
        all_slots = [t for s in to_replace for t in slots[s] if per_slot[t]]  # empty ones need no clearing
        if minutes == wh.facts.minutes:
            with_rows = [s for s in to_replace if (stats[_key(s)].good or 0) > 0]
        else:
            with_rows = None
        wh.facts.replace(new_facts.select(*FACT_COLUMNS), all_slots, with_rows)
    # 4. gate and metrics
    results, metric_rows = [], []
    for s in starts:
        if s not in verdict:
            if report_missing:
                results.append((s, "no_input", 0, 0, None, 0, 0))
            continue
        r = stats[_key(s)]
        lines, bad = r.lines, r.bad
        rate = bad / lines if lines else None
        if verdict[s] != "replace":
            results.append((s, verdict[s], lines, bad, rate, 0, 0))
            continue
        facts = r.good or 0
        gate_rate = bad / r.nonblank if r.nonblank else 1.0
        passed = facts > 0 and gate_rate < max_rate
        results.append((s, "loaded" if passed else "gate_failed", lines, bad, rate, facts, deleted.get(s, 0)))
        if passed:
            metric_rows.append((s, r.nonblank, bad, gate_rate, facts, load_time))
    if metric_rows and record:
        new = spark.createDataFrame(metric_rows, LOAD_METRICS_SCHEMA)
        current = wh.metrics.read()
        wh.metrics.write_next(upsert_by_key(current, new, "run_start"))
    return spark.createDataFrame(results, LOAD_RESULT_SCHEMA)


def load_mixed(files: DataFrame, start, end, wh: Warehouse, max_rate: float = DEFAULT_MAX_RATE, load_time=None) -> DataFrame:
    """Load a range of whole hours in which hour-long files lie beside ten-minute ones.

    ``files`` has raw_record, run_start and minutes, the length of the interval that the
    line's file covers. Each line is judged by its own file's interval. All lines of an hour
    are then loaded together, as one interval of an hour: its facts are replaced once, and one
    unknown id or repeated event in any file keeps the whole hour from changing. Load
    metrics are kept by ten-minute interval and don't change. Returns one row for each
    hour with lines, as :func:`load_interval` does.
    """
    a, b = parse_start(start, 60), parse_start(end, 60)
    if not a < b:
        raise ValueError("start must be before end")
    lines = files.where((F.col("run_start") >= F.lit(a).cast("timestamp")) & (F.col("run_start") < F.lit(b).cast("timestamp")))
    fits = F.col("minutes").isin(DEFAULT_MINUTES, 60) & (F.unix_seconds("run_start") % (F.col("minutes") * 60) == 0)
    if odd := lines.where(~F.coalesce(fits, F.lit(False))).select("run_start", "minutes").first():
        raise ValueError(f"a file of {odd.run_start} can't cover {odd.minutes} minutes; nothing was loaded")
    judged = intake.judge(lines, F.col("minutes")).withColumn("run_start", F.date_trunc("hour", "run_start"))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load(files.sparkSession, judged, aligned_starts(a, b, 60), wh, max_rate, 60, load_time or utc_now(), False, record=False)
    finally:
        judged.unpersist()


def upsert_by_key(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new``, plus rows of ``current`` whose key ``new`` does not hold."""
    return current.join(new.select(key), key, "left_anti").unionByName(new.select(*current.columns))


def load_interval(raw: DataFrame, start, wh: Warehouse, max_rate: float = DEFAULT_MAX_RATE, load_time=None) -> DataFrame:
    """Load one aligned ten-minute interval; unaligned or non-UTC starts are rejected."""
    return load_intervals(raw, [parse_start(start, DEFAULT_MINUTES)], wh, max_rate, DEFAULT_MINUTES, load_time)


def backfill(
    raw: DataFrame,
    start,
    end,
    wh: Warehouse,
    max_rate: float = DEFAULT_MAX_RATE,
    minutes: int = DEFAULT_MINUTES,
    load_time=None,
) -> DataFrame:
    """Load every aligned interval ``start <= T < end`` in one job."""
    a, b = parse_start(start, minutes), parse_start(end, minutes)
    if not a < b:
        raise ValueError("start must be before end")
    return load_intervals(raw, aligned_starts(a, b, minutes), wh, max_rate, minutes, load_time)
