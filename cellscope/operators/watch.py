"""Reports that watch the feed, the towers and the subscriber base for trouble."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.intervals import DEFAULT_MINUTES, parse_start
from cellscope.functions.rounding import exact_ratio, exact_ratio_sql

#: How long the scheduler waits for an interval's first file.
PATIENCE_SEC = 300


def interval_arrival_delay(raw: DataFrame, landings: DataFrame, minutes: int = DEFAULT_MINUTES, patience: int = PATIENCE_SEC) -> DataFrame:
    """Per interval, how long after its end its lines landed.

    A file lands at its earliest ``landed_at``. Lines are counted by file before they meet the
    landings, so the join sees files. Lines of files without a landing are ``untimed_lines``.
    """
    files = raw.groupBy("run_start", "file_name").agg(F.count("*").alias("n"))
    landed = landings.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    micros = F.unix_micros("landed_at") - F.unix_micros("run_start") - F.lit(minutes * 60_000_000)
    timed = files.join(landed, "file_name", "left").withColumn("delay", micros)
    lines = F.sum(F.when(F.col("delay").isNotNull(), F.col("n")))
    total = F.sum(F.col("delay").cast("decimal(38,0)") * F.col("n"))
    return timed.groupBy("run_start").agg(
        F.sum("n").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("untimed_lines"),
        (F.min("delay") / 1e6).alias("first_delay_sec"),
        (total.cast("double") / lines / 1e6).alias("avg_delay_sec"),
        (F.max("delay") / 1e6).alias("last_delay_sec"),
        F.coalesce(F.min("delay") <= patience * 1_000_000, F.lit(False)).alias("in_time"),
    )


INTERVAL_ARRIVAL_DELAY_SQL = f"""
WITH l AS (SELECT file_name, min(landed_at) AS landed_at FROM usage_landings GROUP BY 1),
d AS (SELECT r.run_start, (epoch_us(l.landed_at) - epoch_us(r.run_start)) / 1e6 - {DEFAULT_MINUTES * 60} AS delay
      FROM usage_raw r LEFT JOIN l USING (file_name))
SELECT timezone('UTC', run_start) AS run_start, count(*) AS line_count, count(*) FILTER (WHERE delay IS NULL) AS untimed_lines,
       min(delay) AS first_delay_sec, avg(delay) AS avg_delay_sec, max(delay) AS last_delay_sec,
       coalesce(min(delay) <= {PATIENCE_SEC}, false) AS in_time
FROM d GROUP BY 1
"""


def subscriber_churn_signals(
    facts: DataFrame,
    subscribers: DataFrame,
    before: tuple[date, date] = (date(2026, 6, 13), date(2026, 7, 9)),
    after: tuple[date, date] = (date(2026, 7, 10), date(2026, 7, 12)),
) -> DataFrame:
    """By plan and city, subscribers active in the window ``before`` and how many had no event in ``after``.

    Both ends of a window count. One scan flags both windows, one row for each subscriber.
    """
    if before[0] > before[1] or after[0] > after[1] or before[1] >= after[0]:
        raise ValueError("the windows must follow each other without overlap")
    day = F.to_date("event_ts")
    seen = facts.where(day.between(*before) | day.between(*after)).groupBy("subscriber_key")
    flags = seen.agg(F.bool_or(day.between(*before)).alias("early"), F.bool_or(day.between(*after)).alias("late")).where("early")
    groups = flags.join(subscribers.select("subscriber_key", "plan_type", "city"), "subscriber_key").groupBy("plan_type", "city")
    counts = groups.agg(F.count("*").alias("active_before"), F.count_if(~F.col("late")).alias("lapsed"))
    return counts.withColumn("lapsed_pct", exact_ratio(F.col("lapsed") * 100, F.col("active_before")))


SUBSCRIBER_CHURN_SIGNALS_SQL = f"""
WITH a AS (
  SELECT subscriber_key, bool_or(event_ts < TIMESTAMPTZ '2026-07-10 00:00:00+00') AS early,
         bool_or(event_ts >= TIMESTAMPTZ '2026-07-10 00:00:00+00') AS late
  FROM usage_facts WHERE event_ts >= TIMESTAMPTZ '2026-06-13 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-13 00:00:00+00' GROUP BY 1
),
g AS (SELECT plan_type, city, count(*) AS active_before, count(*) FILTER (WHERE NOT late) AS lapsed
      FROM a JOIN subscribers USING (subscriber_key) WHERE early GROUP BY 1, 2)
SELECT *, {exact_ratio_sql("lapsed * 100", "active_before")} AS lapsed_pct FROM g
"""


def tower_anomalies(
    facts: DataFrame,
    towers: DataFrame,
    start: datetime | str = "2026-06-13T00:00:00Z",
    end: datetime | str = "2026-07-13T06:00:00Z",
    limit: float = 3.0,
) -> DataFrame:
    """Towers whose events in an hour deviate from their own mean in the other hours of that weekday and time.

    Every tower has a row for every hour in [start, end), silent ones included. Events are
    counted by tower and hour first; the full grid grows with towers and hours, not with
    events. An hour without another of its kind isn't judged.
    """
    a, b = parse_start(start, 60), parse_start(end, 60)
    if not a < b:
        raise ValueError("start must be before end")
    first, last = F.lit(a).cast("timestamp"), F.lit(b).cast("timestamp")
    counts = facts.where((F.col("event_ts") >= first) & (F.col("event_ts") < last))
    counts = counts.groupBy("tower_key", F.date_trunc("hour", "event_ts").alias("hour_utc")).agg(F.count("*").alias("n"))
    hour = F.expr("INTERVAL 1 HOUR")
    grid = towers.select("tower_key", "cell_tower_id", "region", F.explode(F.sequence(first, last - hour, hour)).alias("hour_utc"))
    slot = F.pmod(F.floor(F.unix_seconds("hour_utc") / 3600), F.lit(168))
    full = grid.join(counts, ["tower_key", "hour_utc"], "left").withColumns({"event_count": F.coalesce("n", F.lit(0).cast("long")), "slot": slot})
    usual = full.groupBy("tower_key", "slot").agg(F.sum("event_count").alias("total"), F.count("*").alias("hours")).where("hours > 1")
    judged = full.join(usual, ["tower_key", "slot"]).withColumn("expected_events", (F.col("total") - F.col("event_count")) / (F.col("hours") - 1))
    score = (F.col("event_count") - F.col("expected_events")) / F.sqrt(F.greatest("expected_events", F.lit(1.0)))
    judged = judged.withColumn("score", score).where(F.abs("score") >= limit)
    return judged.select("tower_key", "cell_tower_id", "region", "hour_utc", "event_count", "expected_events", "score")


TOWER_ANOMALIES_SQL = """
WITH h AS (SELECT unnest(range(TIMESTAMP '2026-06-13 00:00:00', TIMESTAMP '2026-07-13 06:00:00', INTERVAL 1 HOUR)) AS hour_utc),
c AS (SELECT tower_key, date_trunc('hour', timezone('UTC', event_ts)) AS hour_utc, count(*) AS n FROM usage_facts GROUP BY 1, 2),
g AS (SELECT t.tower_key, t.cell_tower_id, t.region, h.hour_utc, coalesce(c.n, 0) AS event_count,
             isodow(h.hour_utc) AS weekday, hour(h.hour_utc) AS hour
      FROM towers t CROSS JOIN h LEFT JOIN c ON c.tower_key = t.tower_key AND c.hour_utc = h.hour_utc),
e AS (SELECT *, (sum(event_count) OVER w - event_count)::DOUBLE / nullif(count(*) OVER w - 1, 0) AS expected_events
      FROM g WINDOW w AS (PARTITION BY tower_key, weekday, hour)),
s AS (SELECT *, (event_count - expected_events) / sqrt(greatest(expected_events, 1)) AS score FROM e)
SELECT tower_key, cell_tower_id, region, hour_utc, event_count, expected_events, score FROM s WHERE abs(score) >= 3
"""
