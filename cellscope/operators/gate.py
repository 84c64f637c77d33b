"""Load quality per interval: counts, the quality gate, reasons, coverage and key checks.

All of these group by ``run_start`` (the interval a line landed in) over one
pass of the judged lines. Dimension lookups join on the natural ids; AQE
broadcasts the dimension when its measured size allows and otherwise splits
the partitions of hot ids (one subscriber sends about a tenth of all lines).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.intervals import DEFAULT_MINUTES, check_length, parse_start
from cellscope.functions.rounding import exact_ratio
from cellscope.operators import intake
from cellscope.operators.sqltext import r

DEFAULT_MAX_RATE = 0.05
CALENDAR_FIRST = date(2025, 1, 1)
CALENDAR_LAST = date(2027, 12, 31)


def interval_load_metrics(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per landed interval: all lines, valid lines, quarantined lines and the rate."""
    judged = intake.judge(raw, minutes)
    return (
        judged.groupBy("run_start")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if("valid").alias("valid_rows"))
        .select(
            "run_start",
            "raw_rows",
            "valid_rows",
            (F.col("raw_rows") - F.col("valid_rows")).alias("quarantine_rows"),
            ((F.col("raw_rows") - F.col("valid_rows")) / F.col("raw_rows")).alias("quarantine_rate"),
        )
    )


def resolve_keys(valid: DataFrame, subscribers: DataFrame, towers: DataFrame) -> DataFrame:
    """Valid events with surrogate keys (null when the id is unknown) and ``date_key``."""
    subs = subscribers.select("subscriber_id", "subscriber_key")
    tws = towers.select("cell_tower_id", "tower_key")
    return (
        valid.join(subs, "subscriber_id", "left")
        .join(tws, "cell_tower_id", "left")
        .withColumn("date_key", F.date_format("event_ts", "yyyyMMdd").cast("int"))
    )


FACT_KEY_COLUMNS = (
    "event_id",
    "subscriber_key",
    "tower_key",
    "date_key",
    "event_ts",
    "event_type",
    "duration_sec",
    "sms_count",
    "bytes_up",
    "bytes_down",
)


def resolve_fact_keys(raw: DataFrame, subscribers: DataFrame, towers: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Valid events as fact rows: natural ids swapped for surrogate keys, date key derived."""
    valid = intake.typed_valid_events(raw, minutes)
    return resolve_keys(valid, subscribers, towers).select(*FACT_KEY_COLUMNS)


def build_calendar(spark: SparkSession, first: date = CALENDAR_FIRST, last: date = CALENDAR_LAST) -> DataFrame:
    """The date dimension: one row per day, both ends included, ISO weekdays (weekend 6 and 7)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = (F.weekday("full_date") + 1).cast("int")
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def dimension_misses(
    raw: DataFrame,
    subscribers: DataFrame,
    towers: DataFrame,
    calendar: DataFrame | None = None,
    minutes: int = DEFAULT_MINUTES,
) -> DataFrame:
    """Per interval with valid lines: rows whose subscriber, tower or date has no dimension row."""
    spark = raw.sparkSession
    cal = (calendar if calendar is not None else build_calendar(spark)).select(
        F.col("date_key").alias("cal_key"), F.lit(True).alias("in_calendar")
    )
    valid = intake.typed_valid_events(raw, minutes)
    day = F.date_format("event_ts", "yyyyMMdd").cast("int").alias("date_key")
    pairs = valid.groupBy("run_start", "subscriber_id", "cell_tower_id", day).agg(F.count(F.lit(1)).alias("n"))
    # one row per id: only whether an id is known matters here
    subs = subscribers.select("subscriber_id", "subscriber_key").dropDuplicates(["subscriber_id"])
    tws = towers.select("cell_tower_id", "tower_key").dropDuplicates(["cell_tower_id"])
    keyed = (
        pairs.join(subs, "subscriber_id", "left")
        .join(tws, "cell_tower_id", "left")
        .join(cal, F.col("date_key") == F.col("cal_key"), "left")
    )

    def miss(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    out = keyed.groupBy("run_start").agg(
        miss(F.col("subscriber_key").isNull()).alias("subscriber_misses"),
        miss(F.col("tower_key").isNull()).alias("tower_misses"),
        miss(F.col("in_calendar").isNull()).alias("date_misses"),
    )
    return out.withColumn(
        "abort", (F.col("subscriber_misses") + F.col("tower_misses") + F.col("date_misses")) > 0
    )


def gate_counts(judged: DataFrame, subscribers: DataFrame, towers: DataFrame) -> DataFrame:
    """Per interval: non-blank lines, quarantined, valid and valid-with-unknown-id lines.

    Lines are first counted per interval and pair of ids (ids kept for valid
    lines only), so the dimension lookups join a few rows per id pair rather
    than every line, and a hot subscriber's lines are combined before the
    shuffle.
    """
    valid = F.col("valid")
    pairs = judged.groupBy(
        "run_start",
        F.when(valid, F.col("raw_subscriber_id")).alias("subscriber_id"),
        F.when(valid, F.col("raw_cell_tower_id")).alias("cell_tower_id"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~intake.is_blank(F.col("raw_record"))).alias("nonblank"),
        F.count_if(~valid).alias("bad"),
        F.count_if(valid).alias("good"),
    )
    # distinct ids: only whether an id is known matters, so a repeated id in a
    # dimension cannot multiply the counts
    subs = subscribers.select("subscriber_id").distinct().withColumn("_sub", F.lit(True))
    tws = towers.select("cell_tower_id").distinct().withColumn("_twr", F.lit(True))
    keyed = pairs.join(subs, "subscriber_id", "left").join(tws, "cell_tower_id", "left")
    unknown = F.col("_sub").isNull() | F.col("_twr").isNull()
    return keyed.groupBy("run_start").agg(
        F.sum("n").alias("all_rows"),
        F.sum("nonblank").alias("raw_rows"),
        F.sum("bad").alias("quarantine_rows"),
        F.sum("good").alias("fact_rows"),
        F.sum(F.when(unknown, F.col("good")).otherwise(0)).alias("null_key_rows"),
    )


def gate_verdict(counts: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Add ``quarantine_rate``, the first failed check and ``passed`` to gate counts."""
    rate = F.when(F.col("raw_rows") > 0, F.col("quarantine_rows") / F.col("raw_rows")).otherwise(F.lit(1.0))
    failure = (
        F.when(F.col("fact_rows") == 0, "no_facts")
        .when(F.col("null_key_rows") > 0, "null_keys")
        .when(F.col("quarantine_rate") >= F.lit(float(max_rate)), "quarantine_rate")
    )
    return (
        counts.withColumn("quarantine_rate", rate)
        .withColumn("failure", failure)
        .withColumn("passed", F.col("failure").isNull())
    )


def interval_quality_gate(
    raw: DataFrame,
    subscribers: DataFrame,
    towers: DataFrame,
    max_rate: float = DEFAULT_MAX_RATE,
    minutes: int = DEFAULT_MINUTES,
) -> DataFrame:
    """Per interval: whether a load passes the gate, and the first failed check."""
    counts = gate_counts(intake.judge(raw, minutes), subscribers, towers)
    return gate_verdict(counts, max_rate).select(
        "run_start", "raw_rows", "quarantine_rows", "fact_rows", "null_key_rows", "quarantine_rate", "failure", "passed"
    )


def quarantine_reason_counts(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per interval and reason: lines listing it and their share of the interval's lines."""
    # One aggregate per interval and reason list; both the per-reason counts
    # and the interval totals come from it, so the lines are parsed once.
    lists = intake.judge(raw, minutes).groupBy("run_start", "reasons").agg(F.count(F.lit(1)).alias("n"))
    lines = lists.groupBy("run_start").agg(F.sum("n").alias("lines"))
    per_reason = (
        lists.select("run_start", F.explode("reasons").alias("reason"), "n")
        .groupBy("run_start", "reason")
        .agg(F.sum("n").alias("line_count"))
    )
    return per_reason.join(lines, "run_start").select(
        "run_start", "reason", "line_count", exact_ratio(F.col("line_count") * 100, F.col("lines")).alias("share_pct")
    )


def reconcile_loaded_intervals(
    raw: DataFrame, load_metrics: DataFrame, subscribers: DataFrame, towers: DataFrame, minutes: int = DEFAULT_MINUTES
) -> DataFrame:
    """Intervals whose recorded metrics no longer match the landed raw lines."""
    current = gate_counts(intake.judge(raw, minutes), subscribers, towers).select(
        "run_start",
        F.col("raw_rows").alias("current_raw_rows"),
        F.col("quarantine_rows").alias("current_quarantine_rows"),
    )
    recorded = load_metrics.select(
        "run_start",
        F.col("raw_rows").alias("recorded_raw_rows"),
        F.col("quarantine_rows").alias("recorded_quarantine_rows"),
    )
    out = current.join(recorded, "run_start", "left")
    stale = (
        F.col("recorded_raw_rows").isNull()
        | (F.col("recorded_raw_rows") != F.col("current_raw_rows"))
        | F.col("recorded_quarantine_rows").isNull()
        | (F.col("recorded_quarantine_rows") != F.col("current_quarantine_rows"))
    )
    return out.withColumn("needs_reload", stale)


def interval_coverage(
    raw: DataFrame,
    start: datetime | str = "2026-07-13T00:00:00Z",
    end: datetime | str = "2026-07-15T00:00:00Z",
    minutes: int = DEFAULT_MINUTES,
) -> DataFrame:
    """For each expected interval ``start <= T < end``: did any raw line land?"""
    check_length(minutes)
    a, b = parse_start(start, minutes), parse_start(end, minutes)
    if not a < b:
        raise ValueError("start must be before end")
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    expected = raw.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(a).cast("timestamp"), F.lit(b).cast("timestamp") - step, step)).alias("run_start")
    )
    landed = raw.select("run_start").distinct().withColumn("present", F.lit(True))
    return expected.join(landed, "run_start", "left").select(
        "run_start", F.coalesce("present", F.lit(False)).alias("present")
    )


def audit_warehouse_keys(facts: DataFrame, subscribers: DataFrame, towers: DataFrame) -> DataFrame:
    """Violations of the warehouse key rules: duplicates, orphans and nulls, zeros kept."""

    def dup(col: Column) -> Column:
        return F.count(F.lit(1)) - F.count_distinct(col)

    def nulls(df: DataFrame, table: str, columns) -> list[tuple[str, str, Column]]:
        return [(table, f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in columns]

    fact_rules = [("usage_facts", "duplicate_event_id", dup(F.lower("event_id")))]
    fact_rules += nulls(facts, "usage_facts", ("event_id", "subscriber_key", "tower_key", "date_key", "event_ts", "event_type", "load_ts"))
    sub_rules = [
        ("subscribers", "duplicate_subscriber_key", dup(F.col("subscriber_key"))),
        ("subscribers", "duplicate_subscriber_id", dup(F.col("subscriber_id"))),
    ] + nulls(subscribers, "subscribers", subscribers.columns)
    tower_rules = [
        ("towers", "duplicate_tower_key", dup(F.col("tower_key"))),
        ("towers", "duplicate_cell_tower_id", dup(F.col("cell_tower_id"))),
    ] + nulls(towers, "towers", towers.columns)

    def long(df: DataFrame, rules) -> DataFrame:
        wide = df.agg(*[expr.cast("long").alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
        stack = ", ".join(f"'{t}', '{n}', r{i}" for i, (t, n, _) in enumerate(rules))
        return wide.select(F.expr(f"stack({len(rules)}, {stack}) AS (table_name, rule, violations)"))

    sub_keys = subscribers.select("subscriber_key").distinct().withColumn("_s", F.lit(True))
    tower_keys = towers.select("tower_key").distinct().withColumn("_t", F.lit(True))
    orphan_rows = (
        facts.select("subscriber_key", "tower_key")
        .join(sub_keys, "subscriber_key", "left")
        .join(tower_keys, "tower_key", "left")
    )
    orphans = [
        ("usage_facts", "orphan_subscriber_key", F.count_if(F.col("subscriber_key").isNotNull() & F.col("_s").isNull())),
        ("usage_facts", "orphan_tower_key", F.count_if(F.col("tower_key").isNotNull() & F.col("_t").isNull())),
    ]
    return (
        long(facts, fact_rules)
        .unionByName(long(orphan_rows, orphans))
        .unionByName(long(subscribers, sub_rules))
        .unionByName(long(towers, tower_rules))
    )


# -- SQL twins (DuckDB) ------------------------------------------------------

_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}"
_FIELDS = ("event_id", "subscriber_id", "event_type", "cell_tower_id", "event_ts", "duration_sec", "sms_count", "bytes_up", "bytes_down")


def _blank(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[ \\t\\n\\r]*'), false)"


def _judged_sql() -> str:
    extract = ",\n    ".join(f"CASE WHEN ok THEN json_extract_string(raw_record, '$.{f}') END AS r_{f}" for f in _FIELDS)
    ints = ",\n    ".join(
        f"CASE WHEN regexp_full_match(r_{f}, '-?[0-9]+') THEN try_cast(r_{f} AS {t}) END AS v_{f}"
        for f, t in (("duration_sec", "INTEGER"), ("sms_count", "INTEGER"), ("bytes_up", "BIGINT"), ("bytes_down", "BIGINT"))
    )
    missing = " OR ".join(f"r_{f} IS NULL OR {_blank('r_' + f)}" for f in ("event_id", "subscriber_id", "event_type", "cell_tower_id", "event_ts"))
    metrics = (
        "(r_event_type = 'voice' AND v_duration_sec > 0 AND r_sms_count IS NULL AND r_bytes_up IS NULL AND r_bytes_down IS NULL)"
        " OR (r_event_type = 'sms' AND v_sms_count > 0 AND r_duration_sec IS NULL AND r_bytes_up IS NULL AND r_bytes_down IS NULL)"
        " OR (r_event_type = 'data' AND v_bytes_up >= 0 AND v_bytes_down >= 0 AND r_duration_sec IS NULL AND r_sms_count IS NULL)"
    )
    return f"""(
WITH p AS (
  SELECT file_name, line_no, timezone('UTC', run_start) AS run_start, raw_record,
         coalesce(json_valid(raw_record) AND (CASE WHEN json_valid(raw_record) THEN json_type(raw_record) END) = 'OBJECT', false) AS ok
  FROM usage_raw
), f AS (
  SELECT *,
    {extract}
  FROM p
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
         THEN try_strptime(r_event_ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
    {ints}
  FROM f
)
SELECT *, list_filter([
    CASE WHEN NOT ok THEN 'malformed_json' END,
    CASE WHEN {missing} THEN 'missing_required_field' END,
    CASE WHEN NOT coalesce(regexp_full_match(r_event_id, '{_UUID}'), false) THEN 'invalid_event_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(r_subscriber_id, 'SUB-[0-9]{{6}}'), false) THEN 'invalid_subscriber_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(r_cell_tower_id, 'TWR-[0-9]{{4}}'), false) THEN 'invalid_cell_tower_id' END,
    CASE WHEN NOT coalesce(r_event_type IN ('voice', 'sms', 'data'), false) THEN 'invalid_event_type' END,
    CASE WHEN ts IS NULL THEN 'invalid_event_ts' END,
    CASE WHEN ts IS NOT NULL AND NOT (ts >= run_start AND ts < run_start + INTERVAL 10 MINUTE) THEN 'event_ts_outside_run_interval' END,
    CASE WHEN NOT coalesce({metrics}, false) THEN 'invalid_event_metrics' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM t
)"""


JUDGED = _judged_sql()

VALIDATE_USAGE_RECORDS_SQL = f"SELECT file_name, line_no, run_start, len(reasons) = 0 AS valid, reasons FROM {JUDGED} j"

TYPED_VALID_EVENTS_SQL = f"""
SELECT lower(r_event_id) AS event_id, r_subscriber_id AS subscriber_id, r_cell_tower_id AS cell_tower_id,
       ts AS event_ts, r_event_type AS event_type,
       CASE WHEN r_event_type = 'voice' THEN v_duration_sec END AS duration_sec,
       CASE WHEN r_event_type = 'sms' THEN v_sms_count END AS sms_count,
       CASE WHEN r_event_type = 'data' THEN v_bytes_up END AS bytes_up,
       CASE WHEN r_event_type = 'data' THEN v_bytes_down END AS bytes_down, run_start
FROM {JUDGED} j WHERE len(reasons) = 0
"""

ASSIGN_USAGE_INTERVALS_SQL = f"""
SELECT file_name, line_no, ts AS event_ts, i AS interval_start,
       strftime(i, '%Y-%m-%d') AS part_date, strftime(i, '%H') AS part_hour, strftime(i, '%M') AS part_minute
FROM (SELECT *, to_timestamp(floor(epoch(ts) / 600) * 600)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS i FROM {JUDGED} j) x
"""

INTERVAL_LOAD_METRICS_SQL = f"""
SELECT run_start, count(*) AS raw_rows, count(*) FILTER (WHERE len(reasons) = 0) AS valid_rows,
       count(*) FILTER (WHERE len(reasons) > 0) AS quarantine_rows,
       (count(*) FILTER (WHERE len(reasons) > 0))::DOUBLE / count(*) AS quarantine_rate
FROM {JUDGED} j GROUP BY run_start
"""

_GATE_COUNTS_SQL = f"""
SELECT j.run_start,
       count(*) FILTER (WHERE NOT {_blank('raw_record')}) AS raw_rows,
       count(*) FILTER (WHERE len(reasons) > 0) AS quarantine_rows,
       count(*) FILTER (WHERE len(reasons) = 0) AS fact_rows,
       count(*) FILTER (WHERE len(reasons) = 0 AND (s.subscriber_key IS NULL OR t.tower_key IS NULL)) AS null_key_rows
FROM {JUDGED} j
LEFT JOIN subscribers s ON s.subscriber_id = j.r_subscriber_id
LEFT JOIN towers t ON t.cell_tower_id = j.r_cell_tower_id
GROUP BY j.run_start
"""

INTERVAL_QUALITY_GATE_SQL = f"""
SELECT run_start, raw_rows, quarantine_rows, fact_rows, null_key_rows, rate AS quarantine_rate,
       CASE WHEN fact_rows = 0 THEN 'no_facts' WHEN null_key_rows > 0 THEN 'null_keys'
            WHEN rate >= 0.05 THEN 'quarantine_rate' END AS failure,
       NOT (fact_rows = 0 OR null_key_rows > 0 OR rate >= 0.05) AS passed
FROM (SELECT *, CASE WHEN raw_rows > 0 THEN quarantine_rows::DOUBLE / raw_rows ELSE 1.0 END AS rate
      FROM ({_GATE_COUNTS_SQL}) g) x
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH j AS {JUDGED},
n AS (SELECT run_start, count(*) AS lines FROM j GROUP BY 1),
e AS (SELECT run_start, unnest(reasons) AS reason FROM j)
SELECT e.run_start, reason, count(*) AS line_count, {r('100 * count(*)', 'any_value(n.lines)')} AS share_pct
FROM e JOIN n USING (run_start) GROUP BY e.run_start, reason
"""

RECONCILE_LOADED_INTERVALS_SQL = f"""
SELECT g.run_start, g.raw_rows AS current_raw_rows, g.quarantine_rows AS current_quarantine_rows,
       m.raw_rows AS recorded_raw_rows, m.quarantine_rows AS recorded_quarantine_rows,
       m.raw_rows IS NULL OR m.raw_rows <> g.raw_rows OR m.quarantine_rows <> g.quarantine_rows AS needs_reload
FROM ({_GATE_COUNTS_SQL}) g LEFT JOIN load_metrics m ON timezone('UTC', m.run_start) = g.run_start
"""

QUARANTINE_USAGE_RECORDS_SQL = f"""
SELECT raw_record, reasons AS invalid_reasons, strftime(run_start, '%Y-%m-%dT%H:%M:%SZ') AS run_start_utc,
       timezone('UTC', now()) AS quarantine_ts
FROM {JUDGED} j WHERE len(reasons) > 0
"""

_VALID_KEYED_SQL = f"""
SELECT lower(r_event_id) AS event_id, s.subscriber_key, t.tower_key,
       CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_key, ts AS event_ts, r_event_type AS event_type,
       CASE WHEN r_event_type = 'voice' THEN v_duration_sec END AS duration_sec,
       CASE WHEN r_event_type = 'sms' THEN v_sms_count END AS sms_count,
       CASE WHEN r_event_type = 'data' THEN v_bytes_up END AS bytes_up,
       CASE WHEN r_event_type = 'data' THEN v_bytes_down END AS bytes_down, j.run_start
FROM {JUDGED} j
LEFT JOIN subscribers s ON s.subscriber_id = j.r_subscriber_id
LEFT JOIN towers t ON t.cell_tower_id = j.r_cell_tower_id
WHERE len(reasons) = 0
"""

RESOLVE_FACT_KEYS_SQL = f"""
SELECT event_id, subscriber_key, tower_key, date_key, event_ts, event_type, duration_sec, sms_count, bytes_up, bytes_down
FROM ({_VALID_KEYED_SQL}) k
"""

DIMENSION_MISSES_SQL = f"""
SELECT run_start, count(*) FILTER (WHERE subscriber_key IS NULL) AS subscriber_misses,
       count(*) FILTER (WHERE tower_key IS NULL) AS tower_misses,
       count(*) FILTER (WHERE event_ts < TIMESTAMP '2025-01-01' OR event_ts >= TIMESTAMP '2028-01-01') AS date_misses,
       count(*) FILTER (WHERE subscriber_key IS NULL OR tower_key IS NULL
                        OR event_ts < TIMESTAMP '2025-01-01' OR event_ts >= TIMESTAMP '2028-01-01') > 0 AS abort
FROM ({_VALID_KEYED_SQL}) k GROUP BY run_start
"""

INTERVAL_COVERAGE_SQL = """
SELECT timezone('UTC', g.t) AS run_start, EXISTS (SELECT 1 FROM usage_raw u WHERE u.run_start = g.t) AS present
FROM (SELECT unnest(range(TIMESTAMPTZ '2026-07-13 00:00:00+00', TIMESTAMPTZ '2026-07-15 00:00:00+00', INTERVAL 10 MINUTE)) AS t) g
"""

AUDIT_WAREHOUSE_KEYS_SQL = """
SELECT 'usage_facts' AS table_name, 'duplicate_event_id' AS rule, count(*) - count(DISTINCT lower(event_id)) AS violations FROM usage_facts
UNION ALL SELECT 'usage_facts', 'orphan_subscriber_key', count(*) FROM usage_facts f
  WHERE f.subscriber_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.subscriber_key = f.subscriber_key)
UNION ALL SELECT 'usage_facts', 'orphan_tower_key', count(*) FROM usage_facts f
  WHERE f.tower_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM towers t WHERE t.tower_key = f.tower_key)
UNION ALL SELECT 'usage_facts', 'not_null_' || c, n FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE event_id IS NULL) AS event_id, count(*) FILTER (WHERE subscriber_key IS NULL) AS subscriber_key,
    count(*) FILTER (WHERE tower_key IS NULL) AS tower_key, count(*) FILTER (WHERE date_key IS NULL) AS date_key,
    count(*) FILTER (WHERE event_ts IS NULL) AS event_ts, count(*) FILTER (WHERE event_type IS NULL) AS event_type,
    count(*) FILTER (WHERE load_ts IS NULL) AS load_ts FROM usage_facts) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL SELECT 'subscribers', 'duplicate_subscriber_key', count(*) - count(DISTINCT subscriber_key) FROM subscribers
UNION ALL SELECT 'subscribers', 'duplicate_subscriber_id', count(*) - count(DISTINCT subscriber_id) FROM subscribers
UNION ALL SELECT 'subscribers', 'not_null_' || c, n FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE subscriber_key IS NULL) AS subscriber_key, count(*) FILTER (WHERE subscriber_id IS NULL) AS subscriber_id,
    count(*) FILTER (WHERE plan_type IS NULL) AS plan_type, count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE activation_date IS NULL) AS activation_date, count(*) FILTER (WHERE is_active IS NULL) AS is_active
    FROM subscribers) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL SELECT 'towers', 'duplicate_tower_key', count(*) - count(DISTINCT tower_key) FROM towers
UNION ALL SELECT 'towers', 'duplicate_cell_tower_id', count(*) - count(DISTINCT cell_tower_id) FROM towers
UNION ALL SELECT 'towers', 'not_null_' || c, n FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE tower_key IS NULL) AS tower_key, count(*) FILTER (WHERE cell_tower_id IS NULL) AS cell_tower_id,
    count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude FROM towers) ON COLUMNS(*) INTO NAME c VALUE n)
"""
