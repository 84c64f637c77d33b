"""Judging raw usage lines against the event contract.

Every line is parsed once with ``from_json`` in strict mode (no single quotes,
no NaN, no leading zeros, no trailing text) with every field read as text, so
that a number sent as a string, a null and a value of the wrong type stay
apart. Each line then gets the ordered list of every reason it fails; an empty
list means valid. All of it is built-in column expressions inside whole-stage
code generation -- no Python runs per line.

Reasons cascade: a missing field also fails its format rule, an unknown type
also fails the metric rule, and a line that is not a JSON object fails every
rule except the interval check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.intervals import DEFAULT_MINUTES, interval_start, partition_values, utc_text
from cellscope.schemas import CORRUPT_COLUMN, RAW_FIELDS, RAW_JSON_SCHEMA

#: Quarantine reasons, in the order they are listed.
REASONS = (
    "malformed_json",
    "missing_required_field",
    "invalid_event_id",
    "invalid_subscriber_id",
    "invalid_cell_tower_id",
    "invalid_event_type",
    "invalid_event_ts",
    "event_ts_outside_run_interval",
    "invalid_event_metrics",
)

REQUIRED_FIELDS = ("event_id", "subscriber_id", "event_type", "cell_tower_id", "event_ts")
EVENT_TYPES = ("voice", "sms", "data")

# Formats, anchored on the whole text (\A and \z; Java's $ would also match
# before a final line break).
UUID_V4 = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"
SUBSCRIBER_ID = r"\ASUB-[0-9]{6}\z"
TOWER_ID = r"\ATWR-[0-9]{4}\z"
UTC_SECONDS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
INTEGER = r"\A-?[0-9]+\z"
BLANK = r"\A[ \t\n\r]*\z"
JSON_SPACE = " \t\n\r"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


#: Stands after the line when it is parsed, to show that the line ended its object.
_END = "~end~"


def is_blank(col: Column) -> Column:
    """True for an empty line or one of white space only."""
    return col.rlike(BLANK)


def parse_fields(lines: DataFrame, record: str = "raw_record") -> DataFrame:
    """Add every contract field as text (``raw_<field>``) and ``malformed``.

    A line that is not one strict JSON object is malformed and all its fields
    count as absent.
    """
    # As an element of an array, a line with anything after its object gives more
    # elements or none, where a plain parse would ignore the rest.
    fields = T.StructType([f for f in RAW_JSON_SCHEMA if f.name != CORRUPT_COLUMN])
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    array = F.concat(F.lit("["), F.col(record), F.lit(f',{{"event_id":"{_END}"}}]'))
    parsed = F.from_json(array, T.ArrayType(fields), options)
    starts = F.btrim(F.col(record), F.lit(JSON_SPACE)).startswith("{")
    # The parse is produced by a one-row generator so that it runs exactly
    # once per line: filters on the verdict (valid / invalid) cannot be pushed
    # below a generator, so the parse is never inlined into them.
    df = lines.select("*", F.inline(F.array(F.struct(parsed.alias("_all"), starts.alias("_shape")))))
    df = df.withColumn("_p", F.get("_all", F.lit(0)))
    one = (F.size("_all") == 2) & (F.get("_all", F.lit(1))["event_id"] == _END)
    ok = F.coalesce(one & F.col("_p").isNotNull() & F.col("_shape"), F.lit(False))
    cols = [F.when(ok, F.col(f"_p.{name}")).alias(f"raw_{name}") for name in RAW_FIELDS]
    return df.select("*", (~ok).alias("malformed"), *cols).drop("_p", "_all", "_shape")


def _integer(name: str, kind: str) -> Column:
    raw = F.col(f"raw_{name}")
    return F.when(raw.rlike(INTEGER), raw.try_cast(kind))


def type_fields(parsed: DataFrame) -> DataFrame:
    """Typed time and metrics: null unless the text has the exact form and fits.

    Computed by a one-row generator, like the parse, so the timestamp parse
    and the casts run once per line even when a filter on the verdict sits
    above them.
    """
    ts = F.col("raw_event_ts")
    typed = F.struct(
        F.when(ts.rlike(UTC_SECONDS), F.try_to_timestamp(ts, F.lit(TS_FORMAT))).alias("ts"),
        _integer("duration_sec", "int").alias("duration"),
        _integer("sms_count", "int").alias("sms"),
        _integer("bytes_up", "bigint").alias("up"),
        _integer("bytes_down", "bigint").alias("down"),
    )
    return parsed.select("*", F.inline(F.array(typed)))


def _present_only(*names: str) -> Column:
    """The named raw metrics are all null (absent or JSON null)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(f"raw_{name}").isNull()
    return cond


def metrics_ok() -> Column:
    t = F.col("raw_event_type")
    voice = (t == "voice") & (F.col("duration") > 0) & _present_only("sms_count", "bytes_up", "bytes_down")
    sms = (t == "sms") & (F.col("sms") > 0) & _present_only("duration_sec", "bytes_up", "bytes_down")
    data = (t == "data") & (F.col("up") >= 0) & (F.col("down") >= 0) & _present_only("duration_sec", "sms_count")
    return F.coalesce(voice | sms | data, F.lit(False))


def reasons(minutes: int | Column = DEFAULT_MINUTES, run_start: str = "run_start") -> Column:
    """The ordered list of failed rules of a typed line; ``minutes`` may differ by line."""
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        raw = F.col(f"raw_{name}")
        missing = missing | raw.isNull() | raw.rlike(BLANK)

    def fails(col: Column, pattern: str) -> Column:
        return ~F.coalesce(col.rlike(pattern), F.lit(False))

    ts = F.col("ts")
    start = F.col(run_start)
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    outside = ts.isNotNull() & ~((ts >= start) & (ts < end))
    checks = [
        F.col("malformed"),
        missing,
        fails(F.col("raw_event_id"), UUID_V4),
        fails(F.col("raw_subscriber_id"), SUBSCRIBER_ID),
        fails(F.col("raw_cell_tower_id"), TOWER_ID),
        ~F.coalesce(F.col("raw_event_type").isin(*EVENT_TYPES), F.lit(False)),
        ts.isNull(),
        F.coalesce(outside, F.lit(False)),
        ~metrics_ok(),
    ]
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(c, F.array(F.lit(r))).otherwise(none) for c, r in zip(checks, REASONS)])


def judge(lines: DataFrame, minutes: int | Column = DEFAULT_MINUTES) -> DataFrame:
    """Lines with their typed fields, ``reasons`` and ``valid``.

    ``lines`` needs ``raw_record`` and ``run_start``; other columns pass through.
    """
    typed = type_fields(parse_fields(lines))
    out = typed.withColumn("reasons", reasons(minutes))
    return out.withColumn("valid", F.size("reasons") == 0)


def validate_usage_records(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Every raw line with ``valid`` and its ordered ``reasons``."""
    return judge(raw, minutes).select("file_name", "line_no", "run_start", "valid", "reasons")


def valid_events(judged: DataFrame) -> DataFrame:
    """Typed usage events of the valid lines, ``event_id`` in lower case."""
    return events(judged.where(F.col("valid")))


def events(judged: DataFrame, *extra: str) -> DataFrame:
    """Judged lines as typed usage events, with any ``extra`` columns of theirs."""
    return judged.select(
        F.lower("raw_event_id").alias("event_id"),
        F.col("raw_subscriber_id").alias("subscriber_id"),
        F.col("raw_cell_tower_id").alias("cell_tower_id"),
        F.col("ts").alias("event_ts"),
        F.col("raw_event_type").alias("event_type"),
        F.when(F.col("raw_event_type") == "voice", F.col("duration")).alias("duration_sec"),
        F.when(F.col("raw_event_type") == "sms", F.col("sms")).alias("sms_count"),
        F.when(F.col("raw_event_type") == "data", F.col("up")).alias("bytes_up"),
        F.when(F.col("raw_event_type") == "data", F.col("down")).alias("bytes_down"),
        "run_start",
        *extra,
    )


def typed_valid_events(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Every valid raw line as a typed usage event, repeats kept."""
    return valid_events(judge(raw, minutes))


def quarantine_rows(judged: DataFrame, now: Column | None = None) -> DataFrame:
    """The quarantine: invalid lines verbatim with their reasons and interval."""
    return judged.where(~F.col("valid")).select(
        "raw_record",
        F.col("reasons").alias("invalid_reasons"),
        utc_text(F.col("run_start")).alias("run_start_utc"),
        (now if now is not None else F.current_timestamp()).alias("quarantine_ts"),
    )


def quarantine_usage_records(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Every invalid raw line with all its reasons; repeats give repeated rows."""
    return quarantine_rows(judge(raw, minutes))


def assign_usage_intervals(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Each line's event time, aligned interval and lake partition values.

    Lines without a usable time are kept with nulls.
    """
    typed = type_fields(parse_fields(raw))
    start = interval_start(F.col("ts"), minutes)
    return typed.select("file_name", "line_no", F.col("ts").alias("event_ts"), start.alias("interval_start")).select(
        "*", *partition_values(F.col("interval_start"))
    )
