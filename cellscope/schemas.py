"""Fixed schemas of the data model. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

#: Fields of one raw usage line, all read as text so that a value of the wrong
#: type can be told apart from a null.
RAW_FIELDS = (
    "event_id",
    "subscriber_id",
    "event_type",
    "cell_tower_id",
    "event_ts",
    "duration_sec",
    "sms_count",
    "bytes_up",
    "bytes_down",
)

CORRUPT_COLUMN = "_corrupt_record"

RAW_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

#: The landed feed: one row per line of a raw file.
USAGE_RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_record", T.StringType()),
        T.StructField("run_start", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

VALID_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("cell_tower_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("sms_count", T.IntegerType()),
        T.StructField("bytes_up", T.LongType()),
        T.StructField("bytes_down", T.LongType()),
    ]
)

FACT_COLUMNS = (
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
    "load_ts",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("subscriber_key", T.LongType()),
        T.StructField("tower_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("sms_count", T.IntegerType()),
        T.StructField("bytes_up", T.LongType()),
        T.StructField("bytes_down", T.LongType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

SUBSCRIBER_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_key", T.LongType()),
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("activation_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

TOWER_SCHEMA = T.StructType(
    [
        T.StructField("tower_key", T.LongType()),
        T.StructField("cell_tower_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

LOAD_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_start", T.TimestampType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("quarantine_rows", T.LongType()),
        T.StructField("quarantine_rate", T.DoubleType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("raw_record", T.StringType()),
        T.StructField("invalid_reasons", T.ArrayType(T.StringType())),
        T.StructField("run_start_utc", T.StringType()),
        T.StructField("quarantine_ts", T.TimestampType()),
    ]
)

LOAD_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_start", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("quarantine_rows", T.LongType()),
        T.StructField("quarantine_rate", T.DoubleType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("deleted_rows", T.LongType()),
    ]
)
