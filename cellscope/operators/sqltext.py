"""Reference SQL fragments (DuckDB dialect) shared by the reports' SQL twins.

Each report module carries, next to its DataFrame function, a SQL constant
that states the same result over the tables registered as views under their
own names. Tests run both and compare. Timestamps are returned as naive UTC
values, the form Spark returns them in under a UTC session.
"""

from __future__ import annotations

from cellscope.functions.rounding import exact_ratio_sql

#: The star join, one row per fact with both dimension rows.
WIDE = """(
    SELECT f.event_id, f.subscriber_key, f.tower_key, f.date_key,
           timezone('UTC', f.event_ts) AS event_ts, f.event_type,
           f.duration_sec, f.sms_count, f.bytes_up, f.bytes_down,
           s.subscriber_id, s.plan_type, s.city, t.cell_tower_id, t.region
    FROM usage_facts f
    JOIN subscribers s ON s.subscriber_key = f.subscriber_key
    JOIN towers t ON t.tower_key = f.tower_key
)"""

BYTES = "coalesce(bytes_up, 0) + coalesce(bytes_down, 0)"
SUM_BYTES = f"sum({BYTES})"
SUM_DURATION = "sum(coalesce(duration_sec, 0))"
SUM_SMS = "CAST(sum(coalesce(sms_count, 0)) AS BIGINT)"


def r(num: str, den: str, scale: int = 2) -> str:
    return exact_ratio_sql(num, den, scale)


def mb(num: str = SUM_BYTES, scale: int = 2) -> str:
    return r(num, str(1 << 20), scale)


def gb(num: str = SUM_BYTES, scale: int = 2) -> str:
    return r(num, str(1 << 30), scale)


def minutes(num: str = SUM_DURATION, scale: int = 2) -> str:
    return r(num, "60", scale)
