"""Measures of the usage model, defined once and used by name.

``bytes`` of a fact is ``coalesce(bytes_up, 0) + coalesce(bytes_down, 0)``;
data volumes are reported in binary units (MB = 2^20 bytes, GB = 2^30 bytes),
voice in minutes (seconds / 60). Sums treat null metrics as 0 and are null over
no rows; counts are 0 over no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.rounding import exact_ratio

BYTES_PER_MB = 1 << 20
BYTES_PER_GB = 1 << 30
SECONDS_PER_MINUTE = 60

#: Event types of the feed, in the order reports list them.
EVENT_TYPES = ("data", "sms", "voice")


def total_bytes(up: str = "bytes_up", down: str = "bytes_down") -> Column:
    """Bytes of one fact, null metrics counting as 0."""
    return F.coalesce(F.col(up), F.lit(0)) + F.coalesce(F.col(down), F.lit(0))


def sum_bytes() -> Column:
    return F.sum(total_bytes())


def sum_duration() -> Column:
    return F.sum(F.coalesce(F.col("duration_sec").cast("long"), F.lit(0)))


def sum_sms() -> Column:
    return F.sum(F.coalesce(F.col("sms_count").cast("long"), F.lit(0)))


def mb(sum_col: Column, scale: int = 2) -> Column:
    return exact_ratio(sum_col, BYTES_PER_MB, scale)


def gb(sum_col: Column, scale: int = 2) -> Column:
    return exact_ratio(sum_col, BYTES_PER_GB, scale)


def minutes(sum_col: Column, scale: int = 2) -> Column:
    return exact_ratio(sum_col, SECONDS_PER_MINUTE, scale)


def usage_sums(prefix: str = "") -> list[Column]:
    """Count and the three raw usage sums, the partial aggregate most reports start from."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}events"),
        sum_bytes().alias(f"{prefix}bytes"),
        sum_duration().alias(f"{prefix}duration"),
        sum_sms().alias(f"{prefix}sms"),
    ]


def resum() -> list[Column]:
    """Re-aggregate the output of :func:`usage_sums` to a coarser grain."""
    return [
        F.sum("events").alias("events"),
        F.sum("bytes").alias("bytes"),
        F.sum("duration").alias("duration"),
        F.sum("sms").alias("sms"),
    ]
