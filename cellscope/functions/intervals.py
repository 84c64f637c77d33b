"""Aligned tumbling intervals and lake partition values.

An interval is the half-open UTC range ``[T, T + length)`` with ``T`` a
multiple of the length since 1970-01-01 00:00 UTC. Loading, quarantine and
idempotent replacement all work per interval.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MINUTES = 10
UTC = timezone.utc


def check_length(minutes: int) -> int:
    if minutes <= 0 or (24 * 60) % minutes:
        raise ValueError(f"interval length must divide a day, got {minutes} minutes")
    return minutes


def interval_start(ts: Column, minutes: int = DEFAULT_MINUTES) -> Column:
    """Start of the aligned interval holding ``ts``; null when ``ts`` is null.

    ``window()`` is not used because it drops rows whose time is null.
    """
    seconds = check_length(minutes) * 60
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(F.floor(epoch / seconds) * seconds)


def partition_values(start: Column) -> list[Column]:
    """``date``, ``hour`` and ``minute`` folder values of an interval start."""
    return [
        F.date_format(start, "yyyy-MM-dd").alias("part_date"),
        F.date_format(start, "HH").alias("part_hour"),
        F.date_format(start, "mm").alias("part_minute"),
    ]


def utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ssZ`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_start(value, minutes: int = DEFAULT_MINUTES) -> datetime:
    """Check an explicit interval start: aware, UTC and aligned.

    Accepts an aware ``datetime`` or ISO-8601 text such as
    ``2026-07-14T09:20:00Z``. Anything else is rejected with ``ValueError``.
    """
    check_length(minutes)
    if isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        try:
            value = datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"interval start must be ISO-8601 UTC, got {value!r}") from exc
    if not isinstance(value, datetime):
        raise ValueError(f"interval start must be a datetime or text, got {type(value).__name__}")
    if value.tzinfo is None or value.utcoffset() != timedelta(0):
        raise ValueError("interval start must be given explicitly in UTC")
    value = value.astimezone(UTC)
    seconds = int(value.timestamp())
    if value.microsecond or seconds % (minutes * 60):
        raise ValueError(f"interval start must align to a {minutes}-minute UTC boundary")
    return value


def leaf_path(root: str, start: datetime) -> str:
    """Lake folder of an interval: ``root/date=yyyy-MM-dd/hour=HH/minute=mm``."""
    start = start.astimezone(UTC)
    return f"{root.rstrip('/')}/date={start:%Y-%m-%d}/hour={start:%H}/minute={start:%M}"


def aligned_starts(start: datetime, end: datetime, minutes: int = DEFAULT_MINUTES) -> list[datetime]:
    """Every aligned start T with start <= T < end: one small value per interval (52,560 a year)."""
    out, step, t = [], timedelta(minutes=minutes), start
    while t < end:
        out.append(t)
        t += step
    return out
