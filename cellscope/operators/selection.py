"""The shared selection every report is computed under.

A selection is an inclusive range of UTC days plus six value lists. Values are
OR-ed within a list and lists are AND-ed; an empty list filters nothing. Values
are trimmed and de-duplicated when the selection is built, and values outside a
field's domain are rejected, so a bad request fails before any Spark job runs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta, timezone
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Selection fields in their fixed order, with the column each one filters.
FIELDS = ("event_type", "region", "plan", "city", "tower", "subscriber")
FIELD_COLUMNS = {
    "event_type": "event_type",
    "region": "region",
    "plan": "plan_type",
    "city": "city",
    "tower": "cell_tower_id",
    "subscriber": "subscriber_id",
}
FIELD_LABELS = {
    "event_type": "Service",
    "region": "Region",
    "plan": "Plan",
    "city": "City",
    "tower": "Tower",
    "subscriber": "Subscriber",
}

#: Closed domains of the categorical fields.
EVENT_TYPE_VALUES = ("data", "sms", "voice")
REGION_VALUES = ("Central", "East", "North", "South", "West")
PLAN_VALUES = ("business", "postpaid", "prepaid")

#: Id formats of the two id fields, and how many ids one selection may hold.
TOWER_ID = re.compile(r"TWR-[0-9]{4}")
SUBSCRIBER_ID = re.compile(r"SUB-[0-9]{6}")
MAX_IDS = 50
MAX_TEXT = 64

#: Which fields filter which table. Subscribers obey plan, city and subscriber;
#: towers obey region and tower; facts obey dates and event type.
SUBSCRIBER_FIELDS = ("plan", "city", "subscriber")
TOWER_FIELDS = ("region", "tower")


def _clean(values: Iterable[str] | str | None) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        values = values.split(",")
    out: list[str] = []
    for value in values:
        text = str(value).strip()
        if text and text not in out:
            out.append(text)
    return tuple(out)


def _day(value) -> date | None:
    if value is None or value == "":
        return None
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"dates must be yyyy-MM-dd, got {value!r}") from exc


@dataclass(frozen=True)
class Selection:
    """Dates and value lists; build it with :meth:`of` to get checked values."""

    date_from: date | None = None
    date_to: date | None = None
    event_type: tuple[str, ...] = ()
    region: tuple[str, ...] = ()
    plan: tuple[str, ...] = ()
    city: tuple[str, ...] = ()
    tower: tuple[str, ...] = ()
    subscriber: tuple[str, ...] = ()

    @classmethod
    def of(cls, date_from=None, date_to=None, **lists) -> "Selection":
        unknown = set(lists) - set(FIELDS)
        if unknown:
            raise ValueError(f"unknown selection fields: {sorted(unknown)}")
        cleaned = {name: _clean(lists.get(name)) for name in FIELDS}
        for name, allowed in (
            ("event_type", EVENT_TYPE_VALUES),
            ("region", REGION_VALUES),
            ("plan", PLAN_VALUES),
        ):
            bad = [v for v in cleaned[name] if v not in allowed]
            if bad:
                raise ValueError(f"unknown {name} values: {bad}")
        for name, pattern in (("tower", TOWER_ID), ("subscriber", SUBSCRIBER_ID)):
            bad = [v for v in cleaned[name] if not pattern.fullmatch(v)]
            if bad:
                raise ValueError(f"malformed {name} ids: {bad}")
            if len(cleaned[name]) > MAX_IDS:
                raise ValueError(f"at most {MAX_IDS} {name} ids may be selected")
        bad = [v for v in cleaned["city"] if len(v) > MAX_TEXT]
        if bad:
            raise ValueError(f"city names longer than {MAX_TEXT} characters: {bad}")
        start, end = _day(date_from), _day(date_to)
        if start and end and start > end:
            raise ValueError("date_from must not be after date_to")
        return cls(date_from=start, date_to=end, **cleaned)

    @classmethod
    def from_params(cls, params: dict) -> "Selection":
        """Build from request parameters: ``from``, ``to`` and comma-separated field lists.

        Unknown parameter names are rejected like unknown values.
        """
        allowed = {"from", "to", *FIELDS}
        unknown = set(params) - allowed
        if unknown:
            raise ValueError(f"unknown selection parameters: {sorted(unknown)}")
        return cls.of(params.get("from"), params.get("to"), **{f: params.get(f) for f in FIELDS})

    # -- variations -------------------------------------------------------
    def values(self, name: str) -> tuple[str, ...]:
        return getattr(self, name)

    def without(self, name: str) -> "Selection":
        """The same selection with one field's own list removed."""
        if name not in FIELDS:
            raise ValueError(f"unknown selection field {name!r}")
        return replace(self, **{name: ()})

    def with_only(self, name: str, value: str) -> "Selection":
        """The same selection with one field restricted to a single value."""
        if name not in FIELDS:
            raise ValueError(f"unknown selection field {name!r}")
        return Selection.of(
            self.date_from,
            self.date_to,
            **{f: (value,) if f == name else self.values(f) for f in FIELDS},
        )

    @property
    def has_dates(self) -> bool:
        return self.date_from is not None or self.date_to is not None

    @property
    def is_empty(self) -> bool:
        return not self.has_dates and not any(self.values(f) for f in FIELDS)

    # -- predicates -------------------------------------------------------
    def date_predicate(self, ts: str | Column = "event_ts") -> Column:
        """Inclusive UTC days: ``ts >= from`` and ``ts < to + 1 day``."""
        col = F.col(ts) if isinstance(ts, str) else ts
        pred = F.lit(True)
        if self.date_from is not None:
            pred = pred & (col >= F.lit(datetime.combine(self.date_from, time.min, timezone.utc)).cast("timestamp"))
        if self.date_to is not None:
            end = datetime.combine(self.date_to + timedelta(days=1), time.min, timezone.utc)
            pred = pred & (col < F.lit(end).cast("timestamp"))
        return pred

    def list_predicate(self, names: Iterable[str]) -> Column:
        pred = F.lit(True)
        for name in names:
            values = self.values(name)
            if values:
                pred = pred & F.col(FIELD_COLUMNS[name]).isin(list(values))
        return pred

    def fact_predicate(self) -> Column:
        return self.date_predicate("event_ts") & self.list_predicate(["event_type"])

    def subscriber_predicate(self) -> Column:
        return self.list_predicate(SUBSCRIBER_FIELDS)

    def tower_predicate(self) -> Column:
        return self.list_predicate(TOWER_FIELDS)

    def filters_subscribers(self) -> bool:
        return any(self.values(f) for f in SUBSCRIBER_FIELDS)

    def filters_towers(self) -> bool:
        return any(self.values(f) for f in TOWER_FIELDS)

    def describe(self) -> str:
        """Human-readable form: ``'Region: North, South · Plan: prepaid'``."""
        parts = []
        if self.has_dates:
            parts.append(f"Dates: {self.date_from or '…'} to {self.date_to or '…'}")
        for name in FIELDS:
            values = self.values(name)
            if values:
                parts.append(f"{FIELD_LABELS[name]}: {', '.join(values)}")
        return " · ".join(parts) if parts else "All live data"


ALL = Selection()
