"""Raw-line validation against the event contract.

The lines below are made up for the test: a base event and variations of it,
several deliberately malformed.
"""

import json
from datetime import datetime, timezone

import pytest

from cellscope.operators import intake
from cellscope.sources.tables import read_table

R = intake.REASONS
ALL_BUT_INTERVAL = [r for r in R if r != "event_ts_outside_run_interval"]
RUN_START = datetime(2026, 7, 14, 9, 10, tzinfo=timezone.utc)
BASE = {
    "event_id": "c05d7a44-18be-4d0f-a6c7-70e1d2938b5a",
    "subscriber_id": "SUB-004711",
    "event_type": "voice",
    "cell_tower_id": "TWR-0317",
    "event_ts": "2026-07-14T09:12:07Z",
    "duration_sec": 47,
    "sms_count": None,
    "bytes_up": None,
    "bytes_down": None,
}


def line(**changes) -> str:
    row = dict(BASE)
    for key, value in changes.items():
        if value is DROP:
            row.pop(key, None)
        else:
            row[key] = value
    return json.dumps(row)


DROP = object()

CASES = [
    (line(), []),
    (line(event_type="sms", sms_count=1, duration_sec=DROP), []),
    (line(event_type="data", bytes_up=0, bytes_down=5120, duration_sec=DROP), []),
    ("no object here", ALL_BUT_INTERVAL),
    (line() + " " + line(), ALL_BUT_INTERVAL),
    (line() + "," + line(), ALL_BUT_INTERVAL),
    (line() + "{}", ALL_BUT_INTERVAL),
    (line() + " trailing}", ALL_BUT_INTERVAL),
    (line() + ',"x":{}', ALL_BUT_INTERVAL),
    (line(event_ts="yesterday"), ["invalid_event_ts"]),
    (line(event_ts="2026-07-14T09:31:40Z"), ["event_ts_outside_run_interval"]),
    (line(duration_sec=-35), ["invalid_event_metrics"]),
    (line(subscriber_id="SUB-47"), ["invalid_subscriber_id"]),
    (line(event_type="video"), ["invalid_event_type", "invalid_event_metrics"]),
    (line(bytes_up=0), ["invalid_event_metrics"]),
    (line(event_ts="2026-07-14T09:10:00Z"), []),
    (line(event_ts="2026-07-14T09:20:00Z"), ["event_ts_outside_run_interval"]),
    (line(event_ts="2026-13-40T99:99:99Z"), ["invalid_event_ts"]),
    (line(event_ts="2026-02-30T09:15:00Z"), ["invalid_event_ts"]),
    (line(event_ts="2026-07-14T09:12:07.5Z"), ["invalid_event_ts"]),
    (line(event_ts="2026-07-14T09:12:07+00:00"), ["invalid_event_ts"]),
    (line(duration_sec=0), ["invalid_event_metrics"]),
    (line(duration_sec=1.5), ["invalid_event_metrics"]),
    (line(duration_sec=99999999999), ["invalid_event_metrics"]),
    (line(duration_sec="120"), []),
    (line(extra="x" * 9000), []),
    (line(event_id=BASE["event_id"].upper()), []),
    (line(sms_count="x"), ["invalid_event_metrics"]),
    (line(subscriber_id=None), ["missing_required_field", "invalid_subscriber_id"]),
    (line(subscriber_id="   "), ["missing_required_field", "invalid_subscriber_id"]),
    (line(event_type="VOICE"), ["invalid_event_type", "invalid_event_metrics"]),
    (line(event_type=""), ["missing_required_field", "invalid_event_type", "invalid_event_metrics"]),
    (line(event_id="9b2f0c1e-6c1a-1b6e-9f3e-1a2b3c4d5e6f"), ["invalid_event_id"]),
    (line(cell_tower_id="TWR-42"), ["invalid_cell_tower_id"]),
    ("{}", R[1:7] + ("invalid_event_metrics",)),
    ("", ALL_BUT_INTERVAL),
    ("   ", ALL_BUT_INTERVAL),
    (line()[:40], ALL_BUT_INTERVAL),
    (line().replace('"', "'"), ALL_BUT_INTERVAL),
    (line() + " trailing", ALL_BUT_INTERVAL),
    (line(duration_sec=float("nan")), ALL_BUT_INTERVAL),
    ("[" + line() + "]", ALL_BUT_INTERVAL),
    ("  " + line() + "\t", []),
    (line(duration_sec=DROP, sms_count=DROP, bytes_up=DROP, bytes_down=DROP) [:-1] + ', "duration_sec": 7}', []),
    (line(subscriber_id="SUB-004711\n"), ["invalid_subscriber_id"]),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(text, RUN_START, "part-test.json.gz", i + 1) for i, (text, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "raw_record string, run_start timestamp, file_name string, line_no int")
    out = intake.validate_usage_records(raw).orderBy("line_no").collect()
    return out


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reasons_in_order(judged, index):
    expected = list(CASES[index][1])
    row = judged[index]
    assert list(row.reasons) == expected, CASES[index][0][:80]
    assert row.valid == (not expected)


def test_valid_events_are_typed(spark):
    rows = [(line(duration_sec="120", event_id=BASE["event_id"].upper()), RUN_START, "f", 1)]
    raw = spark.createDataFrame(rows, "raw_record string, run_start timestamp, file_name string, line_no int")
    event = intake.typed_valid_events(raw).first()
    assert event.event_id == BASE["event_id"] and event.duration_sec == 120 and event.sms_count is None
    assert event.event_ts == datetime(2026, 7, 14, 9, 12, 7)


def _strict_object(text: str) -> bool:
    def reject(token):
        raise ValueError(token)

    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


def test_strict_json_agrees_with_python_on_every_landed_line(spark, medium):
    raw = read_table(spark, medium, "usage_raw")
    rows = intake.parse_fields(raw).select("raw_record", "malformed").collect()
    disagree = [r.raw_record for r in rows if r.malformed == _strict_object(r.raw_record)]
    assert len(rows) > 1000 and not disagree, disagree[:3]


def test_every_line_lands_on_exactly_one_side(spark, medium):
    raw = read_table(spark, medium, "usage_raw")
    valid = intake.typed_valid_events(raw).count()
    bad = intake.quarantine_usage_records(raw).count()
    assert valid + bad == raw.count() and bad > 0
