"""Tower forecasts, impossible movement, usage by past plans and the profile of the feed."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from cellscope.operators import feed, forecast, history, movement
from cellscope.schemas import RAW_FIELDS
from cellscope.sources.tables import read_table

FACTS = "subscriber_key long, tower_key long, event_ts timestamp"


def at(day, hour=0, minute=0, second=0):
    return datetime(2026, 6, day, hour, minute, second, tzinfo=timezone.utc)


def test_forecast_beats_the_towers_own_means(spark, medium):
    tables = [read_table(spark, medium, t) for t in ("usage_facts", "towers")]
    rows = forecast.backtest(*tables, "2026-06-13T00:00:00Z", "2026-07-06T00:00:00Z").collect()
    assert len(rows) == 5 and all(r.squared_error <= r.simple_squared_error for r in rows)


def test_forecast_keeps_the_sum_of_a_region_and_ignores_later_events(spark):
    # tower 1 has an event at 05:00 every day and tower 2 three; tower 3 is silent
    start, end = at(1), at(22)
    rows = [(1, tower, at(day, 5, i)) for day in range(1, 22) for tower, n in ((1, 1), (2, 3)) for i in range(n)]
    towers = spark.createDataFrame([(k, f"TWR-000{k}", "North" if k < 4 else "South") for k in range(1, 5)], "tower_key long, cell_tower_id string, region string")
    made = forecast.forecast_tower_traffic(spark.createDataFrame(rows, FACTS), towers, start, end).collect()
    assert len(made) == 4 * 168 and {r.hour_utc.replace(tzinfo=timezone.utc) for r in made} == {end + timedelta(hours=h) for h in range(168)}
    want = {1: 1.0, 2: 3.0, 3: 0.0, 4: 0.0}
    assert all(abs(r.expected_events - (want[r.tower_key] if r.hour_utc.hour == 5 else 0)) < 1e-9 for r in made)
    later = [*rows, *((1, 3, end + timedelta(minutes=i)) for i in range(500)), (1, 99, at(3))]
    again = forecast.forecast_tower_traffic(spark.createDataFrame(later, FACTS), towers, start, end).collect()
    assert sorted(again) == sorted(made)


def test_forecast_from_less_than_a_week(spark):
    towers = spark.createDataFrame([(1, "TWR-0001", "North")], "tower_key long, cell_tower_id string, region string")
    facts = spark.createDataFrame([(1, 1, at(1, 0, m)) for m in range(24)], FACTS)
    made = {r.hour_utc.hour + 24 * r.hour_utc.day: r.expected_events for r in forecast.forecast_tower_traffic(facts, towers, at(1), at(2)).collect()}
    assert made[24 * 8] == 24 and made[24 * 8 + 1] == 0, "the same weekday repeats the day"
    assert made[24 * 2] == 1, "hours without history take the tower's mean"


def test_impossible_movement(spark):
    towers = [(1, "A", 0.0, 0.0), (2, "B", 0.0, 9.0), (3, "C", 0.0, 0.1), (4, "bad", 95.0, 0.0), (5, "nan", float("nan"), 0.0)]
    rows = [
        *[(7, 1, at(1, 10, 59))] * 3,  # told by three events
        (7, 4, at(1, 11, 0)),
        (7, 5, at(1, 11, 0)),
        (7, 2, at(1, 11, 1)),  # 1,000 km in two minutes, over the turn of the hour
        (7, 2, at(1, 20)),
        (7, 1, at(1, 22)),  # 500 km/h
        (8, 1, at(1, 1)),
        (8, 2, at(1, 1)),  # at two places at once
        (8, 3, at(1, 1)),
        (9, 1, at(1, 1)),
        (9, 3, at(1, 1)),  # only 11 km
        (10, 1, at(1, 1)),
        (10, 2, at(1, 1)),  # no subscriber
    ]
    people = spark.createDataFrame([(7, "x"), (8, "y"), (9, "z")], "subscriber_key long, subscriber_id string")
    places = spark.createDataFrame(towers, "tower_key long, cell_tower_id string, latitude double, longitude double")
    found = movement.cloned_sim_suspects(spark.createDataFrame(rows, FACTS), people, places).collect()
    assert sorted((r.subscriber_id, r.from_tower_id, r.to_tower_id, round(r.distance_km)) for r in found) == [("x", "A", "B", 1001), ("y", "A", "B", 1001), ("y", "B", "C", 990)]


def test_usage_counts_under_the_plan_of_its_time(spark):
    people = spark.createDataFrame([("a", "old", "X"), ("b", "old", "X")], "subscriber_id string, plan_type string, city string")
    changes = [("a", "mid", "X", at(2, 12)), ("a", "mid", "X", at(2, 12)), ("a", "high", "W", at(2, 12)), ("a", "new", "Y", at(3)), ("c", "new", "Y", at(3))]
    updates = spark.createDataFrame(changes, "subscriber_id string, plan_type string, city string, updated_at timestamp")
    versions = history.subscriber_history(people, updates)
    assert versions.where("subscriber_id = 'a'").count() == 3
    events = [("a", at(2, 11), 1), ("a", at(2, 12), 10), ("a", at(2, 13), None), ("b", at(2), 5), ("c", at(2), 7), ("c", at(3), 8), ("d", at(3), 9)]
    kinds = "subscriber_id string, event_ts timestamp, bytes_up long, bytes_down long, duration_sec int, sms_count int"
    usage = history.plan_usage_at_event_time(spark.createDataFrame([(*e, None, None, 1) for e in events], kinds), versions)
    got = {(r.day.day, r.plan_type, r.city): (r.event_count, r.subscriber_count, r.total_bytes, r.total_sms) for r in usage.collect()}
    assert got == {(2, "old", "X"): (2, 2, 6, 2), (2, "mid", "X"): (2, 1, 10, 2), (2, None, None): (1, 1, 7, 1), (3, "new", "Y"): (1, 1, 8, 1), (3, None, None): (1, 1, 9, 1)}


def test_profile_of_made_up_lines(spark):
    lines = [
        '{"event_id": "5", "event_id": 5, "Event_Id": null, "\\u0061b": [1]}',
        '{"ab": true, "ab": "x", "event_id": 1e400, " x ": -2.50, "d": {"event_id": 1}}',
        "{}",
        "not json",
        '{"cut": 1',
        '[{"a": 1}]',
        "",
    ]
    raw = spark.createDataFrame([(line, at(i + 1)) for i, line in enumerate(lines)], "raw_record string, run_start timestamp")
    got = {r.field: tuple(r)[1:7] for r in feed.profile_feed_fields(raw).collect()}
    want = {"event_id": (True, 2, 0, 2, 0, 0), "Event_Id": (False, 1, 0, 0, 1, 0), "ab": (False, 2, 1, 0, 0, 1), " x ": (False, 1, 0, 1, 0, 0), "d": (False, 1, 0, 0, 0, 1)}
    assert got == want | {f: (True, 0, 0, 0, 0, 0) for f in RAW_FIELDS if f != "event_id"}


def test_profile_matches_plain_python(spark, small):
    from cellscope.operators import intake

    raw = read_table(spark, small, "usage_raw")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in intake.parse_fields(raw.select("raw_record")).where("not malformed").collect():
        for key, value in json.loads(r.raw_record).items():
            number = isinstance(value, (int, float)) and not isinstance(value, bool)
            want[key][0 if isinstance(value, str) else 1 if number else 2 if value is None else 3] += 1
    got = {r.field: [r.string_count, r.number_count, r.null_count, r.other_count] for r in feed.profile_feed_fields(raw).where("line_count > 0").collect()}
    assert got == want
