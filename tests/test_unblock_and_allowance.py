"""Unblocked loads and allowance alerts on made-up rows."""

import json
import random
import uuid
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from cellscope.plans.load import Warehouse
from cellscope.plans.stores import VersionedTable
from cellscope.plans.unblock import unblock_failed_loads
from cellscope.schemas import FACT_SCHEMA, SUBSCRIBER_SCHEMA, TOWER_SCHEMA
from cellscope.streaming.allowance import AllowanceAlerts, stream_allowance_alerts

START = datetime(2026, 7, 13, 5, tzinfo=timezone.utc)


def at(minutes):
    return START + timedelta(minutes=minutes)


def event_id(n):
    return str(uuid.UUID(int=n << 80 | 0x4 << 76 | 0x8 << 60 | n))


def line(n, minute, subscriber, tower=1):
    fields = {"event_id": event_id(n), "subscriber_id": f"SUB-{subscriber:06}", "cell_tower_id": f"TWR-{tower:04}"}
    fields |= {"event_type": "sms", "event_ts": f"{at(minute):%Y-%m-%dT%H:%M:%SZ}", "sms_count": 1}
    return json.dumps(fields), at(minute - minute % 10)


def test_unknown_subscribers_no_longer_block_a_load(spark, scratch):
    people = VersionedTable(spark, f"{scratch}/people", SUBSCRIBER_SCHEMA)
    known = [(5, "SUB-000001", "prepaid", "Lakeside", START.date(), True)]
    people.write_next(spark.createDataFrame(known, SUBSCRIBER_SCHEMA))
    changes = [("SUB-000002", "business", "Hilltop", START.date(), False, at(m)) for m in (0, 0)] + [("SUB-000001", "business", "Hilltop", START.date(), False, at(0))]
    updates = spark.createDataFrame(changes, "subscriber_id string, plan_type string, city string, activation_date date, is_active boolean, updated_at timestamp")
    towers = spark.createDataFrame([(1, "TWR-0001", "North", 1.0, 2.0)], TOWER_SCHEMA)
    lines = [
        *(line(1, 1, 1), line(2, 11, 2), line(3, 12, 3), line(4, 13, 3)),  # the second interval is blocked by two subscribers
        *(line(5, 21, 4, tower=9), line(6, 22, 1)),  # an unknown tower
        *(line(7, 31, 6), line(7, 32, 6)),  # a repeated event stops the load before
    ]
    raw = spark.createDataFrame(lines, "raw_record string, run_start timestamp")
    wh = Warehouse.at(spark, f"{scratch}/wh", people.read(), towers)
    wh.facts.create(spark.createDataFrame([], FACT_SCHEMA))

    def run():
        done = unblock_failed_loads(raw, people, updates, wh).collect()
        return sorted((r.run_start.minute, r.new_subscribers, r.status, r.fact_rows) for r in done)

    assert run() == [(10, 2, "loaded", 3), (20, 1, "lookup_failed", 0)]
    rows = {r.subscriber_id: r for r in people.read().collect()}
    assert tuple(rows["SUB-000001"]) == known[0] and set(rows) == {f"SUB-00000{i}" for i in range(1, 5)}
    assert tuple(rows["SUB-000002"])[2:] == ("business", "Hilltop", START.date(), False)
    assert tuple(rows["SUB-000003"])[2:] == ("unknown", "unknown", START.date(), True)
    assert {r.subscriber_key for r in wh.facts.read().collect()} == {rows["SUB-000002"].subscriber_key, rows["SUB-000003"].subscriber_key}
    assert run() == [(20, 0, "lookup_failed", 0)]
    assert people.read().count() == 4 and wh.facts.read().count() == 3 and wh.metrics.read().count() == 1


def test_allowance_alerts_do_not_depend_on_batches(spark, scratch):
    dice = random.Random(5)
    rows = []
    for n in range(400):
        ts = datetime(2026, dice.choice([6, 7]), dice.randint(1, 28), tzinfo=timezone.utc)
        name = event_id(dice.randint(1, 300))
        rows.append((name.upper() if n % 3 else name, dice.randint(1, 12), 1, 0, ts, "data", None, None, dice.choice([None, -5, 3, 9]), dice.randint(0, 9), ts))
    best = defaultdict(int)
    for r in rows:
        key = r[1], date(2026, r[4].month, 1), r[0].lower()
        best[key] = max(best[key], max(r[8] or 0, 0) + r[9])
    used = defaultdict(int)
    for (subscriber, month, _), volume in best.items():
        used[subscriber, month] += volume
    want = sorted((f"SUB-{s:06}", m, level) for (s, m), u in used.items() for level in (80, 100) if u * 100 >= level * 130 and s <= 10)
    assert 4 < len(want) < 36

    people = spark.createDataFrame([(i, f"SUB-{i:06}") for i in range(1, 11)], "subscriber_key long, subscriber_id string")
    for name, waves in (("one", [rows]), ("three", [rows[250:], rows[:100], rows[100:250]])):
        alerts = AllowanceAlerts(spark, f"{scratch}/{name}/alerts", people, allowance=130)
        for wave in waves:
            spark.createDataFrame(wave, FACT_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/{name}/source")
            for _ in range(2):  # the second start finds nothing new
                stream_allowance_alerts(spark, f"{scratch}/{name}/source", alerts, f"{scratch}/{name}/checkpoint", files_per_batch=2)
        assert sorted(map(tuple, alerts.read().collect())) == want
    alerts.write(spark.createDataFrame(rows[100:250], FACT_SCHEMA), 2)  # a batch that runs again after a failure
    assert sorted(map(tuple, alerts.read().collect())) == want
