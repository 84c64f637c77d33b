"""Erasure, mixed landings, late events, key repair and the stored rollup on made-up rows."""

import gzip
import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellscope.operators import gate, intake
from cellscope.operators.star import Star
from cellscope.plans import load as L
from cellscope.plans.erase import Stores, erase_subscribers
from cellscope.plans.recover import recover_late_events, repair_usage_facts
from cellscope.plans.rollup import RollupStore, usage_rollup
from cellscope.plans.stores import FactStore, VersionedTable
from cellscope.schemas import FACT_SCHEMA, SUBSCRIBER_SCHEMA, TOWER_SCHEMA
from cellscope.sources import lake

HOUR = datetime(2026, 7, 13, 5, tzinfo=timezone.utc)


def at(minutes, seconds=0):
    return HOUR + timedelta(minutes=minutes, seconds=seconds)


def event_id(n):
    return str(uuid.UUID(int=n << 80 | 0x4 << 76 | 0x8 << 60 | n))


def line(n, minutes, subscriber=1, tower=1):
    fields = {"event_id": event_id(n), "subscriber_id": f"SUB-{subscriber:06}", "cell_tower_id": f"TWR-{tower:04}"}
    return json.dumps(fields | {"event_type": "sms", "event_ts": f"{at(minutes):%Y-%m-%dT%H:%M:%SZ}", "sms_count": 1})


def fact(n, minutes, subscriber=1, tower=1, sms=1, loaded=0, name=None):
    ts = at(minutes)
    return (name or event_id(n), subscriber, tower, int(f"{ts:%Y%m%d}"), ts, "sms", None, sms, None, None, at(loaded))


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(i, f"SUB-{i:06}", "prepaid", "Lakeside", HOUR.date(), True) for i in (1, 2, 3)], SUBSCRIBER_SCHEMA)


@pytest.fixture(scope="module")
def towers(spark):
    return spark.createDataFrame([(1, "TWR-0001", "North", 1.0, 2.0), (2, "TWR-0002", "South", 1.0, 2.0)], TOWER_SCHEMA)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=repr)


def contents(root):
    """The text of all text files below a folder, whatever reads them."""
    return "".join(gzip.open(p, "rt").read() if p.suffix == ".gz" else p.read_text() for p in Path(root).rglob("part-*"))


def test_erased_subscribers_leave_no_trace(spark, people, scratch):
    lines = [
        (line(1, 0, 1), at(0)), (line(2, 0, 2), at(0)), (line(2, 0, 2), at(0)), ("xsub-0000019 \r bad", at(0)), ("SUB-000002 SUB-000003", at(0)),
        ("SUB-000003 and sub-000001", at(10)), (line(3, 20, 3), at(20)), ("SUB-00001", at(20)), ("", at(30)),
    ]
    raw = spark.createDataFrame(lines, "raw_record string, run_start timestamp")
    stores = Stores(f"{scratch}/raw", f"{scratch}/bad", FactStore(spark, f"{scratch}/facts"), VersionedTable(spark, f"{scratch}/people", SUBSCRIBER_SCHEMA), VersionedTable(spark, f"{scratch}/changes", SUBSCRIBER_SCHEMA))
    lake.land_raw(raw, stores.raw_root)
    lake.write_quarantine(intake.quarantine_usage_records(raw), stores.quarantine_root)
    stores.facts.create(spark.createDataFrame([fact(1, 0, 1), fact(2, 0, 2), fact(3, 15, 1)], FACT_SCHEMA))
    stores.subscribers.write_next(people.where("subscriber_key < 2"))
    stores.subscribers.write_next(people)
    stores.updates.write_next(people.where("subscriber_key > 1"))
    ids = spark.createDataFrame([("Sub-000001",), ("SUB-00000",), ("SUB-0000022",), (None,)], "id string")

    assert rows(erase_subscribers(ids, stores)) == [("facts", 3, 2), ("quarantine", 5, 2), ("raw", 9, 3), ("subscriber_updates", 2, 0), ("subscribers", 3, 1)]
    gone = (0, 3, 5)
    assert rows(lake.read_raw(spark, stores.raw_root), "raw_record") == sorted([(x[0],) for i, x in enumerate(lines) if i not in gone], key=repr)
    assert rows(stores.facts.read(), "event_id") == [(event_id(2),)]
    assert rows(stores.subscribers.read(), "subscriber_key") == [(2,), (3,)]
    assert rows(stores.subscribers.read(1)) == []
    for root in (stores.raw_root, stores.quarantine_root):
        assert "SUB-000002" in contents(root) and "SUB-000001" not in contents(root).upper()
    assert all(r[2] == 0 for r in rows(erase_subscribers(ids, stores)))


def test_landed_lines_keep_carriage_returns(spark, scratch):
    lines = [("a\rb", at(0)), ("c\r", at(0)), ("", at(10))]
    lake.land_raw(spark.createDataFrame(lines, "raw_record string, run_start timestamp"), scratch)
    assert rows(lake.read_raw(spark, scratch), "raw_record") == [("",), ("a\rb",), ("c\r",)]
    assert lake.read_raw_interval(spark, scratch, at(0)).count() == 2


def test_mixed_files_load_each_hour_once(spark, people, towers, scratch):
    wh = L.Warehouse.at(spark, scratch, people, towers)
    old = [fact(90, 5), fact(91, 55), fact(92, 65), fact(93, 125)]
    wh.facts.create(spark.createDataFrame(old, FACT_SCHEMA))
    files = [
        (line(1, 3), at(0), 60), (line(2, 44), at(0), 60), (line(3, 31), at(30), 10),
        (line(4, 29), at(30), 10),  # outside its own ten-minute file
        (line(5, 60), at(60), 60), (line(5, 95), at(90), 10),  # one event in two files
        (line(6, 185, 9), at(180), 10),  # unknown subscriber
    ]
    given = spark.createDataFrame(files, "raw_record string, run_start timestamp, minutes int")
    want = [("duplicate_ids", 2, 0, 0, 0), ("loaded", 4, 1, 3, 2), ("lookup_failed", 1, 0, 0, 0)]
    columns = ("status", "raw_rows", "quarantine_rows", "fact_rows", "deleted_rows")
    assert rows(L.load_mixed(given, HOUR, at(240), wh, max_rate=0.5), *columns) == want
    stored = rows(wh.facts.read(), "event_id")
    assert stored == sorted((event_id(n),) for n in (1, 2, 3, 92, 93))
    assert wh.metrics.read().count() == 0
    assert rows(lake.read_quarantine(spark, wh.quarantine_root), "raw_record") == [(line(4, 29),)]
    assert rows(L.load_mixed(given, HOUR, at(240), wh, max_rate=0.5), *columns)[1] == ("loaded", 4, 1, 3, 3)
    assert rows(wh.facts.read(), "event_id") == stored
    with pytest.raises(ValueError):
        L.load_mixed(given.withColumn("minutes", F.lit(60)), HOUR, at(240), wh)


def test_counts_come_from_lines_judged_before(spark, people, towers, scratch, monkeypatch):
    wh = L.Warehouse.at(spark, scratch, people, towers)
    wh.facts.create(spark.createDataFrame([fact(90, 5)], FACT_SCHEMA))
    given = spark.createDataFrame([(line(n, 3), at(0), 60) for n in range(1, 9)], "raw_record string, run_start timestamp, minutes int")
    kind, cached = type(given), []
    collect = kind.collect

    def spy(df):
        if "misses" in df.columns:
            cached.extend((i.numCachedPartitions(), i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return collect(df)

    spark.catalog.clearCache()
    monkeypatch.setattr(kind, "collect", spy)
    assert rows(L.load_mixed(given, HOUR, at(60), wh), "status", "fact_rows") == [("loaded", 8)]
    assert cached and all(held == parts for held, parts in cached)


def test_late_events_come_back_once(spark, people, towers, scratch):
    raw = [
        (line(1, 5), at(20), "b", 1), (line(1, 6), at(20), "a", 2), (line(1, 7), at(20), "a", 3), (line(1, 8), at(30), "a", 1),
        (line(2, 5), at(10), "a", 1), (line(2, 15), at(10), "a", 2),  # also came in time
        (line(3, 5), at(10), "a", 3),  # already a fact
        (line(4, 5, 9), at(10), "a", 4), (line(5, 5, 1, 9), at(10), "a", 5),  # unknown ids
        (line(6, 5).replace('"sms_count": 1', '"sms_count": 0'), at(10), "a", 6),  # another fault too
    ]
    lines = spark.createDataFrame(raw, "raw_record string, run_start timestamp, file_name string, line_no int")
    store = FactStore(spark, f"{scratch}/facts")
    store.create(spark.createDataFrame([fact(3, 5, name=event_id(3).upper())], FACT_SCHEMA))
    found = recover_late_events(lines, store, people, towers)
    assert rows(found, "event_id", F.unix_seconds("event_ts"), F.unix_seconds("landed_run_start")) == [(event_id(1), int(at(6).timestamp()), int(at(20).timestamp()))]
    assert rows(store.read(), "event_id") == sorted([(event_id(1),), (event_id(3).upper(),)])
    assert recover_late_events(lines, store, people, towers).count() == 0
    assert store.read().count() == 2


def test_repair_keeps_the_last_loaded_and_loses_no_row(spark, people, towers, scratch):
    facts = [
        fact(1, 0, loaded=1), fact(1, 0, loaded=3, sms=2), fact(1, 0, loaded=3, sms=None), fact(1, 0, loaded=3, sms=2, name=event_id(1).upper()),
        fact(2, 0), fact(2, 0), fact(2, 0), fact(3, 0), fact(4, 0, 9), fact(4, 0, 2), fact(5, 0, 1, 9), fact(6, 0, 9, 9), fact(7, 0, None),
    ]
    given, store = spark.createDataFrame(facts, FACT_SCHEMA), FactStore(spark, f"{scratch}/new")
    got = repair_usage_facts(given, people, towers, store, f"{scratch}/aside")
    assert rows(got, "event_id", "subscriber_key", "sms_count") == sorted([(event_id(1), 1, 2), (event_id(2), 1, 1), (event_id(3), 1, 1), (event_id(4), 2, 1)])
    aside = spark.read.parquet(f"{scratch}/aside")
    assert {r.reason: r["count"] for r in aside.groupBy("reason").count().collect()} == {"orphan": 4, "duplicate": 5}
    audit = {r.rule: r.violations for r in gate.audit_warehouse_keys(got, people, towers).collect()}
    assert audit["duplicate_event_id"] == audit["orphan_subscriber_key"] == audit["orphan_tower_key"] == 0
    again = repair_usage_facts(got, people, towers, FactStore(spark, f"{scratch}/newer"), f"{scratch}/none")
    assert rows(again) == rows(got) and spark.read.parquet(f"{scratch}/none").count() == 0


def test_refresh_redoes_only_touched_hours(spark, people, towers, scratch):
    facts = spark.createDataFrame([fact(1, 0, loaded=1), fact(2, 5, 2, 2, loaded=1), fact(3, 70, loaded=80), fact(4, 6, loaded=200, sms=7), fact(5, 130, 9, loaded=201)], FACT_SCHEMA)
    since, store = at(200), RollupStore(spark, f"{scratch}/rollup")
    store.build(Star(facts.where(F.col("load_ts") < F.lit(since)), people, towers))
    before = {p.parent.name: p.name for p in Path(scratch).rglob("part-*.parquet")}
    assert len(store.refresh(Star(facts, people, towers), since)) == 2
    assert rows(store.read()) == rows(usage_rollup(Star(facts, people, towers)))
    assert rows(store.read(), "region", "event_count", "total_sms") == [("North", 1, 1), ("North", 2, 8), ("South", 1, 1)]
    after = {p.parent.name: p.name for p in Path(scratch).rglob("part-*.parquet")}
    assert after["hour=06"] == before["hour=06"] and after["hour=05"] != before["hour=05"]
    assert store.refresh(Star(facts, people, towers), at(999)) == []
