"""Bring in intervals whose load stopped at unknown subscribers, by adding those subscribers first."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.intervals import UTC
from cellscope.operators import gate, intake
from cellscope.plans.load import Warehouse, load_intervals
from cellscope.plans.stores import VersionedTable
from cellscope.plans.upserts import SUBSCRIBER_ATTRIBUTES, latest_versions, upsert_dimension
from cellscope.schemas import LOAD_RESULT_SCHEMA


def blocked_intervals(raw: DataFrame, subscribers: DataFrame, towers: DataFrame) -> DataFrame:
    """The run_start of each interval whose load fails for an unknown subscriber or tower.

    Intervals that repeat an event_id fail for that reason before, so they aren't among them.
    """
    valid = intake.typed_valid_events(raw.select("raw_record", "run_start"))
    unknown = F.col("subscriber_key").isNull() | F.col("tower_key").isNull()
    missed = gate.resolve_keys(valid.select("run_start", "event_ts", "subscriber_id", "cell_tower_id"), subscribers, towers)
    missed = missed.where(unknown).select("run_start").distinct()
    ids = valid.join(missed, "run_start", "left_semi").groupBy("run_start", "event_id").count()
    return ids.groupBy("run_start").agg(F.max("count").alias("most")).where("most = 1").select("run_start")


def unknown_subscribers(events: DataFrame, subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """A row of attributes for each subscriber_id in ``events`` that ``subscribers`` lacks.

    They come from its newest update. An id without one gets an unknown plan and city, and is
    active since the day of its first event.
    """
    met = events.groupBy("subscriber_id").agg(F.min("event_ts").alias("updated_at"))
    new = met.join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti")
    told = latest_versions(updates.join(new.select("subscriber_id"), "subscriber_id", "left_semi"), "subscriber_id", SUBSCRIBER_ATTRIBUTES)
    made_up = {"plan_type": F.lit("unknown"), "city": F.lit("unknown"), "activation_date": F.to_date("updated_at"), "is_active": F.lit(True)}
    own = told.select("subscriber_id", F.struct(*SUBSCRIBER_ATTRIBUTES).alias("told"))
    taken = [F.when(F.col("told").isNull(), made_up[a]).otherwise(F.col("told")[a]).alias(a) for a in SUBSCRIBER_ATTRIBUTES]
    return new.join(own, "subscriber_id", "left").select("subscriber_id", *taken, "updated_at")


def unblock_failed_loads(raw: DataFrame, people: VersionedTable, updates: DataFrame, wh: Warehouse, load_time=None) -> DataFrame:
    """Add the unknown subscribers of blocked intervals to ``people`` and load these intervals again.

    Known subscribers keep their rows and keys. An interval with an unknown tower stays as it is,
    since no event tells where a tower stands. Returns the load result of each blocked interval with
    new_subscribers, the added ones among its events. Running it again adds nothing.
    """
    rest = [f.name for f in LOAD_RESULT_SCHEMA if f.name != "run_start"]
    current = people.read()
    starts = [r.s for r in blocked_intervals(raw, current, wh.towers).select(F.unix_seconds("run_start").alias("s")).collect()]
    if not starts:
        loaded = raw.sparkSession.createDataFrame([], LOAD_RESULT_SCHEMA)
        return loaded.select("run_start", F.lit(0).cast("long").alias("new_subscribers"), *rest)
    lines = raw.where(F.unix_seconds("run_start").isin(starts))
    events = intake.typed_valid_events(lines.select("raw_record", "run_start"))
    new = unknown_subscribers(events, current, updates).checkpoint(eager=True)
    if not new.isEmpty():
        people.write_next(upsert_dimension(current, new))
    loaded = load_intervals(lines, [datetime.fromtimestamp(s, UTC) for s in starts], replace(wh, subscribers=people.read()), load_time=load_time)
    added = events.join(new.select("subscriber_id"), "subscriber_id", "left_semi").select("run_start", "subscriber_id").distinct()
    counts = added.groupBy("run_start").agg(F.count("*").alias("new_subscribers"))
    return loaded.join(counts, "run_start", "left").select("run_start", F.coalesce("new_subscribers", F.lit(0).cast("long")).alias("new_subscribers"), *rest)
