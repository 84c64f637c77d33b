"""The usage star schema: facts with their subscriber and tower dimensions.

Reports never join the full fact table to wide dimension rows when they can
avoid it. Tower membership (and the tower part of a selection) is a semi join
of the events with the tower keys -- a small, fixed-size dimension that
adaptive execution broadcasts after measuring it. The events are then reduced
to cells of one subscriber and the report's keys with map-side partial
aggregation, which also flattens hot keys such as one subscriber with a large
share of all traffic, and only the cells meet the subscriber dimension, whose
size grows with the data. Attributes are attached after the final aggregate.

A fact belongs to the star only when both its subscriber and its tower have a
dimension row; the keys of both dimensions are unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.operators.selection import ALL, Selection
from cellscope.sources.tables import read_table

WIDE_COLUMNS = (
    "event_id",
    "event_ts",
    "event_type",
    "duration_sec",
    "sms_count",
    "bytes_up",
    "bytes_down",
    "subscriber_id",
    "plan_type",
    "city",
    "cell_tower_id",
    "region",
)


@dataclass(frozen=True)
class Star:
    facts: DataFrame
    subscribers: DataFrame
    towers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(
            read_table(spark, folder, "usage_facts"),
            read_table(spark, folder, "subscribers"),
            read_table(spark, folder, "towers"),
        )

    @classmethod
    def from_store(cls, store, subscribers: DataFrame, towers: DataFrame) -> "Star":
        """The star over an interval-partitioned fact store (``plans.stores.FactStore``).

        Its ``ts_date`` folder column stays visible, so date selections prune
        folders as well as row groups.
        """
        return cls(store.read_all(), subscribers, towers)

    def _facts(self, sel: Selection) -> DataFrame:
        return self.dated_facts(sel).where(sel.list_predicate(["event_type"]))

    def dated_facts(self, sel: Selection) -> DataFrame:
        """Facts in the selection's dates only (no other filter), pruning date folders when stored by interval."""
        facts = self.facts.where(sel.date_predicate("event_ts"))
        if "ts_date" in self.facts.columns:
            if sel.date_from is not None:
                facts = facts.where(F.col("ts_date") >= sel.date_from.isoformat())
            if sel.date_to is not None:
                facts = facts.where(F.col("ts_date") <= sel.date_to.isoformat())
        return facts

    def check(self, sel: Selection) -> Selection:
        """Reject cities the subscriber dimension does not know.

        The other fields have closed domains or id formats and are checked when
        the selection is built; cities come from the data, so this runs one
        small distinct query over the subscriber dimension.
        """
        if sel.city:
            known = {r.city for r in self.subscribers.select("city").distinct().collect()}
            unknown = [c for c in sel.city if c not in known]
            if unknown:
                raise ValueError(f"unknown city values: {unknown}")
        return sel

    # -- row sets ---------------------------------------------------------
    def selected_subscribers(self, sel: Selection = ALL) -> DataFrame:
        self.check(sel)
        return self.subscribers.where(sel.subscriber_predicate())

    def selected_towers(self, sel: Selection = ALL) -> DataFrame:
        return self.towers.where(sel.tower_predicate())

    def selected_facts(self, sel: Selection = ALL) -> DataFrame:
        """Fact rows of the star under ``sel``, fact columns only.

        Equal to the inner star join restricted to fact columns, since both
        dimension keys are unique.
        """
        facts = self._facts(sel)
        subs = self.selected_subscribers(sel).select("subscriber_key")
        towers = self.selected_towers(sel).select("tower_key")
        return facts.join(subs, "subscriber_key", "left_semi").join(towers, "tower_key", "left_semi")

    def wide(self, sel: Selection = ALL) -> DataFrame:
        """The star join with subscriber and tower attributes, one row per fact."""
        subs = self.selected_subscribers(sel).select("subscriber_key", "subscriber_id", "plan_type", "city")
        towers = self.selected_towers(sel).select("tower_key", "cell_tower_id", "region")
        return (
            self._facts(sel)
            .join(subs, "subscriber_key")
            .join(towers, "tower_key")
            .select(*WIDE_COLUMNS)
        )

    def events(self, sel: Selection = ALL) -> DataFrame:
        """Each selected event with its ``events`` (1), ``bytes``, ``duration`` and ``sms``.

        Without a list of subscribers, plans or cities, only events of unknown
        subscribers have to go. Their few keys are found among the distinct
        keys, so the events themselves are not shuffled.
        """
        facts = self._facts(sel).join(self.selected_towers(sel).select("tower_key"), "tower_key", "left_semi")
        known = self.selected_subscribers(sel).select("subscriber_key")
        if sel.filters_subscribers():
            facts = facts.join(known, "subscriber_key", "left_semi")
        else:
            orphans = self._facts(sel).select("subscriber_key").distinct().join(known, "subscriber_key", "left_anti")
            facts = facts.join(orphans, "subscriber_key", "left_anti")
        return facts.withColumns({"events": F.lit(1).cast("long"), "bytes": M.total_bytes(), "duration": F.coalesce(F.col("duration_sec").cast("long"), F.lit(0)), "sms": F.coalesce(F.col("sms_count").cast("long"), F.lit(0))})

    # -- pre-aggregates ---------------------------------------------------
    def by_keys(self, sel: Selection, *keys, extra=()) -> DataFrame:
        """Selected usage reduced to cells of one subscriber and the given ``keys``.

        Columns: ``subscriber_key``, the keys, ``events``, ``bytes``,
        ``duration``, ``sms`` and any ``extra`` aggregates. Tower membership
        is checked per event against the tower keys (a small, fixed-size
        dimension); subscriber membership only after the events have been
        reduced to cells, so the join with a large subscriber dimension sees
        cells instead of events, and a hot subscriber's events are combined
        map-side before any shuffle. Reports re-aggregate the cells to their
        own grain; distinct subscribers are the distinct ``subscriber_key``
        values of the cells.
        """
        towers = self.selected_towers(sel).select("tower_key")
        facts = self._facts(sel).join(towers, "tower_key", "left_semi")
        cells = facts.groupBy("subscriber_key", *keys).agg(*M.usage_sums(), *extra)
        subs = self.selected_subscribers(sel).select("subscriber_key")
        # An inner join on the dimension's unique key keeps exactly the cells a
        # semi join would, and unlike a semi join the optimizer does not push
        # it back below the aggregate to the event grain.
        return cells.join(subs, "subscriber_key")

    def flagged_cells(self, selections: dict, *keys) -> DataFrame:
        """Cells for several selections in one pass, with a boolean ``in_<name>`` per selection.

        Events in any of the selections are read once; each cell records which
        selections it belongs to, so reports compare selections with
        conditional aggregates instead of one scan per selection. A cell can
        belong to several selections.
        """
        names = list(selections)
        for sel in selections.values():
            self.check(sel)
        any_fact = F.lit(False)
        for sel in selections.values():
            any_fact = any_fact | sel.fact_predicate()
        towers = self.towers.select(
            "tower_key", *[selections[n].tower_predicate().alias(f"_t_{n}") for n in names]
        )
        facts = self.facts.where(any_fact).join(towers, "tower_key")
        flags = [(F.col(f"_t_{n}") & selections[n].fact_predicate()).alias(f"_f_{n}") for n in names]
        cells = facts.groupBy("subscriber_key", *keys, *flags).agg(*M.usage_sums())
        subs = self.subscribers.select(
            "subscriber_key", *[selections[n].subscriber_predicate().alias(f"_s_{n}") for n in names]
        )
        joined = cells.join(subs, "subscriber_key")
        keep = [c for c in cells.columns if not c.startswith("_f_")]
        return joined.select(*keep, *[(F.col(f"_f_{n}") & F.col(f"_s_{n}")).alias(f"in_{n}") for n in names])

    def cells(self, sel: Selection = ALL) -> DataFrame:
        """Usage by subscriber, tower and event type, with the dimension attributes.

        The grain of every exploration report: at most one row per subscriber,
        tower and service instead of one per event, with ``subscriber_key``
        kept so distinct subscriber counts stay exact.
        """
        base = self.by_keys(sel, "tower_key", "event_type")
        subs = self.subscribers.select("subscriber_key", "subscriber_id", "plan_type", "city")
        towers = self.towers.select("tower_key", "cell_tower_id", "region")
        return base.join(subs, "subscriber_key").join(towers, "tower_key")


def usage_wide_view(star: Star, sel: Selection = ALL) -> DataFrame:
    """Materialise the star join under ``sel``: facts with their dimension attributes."""
    return star.wide(sel)


USAGE_WIDE_VIEW_SQL = """
SELECT f.event_id, timezone('UTC', f.event_ts) AS event_ts, f.event_type, f.duration_sec, f.sms_count, f.bytes_up,
       f.bytes_down, s.subscriber_id, s.plan_type, s.city, t.cell_tower_id, t.region
FROM usage_facts f
JOIN subscribers s ON s.subscriber_key = f.subscriber_key
JOIN towers t ON t.tower_key = f.tower_key
"""
