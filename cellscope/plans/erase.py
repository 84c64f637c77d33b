"""Erasing subscribers from every store, as a privacy request demands.

Ids stand in the free text of raw and quarantined lines. They are taken out of the text
once and looked up by joins, so the work doesn't grow with lines times ids. Only intervals and
versions that hold an erased row are written again, without it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.intervals import UTC
from cellscope.plans.stores import FactStore, VersionedTable
from cellscope.sources import lake

ID_IN_TEXT = "(?i)SUB-[0-9]{6}"
RESULT_SCHEMA = "store string, rows_before long, rows_erased long"


@dataclass(frozen=True)
class Stores:
    """Every place that holds data of a subscriber."""

    raw_root: str
    quarantine_root: str
    facts: FactStore
    subscribers: VersionedTable
    updates: VersionedTable


def _ids(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(ID_IN_TEXT), F.lit(0)), F.upper))


def mentioning(lines: DataFrame, ids: DataFrame, text: str = "raw_record") -> tuple[DataFrame, DataFrame]:
    """Split lines into those whose text holds one of ``ids`` (id, upper case, distinct) and the rest.

    Nearly all lines hold one id at most and meet the ids by it. Lines with several are
    told apart by a digest of their text.
    """
    found = lines.withColumn("_ids", _ids(F.col(text)))
    one = found.where(F.size("_ids") <= 1).withColumn("id", F.get("_ids", F.lit(0)))
    many = found.where(F.size("_ids") > 1).withColumn("_digest", F.sha2(text, 256))
    hit = many.select("_digest", F.explode("_ids").alias("id")).join(ids, "id", "left_semi").select("_digest").distinct()

    def split(how: str) -> DataFrame:
        return one.join(ids, "id", how).select(*lines.columns).unionByName(many.join(hit, "_digest", how).select(*lines.columns))

    return split("left_semi"), split("left_anti")


def _touched(lines: DataFrame, gone: DataFrame) -> tuple[int, int, dict]:
    """Rows before, rows erased, and for each interval with erased rows whether any are left."""
    counts = lines.groupBy("run_start").agg(F.count("*").alias("n")).join(gone.groupBy("run_start").agg(F.count("*").alias("gone")), "run_start", "left")
    rows = counts.select(F.unix_seconds("run_start").alias("second"), "n", "gone").collect()  # one row for each interval
    touched = {datetime.fromtimestamp(r.second, UTC): r.gone < r.n for r in rows if r.gone}
    return sum(r.n for r in rows), sum(r.gone or 0 for r in rows), touched


def erase_subscribers(ids: DataFrame, stores: Stores) -> DataFrame:
    """Erase all data of the subscribers named in the first column of ``ids``.

    Ids count without regard to ASCII case, and only if they have the form of a
    subscriber id. A raw or quarantined line goes if its text holds an id anywhere. Old versions
    of the dimension lose the rows too. Running it again erases nothing. Returns one row
    for each store: store, rows_before, rows_erased.
    """
    spark = ids.sparkSession
    name = F.col(ids.columns[0])
    listed = ids.select(F.upper(name).alias("id")).where(name.rlike(r"\A(?i)SUB-[0-9]{6}\z")).distinct().checkpoint(eager=True)
    results = []

    raw = lake.read_raw(spark, stores.raw_root)
    before, erased, touched = _touched(raw, mentioning(raw, listed)[0])
    if left := [s for s, rest in touched.items() if rest]:
        lake.land_raw(mentioning(lake.read_intervals(spark, stores.raw_root, left), listed)[1], stores.raw_root)
    lake.clear_intervals(spark, stores.raw_root, [s for s, rest in touched.items() if not rest])
    results.append(("raw", before, erased))

    held = lake.read_quarantine(spark, stores.quarantine_root)
    bad = held.withColumn("run_start", F.to_timestamp("run_start_utc", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    before, erased, touched = _touched(bad, mentioning(bad, listed)[0])
    if touched:
        starts = [f"{s:%Y-%m-%dT%H:%M:%SZ}" for s in touched]
        rest = mentioning(held.where(F.col("run_start_utc").isin(starts)), listed)[1]
        lake.write_quarantine(rest, stores.quarantine_root, [s for s, rest in touched.items() if not rest])
    results.append(("quarantine", before, erased))

    # facts go before the dimension, which is needed to find their keys
    people = stores.subscribers.read_versions().select("subscriber_key", "subscriber_id", F.upper("subscriber_id").alias("id")).join(listed, "id", "left_semi")
    keys, names = people.select("subscriber_key").distinct().checkpoint(eager=True), people.select("subscriber_id").distinct().checkpoint(eager=True)
    results.append(("facts", *stores.facts.erase(keys)))
    results.append(("subscribers", *stores.subscribers.erase(names)))
    changed = stores.updates.read_versions().select("subscriber_id", F.upper("subscriber_id").alias("id")).join(listed, "id", "left_semi")
    results.append(("subscriber_updates", *stores.updates.erase(changed.select("subscriber_id").distinct().checkpoint(eager=True))))
    return spark.createDataFrame(results, RESULT_SCHEMA)
