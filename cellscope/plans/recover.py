"""Ways back into clean facts: late events from the quarantine, and repair of broken keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.intervals import DEFAULT_MINUTES
from cellscope.operators import gate, intake
from cellscope.plans.stores import FactStore, utc_now
from cellscope.schemas import FACT_COLUMNS

LATE = "event_ts_outside_run_interval"


def late_events(raw: DataFrame, facts: DataFrame, subscribers: DataFrame, towers: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Events that only failed for lying outside the interval they landed in, and are nowhere else.

    ``raw`` has raw_record, run_start, file_name and line_no. Events of unknown subscribers or
    towers are left out, and so are those that also came in time or are already among ``facts``.
    Of several late lines with one event_id the first to land counts (run_start, then
    file_name, then line_no). Returns fact rows without load_ts, and landed_run_start.
    """
    judged = intake.judge(raw, minutes)
    late = intake.events(judged.where(F.col("reasons") == F.array(F.lit(LATE))), "file_name", "line_no")
    known = gate.resolve_keys(late, subscribers, towers).where("subscriber_key is not null and tower_key is not null")
    row = F.struct(*gate.FACT_KEY_COLUMNS[1:], F.col("run_start").alias("landed_run_start"))
    first = known.groupBy("event_id").agg(F.min_by(row, F.struct("run_start", "file_name", "line_no")).alias("row")).select("event_id", "row.*")
    ids = first.select("event_id")
    # late events are few: look for their ids among all others instead of shuffling those
    present = intake.valid_events(judged).select("event_id").unionByName(facts.select(F.lower("event_id").alias("event_id")))
    return first.join(present.join(ids, "event_id", "left_semi").distinct(), "event_id", "left_anti")


def recover_late_events(raw: DataFrame, store: FactStore, subscribers: DataFrame, towers: DataFrame, load_time=None) -> DataFrame:
    """Add the :func:`late_events` of ``raw`` to the stored facts, each under its own event time; return them.

    Stored facts and the quarantine don't change. Running it again adds nothing.
    """
    found = late_events(raw, store.read(), subscribers, towers).checkpoint(eager=True)
    store.append(found.withColumn("load_ts", F.lit(load_time or utc_now()).cast("timestamp")).select(*FACT_COLUMNS))
    return found


def split_facts(facts: DataFrame, subscribers: DataFrame, towers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts whose keys hold, and those set aside, with a ``reason``: ``orphan`` or ``duplicate``.

    A fact is an orphan if its subscriber or tower has no dimension row. Of facts that share an
    event_id, ignoring case, the one loaded last is kept; on a tie the greatest row by the
    columns from subscriber_key on, nulls lowest. Kept rows have event_id in lower case,
    the others are as they were. Both together have as many rows as ``facts``.
    """
    keys = {key: table.select(key).distinct() for key, table in (("subscriber_key", subscribers), ("tower_key", towers))}
    whole, orphans = facts, []
    for key, known in keys.items():
        # distinct keys are few beside the facts, and unknown ones fewer
        unknown = facts.select(key).distinct().join(known, key, "left_anti")
        no_key = F.col(key).isNull()
        orphans.append(whole.where(no_key).unionByName(whole.join(unknown, key, "left_semi").select(*facts.columns)))
        whole = whole.where(~no_key).join(unknown, key, "left_anti").select(*facts.columns)
    rest = FACT_COLUMNS[1:]
    ranked = F.struct("load_ts", *[F.col(c).alias(f"by_{c}") for c in rest], "event_id")
    best = whole.groupBy(F.lower("event_id").alias("id")).agg(F.max(ranked).alias("best"), F.count("*").alias("n"))
    kept = best.select(F.col("id").alias("event_id"), *[F.col(f"best.by_{c}").alias(c) for c in rest])

    # equal rows are counted, and the kept one is taken off its own count
    repeated = best.where("n > 1").select("id", "best")
    same = whole.withColumn("id", F.lower("event_id")).join(repeated.select("id"), "id", "left_semi").groupBy("id", *FACT_COLUMNS).agg(F.count("*").alias("copies"))
    left = F.col("copies") - F.when(ranked.eqNullSafe(F.col("best")), 1).otherwise(0)
    again = same.join(repeated, "id").withColumn("left", left).where("left > 0").select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "left")).alias("copy"))
    aside = orphans[0].unionByName(orphans[1]).select(*FACT_COLUMNS, F.lit("orphan").alias("reason"))
    return kept, aside.unionByName(again.select(*FACT_COLUMNS, F.lit("duplicate").alias("reason")))


def repair_usage_facts(facts: DataFrame, subscribers: DataFrame, towers: DataFrame, repaired: FactStore, aside: str) -> DataFrame:
    """Write facts whose keys hold to the store ``repaired``, the others as Parquet to ``aside``.

    ``repaired`` must not be the store that ``facts`` are read from. Returns the repaired facts.
    """
    kept, others = split_facts(facts, subscribers, towers)
    others.write.mode("overwrite").parquet(aside)
    repaired.create(kept)
    return repaired.read()
