"""Merging changes into versioned tables: dimensions and load metrics.

Both merges are joins on the key; the result is written as a new version
next to the one being read, never over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.plans.load import upsert_by_key
from cellscope.plans.stores import VersionedTable, utc_now

SUBSCRIBER_ATTRIBUTES = ("plan_type", "city", "activation_date", "is_active")


def latest_versions(updates: DataFrame, natural_key: str, attributes, order_by: str = "updated_at") -> DataFrame:
    """The newest change per id (ties on ``order_by`` pick any one version).

    ``max_by`` is an aggregate, so it combines map-side before the shuffle.
    """
    picked = updates.groupBy(natural_key).agg(F.max_by(F.struct(*attributes), order_by).alias("_v"))
    return picked.select(natural_key, *[F.col(f"_v.{a}").alias(a) for a in attributes])


def ranked_keys(ids: DataFrame, natural_key: str, offset_col) -> DataFrame:
    """Number ``ids`` 1, 2, ... in ``natural_key`` order without a single-task window.

    The ids are range-partitioned and sorted; each partition numbers its own
    rows, and per-partition counts (one small row per partition) give each
    partition its starting offset. The sorted ids are checkpointed first so
    both passes see the same partitioning.
    """
    spark = ids.sparkSession
    ordered = ids.repartitionByRange(natural_key).sortWithinPartitions(natural_key).withColumn(
        "_pid", F.spark_partition_id()
    )
    ordered = ordered.checkpoint(eager=True)
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(natural_key)))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return local.join(F.broadcast(starts.select("_pid", "_before")), "_pid").select(
        *ids.columns, (offset_col + F.col("_before") + F.col("_local")).alias("_rank")
    )


def upsert_dimension(
    current: DataFrame,
    updates: DataFrame,
    natural_key: str = "subscriber_id",
    surrogate_key: str = "subscriber_key",
    attributes=SUBSCRIBER_ATTRIBUTES,
    order_by: str = "updated_at",
) -> DataFrame:
    """Type-1 upsert: known ids keep their key and take the newest attributes; new ids get new keys.

    New keys continue above the current maximum, numbered in id order. Ids
    match exactly (case and white space count). Applying the same updates
    again changes nothing.
    """
    latest = latest_versions(updates, natural_key, attributes, order_by).select(
        natural_key, *[F.col(a).alias(f"_u_{a}") for a in attributes], F.lit(True).alias("_has_u")
    )
    known = current.select(surrogate_key, natural_key, *attributes)
    merged = known.join(latest, natural_key, "full_outer")
    taken = [F.when(F.col("_has_u"), F.col(f"_u_{a}")).otherwise(F.col(a)).alias(a) for a in attributes]
    existing = merged.where(F.col(surrogate_key).isNotNull()).select(surrogate_key, natural_key, *taken)
    new_ids = merged.where(F.col(surrogate_key).isNull()).select(
        natural_key, *[F.col(f"_u_{a}").alias(a) for a in attributes]
    )
    max_key = current.agg(F.coalesce(F.max(surrogate_key), F.lit(0)).alias("m")).scalar()
    fresh = ranked_keys(new_ids, natural_key, max_key).select(
        F.col("_rank").cast("long").alias(surrogate_key), natural_key, *attributes
    )
    return existing.unionByName(fresh)


def upsert_subscribers(store: VersionedTable, updates: DataFrame) -> DataFrame:
    """Merge subscriber changes into the stored dimension as a new version; return it."""
    current = store.read()
    v = store.write_next(upsert_dimension(current, updates))
    return store.read(v)


def upsert_load_metrics(store: VersionedTable, new: DataFrame, load_time=None) -> DataFrame:
    """Upsert per-interval metrics keyed by ``run_start``, stamping ``load_ts``; return the new version."""
    stamped = new.withColumn("load_ts", F.lit(load_time or utc_now()).cast("timestamp"))
    current = store.read()
    v = store.write_next(upsert_by_key(current, stamped.select(*current.columns), "run_start"))
    return store.read(v)


def passing_interval_metrics(gate_rows: DataFrame) -> DataFrame:
    """Metrics rows of the intervals that pass the quality gate, counted as the gate counts them."""
    return gate_rows.where(F.col("passed")).select(
        "run_start",
        "raw_rows",
        "quarantine_rows",
        (F.col("quarantine_rows") / F.col("raw_rows")).alias("quarantine_rate"),
        "fact_rows",
    )
