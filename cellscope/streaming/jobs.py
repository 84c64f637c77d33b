"""Streaming jobs: interval metrics, hourly traffic, alert transitions and ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.functions.intervals import UTC, parse_start
from cellscope.operators import explore, intake
from cellscope.plans.load import Warehouse, load_intervals
from cellscope.schemas import FACT_SCHEMA, USAGE_RAW_SCHEMA
from cellscope.sources import lake


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class BatchSink:
    """Output written per micro-batch under ``root/batch_id=N``; replays overwrite their own batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def all(self, spark: SparkSession, schema) -> DataFrame:
        from pyspark.sql import types as T

        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(self.root)

    def latest_per_key(self, spark: SparkSession, schema, keys) -> DataFrame:
        """The newest row of every key across batches."""
        rows = self.all(spark, schema)
        values = [c for c in schema.fieldNames() if c not in keys]
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def last_batch(self, spark: SparkSession, schema) -> DataFrame:
        rows = self.all(spark, schema)
        newest = rows.agg(F.max("batch_id")).scalar()
        return rows.where(F.col("batch_id") == newest).drop("batch_id")


def _run(query_builder, checkpoint: str, available_now: bool = True, processing_time: str = "10 minutes"):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


# -- per-interval raw metrics ------------------------------------------------

def interval_metric_counts(lines: DataFrame) -> DataFrame:
    judged = intake.judge(lines)
    return judged.groupBy("run_start").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if("valid").alias("valid_rows")
    )


def stream_interval_metrics(
    spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = None, available_now=True
):
    """Keep per-interval raw and valid counts up to date as raw line files arrive.

    A streaming aggregation keyed by ``run_start`` holds the counts in the
    state store; each batch emits the intervals it changed.
    """
    counts = interval_metric_counts(_source(spark, source, USAGE_RAW_SCHEMA, files_per_batch))
    out = BatchSink(sink)
    builder = counts.writeStream.outputMode("update").foreachBatch(out.write)
    return _run(builder, checkpoint, available_now)


def interval_metrics_result(spark: SparkSession, sink: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("run_start", T.TimestampType()), T.StructField("raw_rows", T.LongType()), T.StructField("valid_rows", T.LongType())]
    )
    latest = BatchSink(sink).latest_per_key(spark, schema, ["run_start"])
    return latest.select(
        "run_start",
        "raw_rows",
        "valid_rows",
        (F.col("raw_rows") - F.col("valid_rows")).alias("quarantine_rows"),
        ((F.col("raw_rows") - F.col("valid_rows")) / F.col("raw_rows")).alias("quarantine_rate"),
    )


# -- hourly traffic trend ----------------------------------------------------

def _star_facts(facts: DataFrame, subscribers: DataFrame, towers: DataFrame) -> DataFrame:
    """Facts that have both dimension rows (stream-static joins on the keys only)."""
    return facts.join(subscribers.select("subscriber_key"), "subscriber_key").join(towers.select("tower_key"), "tower_key")


def stream_traffic_trend(
    spark: SparkSession,
    source: str,
    subscribers: DataFrame,
    towers: DataFrame,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now=True,
):
    """Keep the hourly trend by event type current as fact files arrive, late rows included."""
    facts = _star_facts(_source(spark, source, FACT_SCHEMA, files_per_batch), subscribers, towers)
    trend = facts.groupBy(F.date_trunc("hour", "event_ts").alias("hour_utc"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    out = BatchSink(sink)
    return _run(trend.writeStream.outputMode("update").foreachBatch(out.write), checkpoint, available_now)


def traffic_trend_result(spark: SparkSession, sink: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("hour_utc", T.TimestampType()), T.StructField("event_type", T.StringType()), T.StructField("event_count", T.LongType())]
    )
    return BatchSink(sink).latest_per_key(spark, schema, ["hour_utc", "event_type"])


# -- alert transitions -------------------------------------------------------

def stream_alert_transitions(
    spark: SparkSession,
    source: str,
    subscribers: DataFrame,
    towers: DataFrame,
    load_metrics: DataFrame,
    rules: DataFrame,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now=True,
):
    """Evaluate alert rules on hourly KPIs as fact files arrive.

    Usage per hour and tower is a streaming aggregation (update mode: each
    batch emits the full current values of the cells it changed). A batch
    appends those cells under their day's folder, one file a day, re-reads only
    the hours it touched to rebuild their hourly readings, appends the readings, and
    re-evaluates every rule over the hourly series (one row per hour). Each
    rule's triggered state therefore carries across batches, late rows that
    change an earlier hour are honoured, and a batch's cost follows the
    hours it touched, not the stream's age. A replayed batch appends
    identical rows again, which the newest-value reads ignore.
    """
    facts = _star_facts(_source(spark, source, FACT_SCHEMA, files_per_batch), subscribers, towers)
    cells = facts.groupBy(F.date_trunc("hour", "event_ts").alias("reading_hour"), "tower_key").agg(*M.usage_sums())
    root = sink.rstrip("/")
    cells_root, readings_root = f"{root}/cells", f"{root}/readings"
    result_sink = BatchSink(f"{root}/transitions")

    def newest(df: DataFrame, keys) -> DataFrame:
        values = [c for c in df.columns if c not in (*keys, "batch_id", "day")]
        picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()  # used twice; do not run the batch's aggregation again
        try:
            hours = [r.h for r in updates.select(F.unix_seconds("reading_hour").alias("h")).distinct().collect()]
            if hours:
                day = F.date_format("reading_hour", "yyyyMMdd")
                cells = updates.withColumn("batch_id", F.lit(batch_id)).withColumn("day", day)
                cells.repartition("day").write.mode("append").partitionBy("day").parquet(cells_root)
        finally:
            updates.unpersist()
        if not hours:
            return
        days = sorted({f"{datetime.fromtimestamp(h, UTC):%Y%m%d}" for h in hours})
        changed = spark.read.option("basePath", cells_root).parquet(*(f"{cells_root}/day={d}" for d in days))
        changed = changed.where(F.unix_seconds("reading_hour").isin(hours))
        current = newest(changed, ["reading_hour", "tower_key"])
        hourly = current.groupBy("reading_hour").agg(*M.resum(), F.count(F.lit(1)).alias("active_towers"))
        hourly.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(readings_root)
        series = newest(spark.read.parquet(readings_root), ["reading_hour"])
        readings = explore.readings_from_hourly(series, load_metrics, subscribers)
        result_sink.write(explore.transitions(readings, rules), batch_id)

    return _run(cells.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def alert_transitions_result(spark: SparkSession, sink: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("rule_id", T.LongType()),
            T.StructField("reading_hour", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("triggered", T.BooleanType()),
            T.StructField("fired", T.BooleanType()),
        ]
    )
    return BatchSink(f"{sink.rstrip('/')}/transitions").last_batch(spark, schema)


# -- ingestion ---------------------------------------------------------------

def stream_usage_ingest(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now=True,
    max_rate: float = 0.05,
    layout: str = "parquet",
):
    """Load intervals as raw line files arrive, reloading each touched interval in full.

    ``layout`` is ``"lake"`` for gzip text under ``date=/hour=/minute=``
    folders (each touched interval is re-read from its own folder), or
    ``"parquet"`` for files of ``usage_raw`` rows with their ``run_start``.
    A micro-batch only names the intervals it touched; each is then loaded
    from every line landed for it so far, so an interval whose files span
    several batches ends up loaded from all of them. Reloads replace, so
    replays add no duplicates.
    """
    if layout == "lake":
        stream = lake.stream_lines(spark, source, files_per_batch)

        def landed(starts):
            return lake.read_intervals(spark, source, starts)

    elif layout == "parquet":
        stream = _source(spark, source, USAGE_RAW_SCHEMA, files_per_batch)

        def landed(starts):
            return spark.read.schema(USAGE_RAW_SCHEMA).parquet(source)

    else:
        raise ValueError("layout must be lake or parquet")
    out = BatchSink(sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamps = batch.select(F.date_format("run_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("t")).distinct()
        starts = [parse_start(r.t) for r in stamps.collect()]
        if not starts:
            return
        result = load_intervals(landed(starts), starts, wh, max_rate, report_missing=False)
        out.write(result, batch_id)

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


def ingest_result(spark: SparkSession, sink: str) -> DataFrame:
    from cellscope.schemas import LOAD_RESULT_SCHEMA

    latest = BatchSink(sink).latest_per_key(spark, LOAD_RESULT_SCHEMA, ["run_start"])
    return latest.select("run_start", "status", "raw_rows", "quarantine_rows", "quarantine_rate", "fact_rows")
