"""A stored hourly rollup of usage that is kept up to date by redoing the hours new loads touched."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions import measures as M
from cellscope.operators.sqltext import BYTES, SUM_DURATION, WIDE
from cellscope.operators.star import Star
from cellscope.sources.parallel import run_all

KEYS = ("hour_utc", "region", "plan_type", "city", "event_type")
SCHEMA = (
    "hour_utc timestamp, region string, plan_type string, city string, event_type string, "
    "event_count long, total_bytes long, total_duration_sec long, total_sms long"
)


def usage_rollup(star: Star) -> DataFrame:
    """Usage by UTC hour, region, plan, city and event type.

    Events are first combined by subscriber, so one with very many events meets the
    subscriber dimension as a few rows.
    """
    towers = star.towers.select("tower_key", "region")
    hours = star.facts.withColumn("hour_utc", F.date_trunc("hour", "event_ts")).join(towers, "tower_key")
    cells = hours.groupBy("subscriber_key", "hour_utc", "region", "event_type").agg(*M.usage_sums())
    joined = cells.join(star.subscribers.select("subscriber_key", "plan_type", "city"), "subscriber_key")
    sums = {"event_count": "events", "total_bytes": "bytes", "total_duration_sec": "duration", "total_sms": "sms"}
    return joined.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(name) for name, c in sums.items()])


class RollupStore:
    """The rollup as Parquet, one folder for each hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMA}, day string, hour string").parquet(self.root).drop("day", "hour")

    def _write(self, rows: DataFrame) -> None:
        parts = rows.withColumns({"day": F.date_format("hour_utc", "yyyy-MM-dd"), "hour": F.date_format("hour_utc", "HH")})
        writers = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        parts = parts.repartitionByRange(writers, "day", "hour", *KEYS[1:])
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour").parquet(self.root)

    def build(self, star: Star) -> None:
        """Store the rollup of all events of ``star``."""
        self._write(usage_rollup(star))

    def refresh(self, star: Star, since: datetime) -> list[datetime]:
        """Redo the hours that hold events loaded at ``since`` or later; return them.

        Such an hour is redone from all its events, late ones included. Other hours are
        neither computed nor written.
        """
        new = star.facts.where(F.col("load_ts") >= F.lit(since).cast("timestamp"))
        hours = [r.hour for r in new.select(F.date_trunc("hour", "event_ts").alias("hour")).distinct().collect()]  # 8,760 a year
        if not hours:
            return []
        touched = self.spark.createDataFrame([(h,) for h in hours], "touched timestamp")
        facts = star.facts.where(F.col("event_ts").between(F.lit(min(hours)), F.lit(max(hours)) + F.expr("INTERVAL 1 HOUR")))
        if "ts_date" in facts.columns:
            facts = facts.where(F.col("ts_date").isin(sorted({f"{h:%Y-%m-%d}" for h in hours})))
        facts = facts.join(touched, F.date_trunc("hour", "event_ts") == F.col("touched"), "left_semi")
        rows = usage_rollup(Star(facts, star.subscribers, star.towers)).checkpoint(eager=True)
        self._write(rows)
        gone = touched.join(rows.select(F.col("hour_utc").alias("touched")).distinct(), "touched", "left_anti").collect()
        empty = self.spark.createDataFrame([], SCHEMA)
        run_all(lambda h: empty.write.mode("overwrite").parquet(f"{self.root}/day={h:%Y-%m-%d}/hour={h:%H}"), [r.touched for r in gone])
        return hours


USAGE_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_utc, region, plan_type, city, event_type, count(*) AS event_count,
       CAST(sum({BYTES}) AS BIGINT) AS total_bytes, CAST({SUM_DURATION} AS BIGINT) AS total_duration_sec,
       CAST(sum(coalesce(sms_count, 0)) AS BIGINT) AS total_sms
FROM {WIDE} w GROUP BY ALL
"""
