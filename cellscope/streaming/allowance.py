"""Tell subscribers once when their data use in a month reaches a share of their allowance.

Use only grows as facts arrive, late or repeated ones included, so a level that is reached stays
reached, and neither the order of facts nor their division into batches matters. Each batch
writes what its events used, then sums up the months of the subscribers it touched.
Subscribers who have reached the highest level in a month need no more of either, so the busiest
ones soon cost nothing. A batch that runs again after a restart overwrites its own folders
and looks only at the alerts of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.schemas import FACT_SCHEMA
from cellscope.streaming.jobs import _run, _source

_USE = "subscriber_key long, month date, event_id string, volume long, batch_id long"
_ALERTS = "subscriber_id string, subscriber_key long, month date, level_pct int, batch_id long"


def event_use(facts: DataFrame) -> DataFrame:
    """The data volume of each event, by subscriber and month; of rows with one event_id the largest counts."""
    part = lambda c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))
    month = F.to_date(F.date_trunc("month", "event_ts")).alias("month")
    volume = (part("bytes_up") + part("bytes_down")).cast("long")
    return facts.groupBy("subscriber_key", month, F.lower("event_id").alias("event_id")).agg(F.max(volume).alias("volume"))


class AllowanceAlerts:
    """Uses and alerts below ``root``, one folder for each batch."""

    def __init__(self, spark: SparkSession, root: str, subscribers: DataFrame, allowance: int = 100 * 2**20, levels: tuple[int, ...] = (80, 100)):
        self.spark, self.root, self.levels, self.allowance = spark, root.rstrip("/"), levels, allowance
        self.subscribers = subscribers.select("subscriber_key", "subscriber_id")

    def _earlier(self, name: str, schema: str, batch_id: int) -> DataFrame:
        if not batch_id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("batch_id") < batch_id)

    def write(self, facts: DataFrame, batch_id: int) -> None:
        """Take in a batch of facts and write the alerts that it raises."""
        key = ["subscriber_key", "month"]
        given = self._earlier("alerts", _ALERTS, batch_id)
        done = given.where(F.col("level_pct") == max(self.levels)).select(*key)
        known = event_use(facts).join(self.subscribers.select("subscriber_key"), "subscriber_key", "left_semi")
        path = f"{self.root}/use/batch_id={batch_id}"
        known.where("volume > 0").join(done, key, "left_anti").write.mode("overwrite").parquet(path)

        new = self.spark.read.schema(_USE).parquet(path).select(*key, "event_id", "volume")
        before = self._earlier("use", _USE, batch_id).join(new.select(*key).distinct(), key, "left_semi")
        events = new.unionByName(before.select(*new.columns)).groupBy(*key, "event_id").agg(F.max("volume").alias("volume"))
        used = events.groupBy(*key).agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("used"))
        level = F.explode(F.array(*map(F.lit, self.levels))).alias("level_pct")
        reached = used.select(*key, "used", level).where(F.col("used") * 100 >= F.col("level_pct") * F.lit(self.allowance).cast("decimal(20,0)"))
        fresh = reached.join(given.select(*key, "level_pct"), [*key, "level_pct"], "left_anti").join(self.subscribers, "subscriber_key")
        fresh.select("subscriber_id", *key, "level_pct").write.mode("overwrite").parquet(f"{self.root}/alerts/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """All alerts so far."""
        return self.spark.read.schema(_ALERTS).parquet(f"{self.root}/alerts").select("subscriber_id", "month", "level_pct")


def stream_allowance_alerts(spark: SparkSession, source: str, alerts: AllowanceAlerts, checkpoint: str, files_per_batch: int | None = None, available_now=True):
    """Read fact files as they arrive and write each alert as soon as its level is reached."""
    facts = _source(spark, source, FACT_SCHEMA, files_per_batch)
    return _run(facts.writeStream.foreachBatch(alerts.write), checkpoint, available_now)
