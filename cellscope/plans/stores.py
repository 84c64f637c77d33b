"""Storage of the warehouse on any Hadoop file system, without a table format.

* :class:`FactStore` keeps the fact table as Parquet partitioned by the
  event-time interval (``ts_date=yyyy-MM-dd/ts_slot=HHmm``). Replacing an
  interval overwrites exactly its folder (dynamic partition overwrite), so a
  rerun adds no duplicates and other intervals are never rewritten. Date
  selections prune folders.
* :class:`VersionedTable` keeps small tables that are merged as a whole
  (load metrics, dimensions) as numbered versions (``version=N``). A merge
  writes version N+1 next to version N, which it is still reading, and
  readers switch to the newest version. One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.intervals import DEFAULT_MINUTES, UTC, interval_start
from cellscope.schemas import FACT_COLUMNS, FACT_SCHEMA
from cellscope.sources.parallel import run_all

PARTS = ("ts_date", "ts_slot")


class FactStore:
    def __init__(self, spark: SparkSession, root: str, minutes: int = DEFAULT_MINUTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.minutes = minutes

    # -- layout -----------------------------------------------------------
    def with_parts(self, facts: DataFrame) -> DataFrame:
        start = interval_start(F.col("event_ts"), self.minutes)
        return facts.select(
            *FACT_COLUMNS,
            F.date_format(start, "yyyy-MM-dd").alias("ts_date"),
            F.date_format(start, "HHmm").alias("ts_slot"),
        )

    def leaf(self, start: datetime) -> str:
        start = start.astimezone(UTC)
        return f"{self.root}/ts_date={start:%Y-%m-%d}/ts_slot={start:%H%M}"

    def slots(self, start: datetime, minutes: int) -> list[datetime]:
        """The store's interval slots covered by the interval ``[start, start + minutes)``."""
        if minutes % self.minutes:
            raise ValueError(f"a {minutes}-minute interval does not cover whole {self.minutes}-minute slots")
        return [start + timedelta(minutes=k * self.minutes) for k in range(minutes // self.minutes)]

    @staticmethod
    def leaf_filter(starts) -> F.Column:
        keys = [FactStore.leaf_key(s) for s in starts]
        return F.concat_ws("/", *PARTS).isin(keys)

    # -- reading ----------------------------------------------------------
    def read_all(self) -> DataFrame:
        schema = T.StructType(
            list(FACT_SCHEMA.fields) + [T.StructField(p, T.StringType()) for p in PARTS]
        )
        return self.spark.read.schema(schema).parquet(self.root)

    def read(self) -> DataFrame:
        """The fact table, fact columns only."""
        return self.read_all().select(*FACT_COLUMNS)

    def read_days(self, days) -> DataFrame:
        """Rows of the given UTC days, listing only those days' folders.

        Listing the whole store costs one directory listing per interval
        folder; a load touches a few days, so it names them in a path glob.
        Days without a folder hold no rows.
        """
        schema = T.StructType(
            list(FACT_SCHEMA.fields) + [T.StructField(p, T.StringType()) for p in PARTS]
        )
        days = sorted(set(days))
        if not days:
            return self.spark.createDataFrame([], schema)
        glob = f"{self.root}/ts_date={{{','.join(days)}}}"
        try:
            return self.spark.read.schema(schema).option("basePath", self.root).parquet(glob)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def rows_per_interval(self, starts) -> dict[datetime, int]:
        """Stored rows of the given intervals, read only from their folders."""
        if not starts:
            return {}
        days = [f"{s.astimezone(UTC):%Y-%m-%d}" for s in starts]
        counts = (
            self.read_days(days)
            .where(self.leaf_filter(starts))
            .groupBy("ts_date", "ts_slot")
            .count()
            .collect()
        )
        found = {
            datetime.strptime(f"{r.ts_date} {r.ts_slot}", "%Y-%m-%d %H%M").replace(tzinfo=UTC): r["count"]
            for r in counts
        }
        return {s: found.get(s.astimezone(UTC), 0) for s in starts}

    # -- writing ----------------------------------------------------------
    def _writers(self) -> int:
        """Writer tasks for a full write: an explicit count, which AQE does not coalesce."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Range-partition rows by interval, then ``event_id``.

        Small intervals stay in one writer task (one file each); an interval
        holding a large share of all rows is split over several tasks by the
        sampled ranges instead of landing in one.
        """
        return df.repartitionByRange(self._writers(), *PARTS, "event_id")

    def create(self, facts: DataFrame) -> None:
        """Write a fact table into the interval layout, replacing any store at ``root``.

        Rows are range-partitioned by interval (see :meth:`_spread`), so an
        interval folder gets one file, or a few for a very large interval,
        rather than one per input split.
        """
        (
            self._spread(self.with_parts(facts))
            .write.mode("overwrite")
            .partitionBy(*PARTS)
            .parquet(self.root)
        )

    def replace(self, facts: DataFrame, starts, with_rows=None) -> None:
        """Replace the listed intervals' folders with ``facts`` (rows of those intervals).

        Intervals with no new row get an empty folder, so their old rows go
        too. ``with_rows`` names the intervals that do have rows when the
        caller already knows them; otherwise one small job finds them.
        """
        (
            self._spread(self.with_parts(facts))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTS)
            .parquet(self.root)
        )
        if with_rows is None:
            keyed = self.with_parts(facts).select(F.concat_ws("/", *PARTS).alias("k")).distinct()
            present = {r.k for r in keyed.collect()}
        else:
            present = {self.leaf_key(s) for s in with_rows}
        empty = self.spark.createDataFrame([], FACT_SCHEMA)
        run_all(
            lambda start: empty.write.mode("overwrite").parquet(self.leaf(start)),
            [start for start in starts if self.leaf_key(start) not in present],
        )

    def append(self, facts: DataFrame) -> None:
        """Add fact rows to their intervals; no stored row changes."""
        self._spread(self.with_parts(facts)).write.mode("append").partitionBy(*PARTS).parquet(self.root)

    def erase(self, keys: DataFrame) -> tuple[int, int]:
        """Erase the rows that match ``keys``; return (rows before, rows erased).

        ``keys`` has distinct values of some fact columns. Only intervals with such a row are
        written again. Their old files go when the new ones are complete, so a lost
        executor costs no row.
        """
        on, facts = keys.columns, self.read_all()
        stored = facts.groupBy(*PARTS).agg(F.count("*").alias("n"))
        hit = facts.join(keys, on, "left_semi").groupBy(*PARTS).agg(F.count("*").alias("gone"))
        found = stored.join(hit, list(PARTS), "left").collect()  # one row for each interval
        touched = {datetime.strptime(f"{r.ts_date} {r.ts_slot}", "%Y-%m-%d %H%M").replace(tzinfo=UTC): r for r in found if r.gone}
        if touched:
            days = [f"{s:%Y-%m-%d}" for s in touched]
            kept = self.read_days(days).where(self.leaf_filter(touched)).join(keys, on, "left_anti")
            self.replace(kept.select(*FACT_COLUMNS), list(touched), [s for s, r in touched.items() if r.gone < r.n])
        return sum(r.n for r in found), sum(r.gone or 0 for r in found)

    def replace_interval(self, facts: DataFrame, start: datetime, load_time: datetime | None = None) -> tuple[int, int]:
        """Replace one interval's facts with ``facts`` and return (deleted, inserted) row counts.

        ``facts`` are fact rows of that interval without ``load_ts``; they are
        stamped with the load time. Other intervals' folders are not touched.
        """
        from cellscope.functions.intervals import interval_start as _start

        stamp = F.lit(load_time or utc_now()).cast("timestamp")
        # The new rows may be derived from the store itself; a reliable
        # checkpoint cuts that lineage before the folder is overwritten.
        rows = facts.withColumn("load_ts", stamp).select(*FACT_COLUMNS).checkpoint(eager=True)
        outside = rows.where(_start(F.col("event_ts"), self.minutes) != F.lit(start).cast("timestamp")).limit(1).count()
        if outside:
            raise ValueError("replacement rows must all lie inside the interval")
        deleted = self.rows_per_interval([start])[start]
        inserted = rows.count()
        self.replace(rows, [start])
        return deleted, inserted

    @staticmethod
    def leaf_key(start: datetime) -> str:
        start = start.astimezone(UTC)
        return f"{start:%Y-%m-%d}/{start:%H%M}"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _all(self) -> DataFrame:
        schema = T.StructType(list(self.schema.fields) + [T.StructField("version", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.root)

    def current_version(self) -> int | None:
        try:
            row = self._all().agg(F.max("version").alias("v")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None else row.v

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self._all().where(F.col("version") == v).select(*self.schema.fieldNames())

    def read_versions(self) -> DataFrame:
        """The rows of all versions, older ones included."""
        return self._all().select(*self.schema.fieldNames())

    def write_next(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.current_version() or 0) + 1
        (
            df.select(*self.schema.fieldNames())
            .withColumn("version", F.lit(v))
            .write.mode("append")
            .partitionBy("version")
            .parquet(self.root)
        )
        return v

    def erase(self, keys: DataFrame) -> tuple[int, int]:
        """Erase the rows that match ``keys`` from every version; return the newest one's (rows before, rows erased).

        ``keys`` has distinct values of some columns. Versions without such rows stay as they are.
        """
        on, rows = keys.columns, self._all()
        stored = rows.groupBy("version").agg(F.count("*").alias("n"))
        hit = rows.join(keys, on, "left_semi").groupBy("version").agg(F.count("*").alias("gone"))
        found = {r.version: r for r in stored.join(hit, "version", "left").collect()}
        if touched := [v for v, r in found.items() if r.gone]:
            kept = rows.where(F.col("version").isin(touched)).join(keys, on, "left_anti").select(*self.schema.fieldNames(), "version")
            kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.root)
        for v in touched:
            if found[v].gone == found[v].n:
                self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/version={v}")
        newest = found.get(max(found, default=None))
        return (newest.n, newest.gone or 0) if newest else (0, 0)


def utc_now() -> datetime:
    """The load time stamped on written rows: now, UTC, whole microseconds."""
    return datetime.now(UTC)
