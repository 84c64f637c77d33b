"""The raw lake: gzip text lines under ``date=yyyy-MM-dd/hour=HH/minute=mm`` folders.

Landing and quarantine writes use dynamic partition overwrite, so writing an
interval again replaces exactly that interval's folder and leaves every other
folder alone. Gzip is not splittable, so an interval is written as several
files once it exceeds ``max_records_per_file`` lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.intervals import UTC, leaf_path, partition_values
from cellscope.sources.parallel import run_all

PARTITIONS = ("date", "hour", "minute")
#: Only a line feed ends a line; a carriage return belongs to the line.
LINE_END = "\n"
LEAF_PATTERN = r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([0-9]{2})/minute=([0-9]{2})"


def _spread(df: DataFrame, tie: str) -> DataFrame:
    """Range-partition rows by interval folder, then by a hash of ``tie``.

    Small intervals stay in one writer task (one file); an interval with a
    large share of all lines is split over several tasks. The partition count
    is explicit, so AQE does not coalesce everything into one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *PARTITIONS, F.xxhash64(tie))


def _with_partitions(df: DataFrame, start_col: str = "run_start") -> DataFrame:
    parts = partition_values(F.col(start_col))
    return df.select(
        "*",
        parts[0].alias("date"),
        parts[1].alias("hour"),
        parts[2].alias("minute"),
    )


def land_raw(lines: DataFrame, root: str, max_records_per_file: int = 1_000_000) -> None:
    """Write ``raw_record`` lines verbatim as gzip text under their interval folders.

    Lines are range-partitioned by interval (so an interval is not scattered
    over many small files, and a very large one is split over several
    writers); intervals landed again replace their folder only.
    """
    out = _with_partitions(lines.select("raw_record", "run_start"))
    (
        _spread(out, "raw_record")
        .select("raw_record", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("lineSep", LINE_END)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITIONS)
        .text(root)
    )


def clear_intervals(spark: SparkSession, root: str, starts: list[datetime]) -> None:
    """Replace the folders of the given intervals by empty ones."""
    empty = spark.createDataFrame([], "value string")
    run_all(lambda start: empty.write.mode("overwrite").text(leaf_path(root, start)), starts)


def run_start_from_path(path_col=None):
    """The interval start encoded in a lake file's folder names."""
    path = path_col if path_col is not None else F.input_file_name()
    stamp = F.concat(
        F.regexp_extract(path, LEAF_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(path, LEAF_PATTERN, 2),
        F.lit(":"),
        F.regexp_extract(path, LEAF_PATTERN, 3),
        F.lit(":00"),
    )
    return F.to_timestamp(stamp, "yyyy-MM-dd HH:mm:ss")


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines as ``raw_record, run_start`` (the folder's interval)."""
    df = spark.read.option("pathGlobFilter", "part-*.gz").option("recursiveFileLookup", "true").option("lineSep", LINE_END).text(root)
    return df.select(F.col("value").alias("raw_record"), run_start_from_path().alias("run_start"))


LAKE_TEXT_SCHEMA = "value string, date string, hour string, minute string"


def _from_partitions(df: DataFrame) -> DataFrame:
    start = F.to_timestamp(F.concat_ws(" ", "date", F.concat_ws(":", "hour", "minute", F.lit("00"))), "yyyy-MM-dd HH:mm:ss")
    return df.select(F.col("value").alias("raw_record"), start.alias("run_start"))


def stream_lines(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines as a stream: new gzip files under the interval folders, with their interval.

    The folder names fill the ``date``, ``hour`` and ``minute`` columns of
    the fixed schema; nothing is inferred.
    """
    reader = spark.readStream.schema(LAKE_TEXT_SCHEMA).option("pathGlobFilter", "part-*.gz").option("lineSep", LINE_END)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _from_partitions(reader.text(root))


def read_intervals(spark: SparkSession, root: str, starts) -> DataFrame:
    """Every landed line of the given intervals, listing only their folders."""
    leaves = [leaf_path(root, s) for s in starts]
    df = (
        spark.read.schema(LAKE_TEXT_SCHEMA)
        .option("basePath", root.rstrip("/"))
        .option("pathGlobFilter", "part-*.gz")
        .option("lineSep", LINE_END)
        .text(leaves)
    )
    return _from_partitions(df)


def read_raw_interval(spark: SparkSession, root: str, start: datetime) -> DataFrame:
    """One interval's landed lines; an interval without any line is an error."""
    leaf = leaf_path(root, start)
    df = spark.read.option("pathGlobFilter", "part-*.gz").option("lineSep", LINE_END).text(leaf)
    out = df.select(F.col("value").alias("raw_record"), F.lit(start).cast("timestamp").alias("run_start"))
    if out.isEmpty():
        raise FileNotFoundError(f"no raw usage lines under {leaf}")
    return out


def landed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per landed interval, read back from the written folders."""
    return read_raw(spark, root).groupBy("run_start").agg(F.count(F.lit(1)).alias("line_count"))


def write_quarantine(quarantine: DataFrame, root: str, empty_intervals: list[datetime] = ()) -> None:
    """Write quarantine rows as gzip JSON under their interval folders.

    Intervals in ``quarantine`` replace their folder; every interval in
    ``empty_intervals`` that has an earlier quarantine gets an empty folder,
    so a corrected interval keeps no stale rows.
    """
    starts = F.to_timestamp(F.col("run_start_utc"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    out = _with_partitions(quarantine.withColumn("_start", starts), "_start").drop("_start")
    (
        _spread(out, "raw_record")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*PARTITIONS)
        .json(root)
    )
    if empty_intervals:
        spark = quarantine.sparkSession
        held = quarantined_intervals(spark, root, empty_intervals)
        clear_intervals(spark, root, [start for start in empty_intervals if start in held])


def quarantined_intervals(spark: SparkSession, root: str, starts: list[datetime]) -> set[datetime]:
    """Those of the given intervals that have quarantined lines, found in one job over their days."""
    days = sorted({f"{s.astimezone(UTC):%Y-%m-%d}" for s in starts})
    reader = spark.read.schema(LAKE_TEXT_SCHEMA).option("basePath", root.rstrip("/"))
    try:
        found = reader.text(f"{root.rstrip('/')}/date={{{','.join(days)}}}").select(*PARTITIONS).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {datetime.strptime(f"{r.date} {r.hour}:{r.minute}", "%Y-%m-%d %H:%M").replace(tzinfo=UTC) for r in found}


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from cellscope.schemas import QUARANTINE_SCHEMA

    return spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").json(root)
