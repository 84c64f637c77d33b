"""Downloads: CSV and JSON exports of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _plain(col: str, dtype: T.DataType):
    """Numbers as the shortest exact decimal text, without an exponent where 38 digits hold them."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.col(col).cast("string")
        plain = F.regexp_replace(F.col(col).try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
        exact = text.contains("E") & (plain.cast(dtype) == F.col(col))
        text = F.when(exact, plain).otherwise(F.regexp_replace(text, r"\.0\z", ""))
        return text.alias(col)
    return F.col(col)


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; every field quoted, quotes doubled, null as ``""``.

    For report-sized results (one row per tower, say): the rows keep their
    order and go through a single writer task.
    """
    out = df.select(*[_plain(f.name, f.dataType) for f in df.schema.fields])
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("timestampFormat", ISO_UTC)
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a written CSV file, numbered from 1 in file order."""
    lines = spark.read.option("pathGlobFilter", "part-*").text(path).coalesce(1)
    numbered = lines.select(F.monotonically_increasing_id().alias("i"), F.col("value").alias("line"))
    return numbered.where(F.col("i") > 0).select(F.col("i").cast("long").alias("line_no"), "line")


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row with every column: nulls kept, ISO UTC times."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", ISO_UTC)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", ISO_UTC).json(path)
