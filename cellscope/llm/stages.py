"""Tables written between the steps of a job.

A step whose result is used more than once is written below the shared folder
that ``spark.checkpoint.dir`` names and read back from there. That cuts the
lineage, so a lost executor costs a reread and no recomputation. The folders
stay until the owner of the shared folder clears it, because the DataFrames a
job returns still read from them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local master without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cellscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/cellscope-{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """Add part and place: the order in which Spark wrote the rows of the Parquet table ``df``.

    part is the number of the partition that wrote a row, place grows within it, also
    where the partition was written as several files.
    """
    name = F.col("_metadata.file_name")
    file = F.regexp_extract(name, r"-c([0-9]+)\.", 1).cast("long")
    return df.withColumns({"part": F.regexp_extract(name, "^part-([0-9]+)", 1).cast("long"), "place": F.shiftleft(file, 40) + F.col("_metadata.row_index")})
