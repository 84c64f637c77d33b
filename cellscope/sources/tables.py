"""Reading the warehouse tables of one folder.

A folder holds one Parquet dataset per table (``usage_raw``, ``usage_landings``, ``usage_facts``,
``subscribers``, ``subscriber_updates``, ``towers``, ``load_metrics`` and
``alert_rules``). Reads are lazy: Catalyst prunes the columns each query needs
and pushes its filters down to the Parquet row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.session import ensure_utc

TABLES = (
    "usage_raw",
    "usage_landings",
    "usage_facts",
    "subscribers",
    "subscriber_updates",
    "towers",
    "load_metrics",
    "alert_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, with the session switched to UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))
