"""Session helpers: UTC time, adaptive execution and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every cellscope job relies on. Time zone: all times in the data
#: model are UTC. AQE re-plans joins and shuffle partition counts from runtime
#: sizes, splits skewed join partitions, and turns a join into a broadcast join
#: only when the measured side is below the broadcast threshold.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # The fact store has one folder per ten-minute interval; list them in a
    # few dozen tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None,
    app_name: str = "cellscope",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Make the session evaluate dates, hours and weekdays in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables or streaming checkpoints put them below this
    folder, which on a cluster is shared storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root and spark.conf.get("spark.master", "").startswith("local["):
        root = tempfile.mkdtemp(prefix="cellscope-")  # one machine: its own folder is shared
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs that write."
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/cellscope-{name}-{uuid.uuid4().hex[:12]}"
