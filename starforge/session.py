"""Session construction and shared work folders.

Jobs that materialize intermediate results (surrogate-key numbering, table snapshots) need a
folder every executor can reach.  The cluster names it in ``spark.checkpoint.dir``; we read that
setting from the session.  Only a local session may leave it unset, and then works in a folder under
its warehouse directory.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession

# Up to this many parts, a task writes the rows that it deals out straight to disk.  For more parts it
# keeps them in memory first, and spills them when there is none left.
STREAMED_PARTS = ("spark.shuffle.sort.bypassMergeThreshold", "200")
# Where a session asks for more parts, a task keeps its share of the table in memory, which takes over ten
# times the room of its Parquet files.  Opening a file counts as a 32nd of that share, as in Spark's defaults.
FINE_READS = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE with skew joins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Where it is unset, a local session takes ``<warehouse>/_checkpoints``.  On a cluster that folder
    could lie on one machine's disk, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def split_shuffles_finely(spark: SparkSession) -> None:
    """Let the session cut every shuffle into many small parts, which Spark then merges by size.

    Spark merges parts that are too small but never splits a key's part that is too large, so with few
    parts the rows that one task must sort grow with the table.  The shuffle gets as many parts as a
    task can write without keeping its rows in memory, or more where the session asks for them.
    Tables are read in smaller pieces for the latter case.  Settings that the session already has are kept.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(setting, None) is None:
        streamed = int(spark.sparkContext.getConf().get(*STREAMED_PARTS))
        spark.conf.set(setting, max(streamed, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    if all(spark.conf.get(read, None) is None for read in FINE_READS):
        for read, size in FINE_READS.items():
            spark.conf.set(read, size)


def release_finished_work(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files that no DataFrame needs any more.

    It deletes them when its driver collects garbage.  A driver with little to do may put that off
    until the files of a whole chain of loads fill the disk.  One collection often misses the latest work,
    so there are two.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/workspaces/{label}-{uuid.uuid4().hex[:12]}"
