"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
PLANNED_BROADCAST_KEY = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(master: str | None = None, app: str = "natalis",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so joins switch to broadcast only when the
    runtime size of a side is below the broadcast threshold, skewed shuffle
    partitions are split, and small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streams keep every key they have seen: hold that state on disk, not in the heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Let joins broadcast a side only when its rows, once shuffled, measure below the threshold.

    Before a query runs, Spark knows only the size of the files. Coded answers compress well: a few
    megabytes of Parquet can be millions of rows, which as a broadcast table fill the driver's memory.
    """
    if spark.conf.get(PLANNED_BROADCAST_KEY) != "-1":
        if spark.conf.get(MEASURED_BROADCAST_KEY, None) is None:
            spark.conf.set(MEASURED_BROADCAST_KEY, spark.conf.get(PLANNED_BROADCAST_KEY))
        spark.conf.set(PLANNED_BROADCAST_KEY, "-1")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (else the SQL warehouse
    folder); the jobs never pick a machine-local folder themselves.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Without a checkpoint folder, tables go under the session's warehouse,
        # the other shared location a cluster names.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/natalis-work"
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written table of this run."""
    return f"{work_root(spark)}/natalis/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/natalis/checkpoints")


def has_work_root(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
                or spark.sparkContext.getCheckpointDir())
