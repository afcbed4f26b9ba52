"""Spark session defaults and the shared work folder.

Jobs that persist results (snapshots, quarantines, checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local session without it gets
a private scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are planned for: adaptive execution re-plans
# joins and coalesces small shuffles at run time, skew join splits hot keys,
# and timestamps are zoneless wall clocks so the session zone is fixed.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen seqs, per-item stock, unread backlogs) lives in
    # RocksDB on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Settings for large clusters: many initial shuffle partitions that adaptive
# execution coalesces to ~256 MB each, 256 MB scan splits, a skew threshold
# that splits any partition five times the median and over 512 MB, and a
# broadcast limit for dimension tables.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "parlour",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the defaults above (and the cluster
    settings when ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for written results and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a fresh private folder, which is also registered as the
    checkpoint folder; a cluster session without it is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = _checkpoint_dir(spark)
    if root:
        # Each call makes a new folder below, so the folder is set once.
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="parlour-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, under the work root."""
    return os.path.join(work_root(spark), kind, f"run-{uuid.uuid4().hex[:12]}")
