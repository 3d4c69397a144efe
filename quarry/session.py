"""Session helpers: building a local session and finding shared work folders.

Jobs that write intermediate or final files place them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting names shared storage that
every executor can reach, so written tables and streaming checkpoints survive
the loss of any executor. A caller that runs without the setting (a test, a
laptop) sets it first, or the session's warehouse folder is used.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """A session tuned the way the jobs expect: AQE on, UTC, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, exports and streaming checkpoints.

    ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``) when the session names one. Otherwise a
    ``quarry-checkpoints`` folder under ``spark.sql.warehouse.dir`` becomes the
    context's checkpoint folder; clusters keep the warehouse on shared storage,
    but should name ``spark.checkpoint.dir`` explicitly.
    """
    root = _configured_root(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/quarry-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    if not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry-work/{purpose}-{uuid.uuid4().hex}"


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions target ``target_partition_bytes`` each
    (well inside an executor's memory share per core); the initial shuffle
    partition count covers the whole input at that size and at least three
    waves of tasks, and adaptive execution coalesces what turns out smaller and
    splits skewed partitions of joins and rebalanced writes. Streaming state
    moves to RocksDB, which keeps large state off the JVM heap.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        # Streaming state in RocksDB, checkpointed as changelogs: state larger than
        # memory stays on local disk and each batch uploads only its changes.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, overwriting a partitioned table replaces only the partitions written."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def shuffles_removed(spark: SparkSession):
    """Within the block, each query's shuffle files go as soon as it ends, not when the driver next collects garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
