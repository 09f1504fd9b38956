"""Session construction and the shared working folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast of sides that turn out small),
# and ANSI mode kept on so that parsing goes through the try_* functions.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes per
# job). Shuffles start with many partitions and adaptive execution merges
# them toward the advisory size, so a partition stays a few hundred MB
# whatever the input; skewed partitions of joins are split; scans read up
# to 256 MB per task. Streams keep state in RocksDB (off-heap, spills to
# local disk, changelog checkpoints), which holds far more keys per
# executor than the in-memory store.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "clickpulse", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the package's base settings.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and run outputs.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that write state or intermediate tables put
    them under it so that they survive the loss of an executor. Only a
    local-mode session without one gets a fresh scratch folder; on a
    cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir with a shared folder")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(frame):
    """Write a small intermediate result to the checkpoint folder and cut its
    lineage, so that branches reading it twice do not recompute it and a
    lost executor does not force a replay from the raw tables."""
    spark = frame.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint(eager=True)
