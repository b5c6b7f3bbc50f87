"""Session checks and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def require_ansi(spark: SparkSession) -> None:
    """Strict loads rely on ANSI mode: without it a failed cast silently gives NULL."""
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        raise RuntimeError("spark.sql.ansi.enabled must be true for strict loads")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder, registered as the
    checkpoint folder so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="layerwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/layerwise/{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that later steps read several times to the shared folder, and read it back.

    This cuts the lineage: a lost executor never recomputes what came before.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Session settings the jobs are designed for on a cluster. Adaptive execution
# re-plans joins from runtime sizes, splits skewed join partitions (hot product
# keys and customers, NULL keys) and coalesces small shuffle partitions; the
# RocksDB state store keeps the state of streams on disk.
CLUSTER_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``CLUSTER_SETTINGS`` to a session builder; call it before your own ``config`` calls so those win."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
