"""Session settings and shared-storage helpers.

The jobs assume UTC for every printed or truncated time, so each entry point pins the
session time zone. Settings that only tune execution (AQE, skew handling) are applied by
`build_session` and left alone on a session someone else owns.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Execution settings for a session this library builds itself.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for large clusters (hundreds of executors, tens of terabytes): scans
# split into 256 MB tasks, many initial shuffle partitions that AQE coalesces toward
# 256 MB each, and skewed join partitions split when four times the median.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str | None = None, app_name: str = "wirewatch",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Build (or reuse) a session with the library's defaults plus `conf`.

    `cluster=True` adds `CLUSTER_SETTINGS`; `conf` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**SESSION_DEFAULTS, **(CLUSTER_SETTINGS if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates, days and printed times are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def is_local(spark: SparkSession) -> bool:
    """Whether the driver's process runs every task; a local-cluster master has executors."""
    return spark.sparkContext.master.split("[")[0] == "local"


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI that names its storage."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever storage the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job outputs (stores, archives, stream checkpoints).

    Uses the shared checkpoint folder when the cluster names one. Only a local session,
    whose disk is the whole cluster, may fall back to a new temporary folder.
    """
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if is_local(spark):
        return tempfile.mkdtemp(prefix=f"{purpose}-")
    raise RuntimeError(
        "no shared folder for job outputs: set spark.checkpoint.dir to a location every "
        "executor can reach")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder in the shared storage and read it back.

    Cuts the lineage: a lost executor costs its own tasks, not the steps before.
    """
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
