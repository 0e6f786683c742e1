"""Spark session settings and shared storage locations.

The settings favour large inputs: adaptive execution re-plans joins from
runtime sizes (so only sides that really are small get broadcast), splits
skewed shuffle partitions and coalesces tiny ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; each may be overridden by the caller.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vaxlake",
                  **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    Keyword arguments use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="800"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update({k.replace("_", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder this session may write intermediate tables to.

    Uses ``vaxlake.output.dir`` if set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir`` / the context's checkpoint dir), else the SQL
    warehouse folder. All three are expected to be shared storage on a
    cluster.
    """
    conf = spark.conf
    explicit = conf.get("vaxlake.output.dir", None)
    if explicit:
        return explicit
    checkpoint = spark.sparkContext.getCheckpointDir() or conf.get(
        "spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    return conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one below shared_dir if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(shared_dir(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return _join(shared_dir(spark), "vaxlake-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)
