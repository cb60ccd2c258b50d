"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning (coalescing,
# skew splits, broadcast conversion), UTC timestamps and ANSI-safe parsing helpers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text work is CPU-bound: aim for small post-shuffle partitions so tokenising and
    # regex matching spread over many tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quillspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables, models and streaming checkpoints.

    Read from ``spark.checkpoint.dir``. On a local master with no setting, a fresh folder is
    made and registered so that a laptop run works; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quillspark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
