"""Session settings and scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: the last of repeated JSON keys wins, as in the documents'
# producers, and time-zone-free timestamps render the same everywhere. Many small loads
# leave many small folders, and starting a job takes longer than listing some hundred.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(master: str | None = None, app: str = "callspark", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the settings the jobs need."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        **REQUIRED_SETTINGS,
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``. A local session
    without such a folder gets a fresh local one; a cluster's executors could not share
    that, so there an unset folder is an error."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="callspark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run of job ``name`` under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

