"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution (runtime join
# choice, skew splitting, partition coalescing), exact ANSI arithmetic.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(master: str | None = None, app: str = "surtidor", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`SESSION_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of :data:`SESSION_CONF` to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session may fall back to a fresh temporary folder: on a
    cluster, machine-local folders are not visible to every executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="surtidor-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/surtidor/{job}-{uuid.uuid4().hex[:12]}"
