"""Session settings the warehouse relies on, and where it keeps scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Load time stamped on rows when the caller does not pass one.
DEFAULT_RUN_TS = "2024-07-01 00:00:00"

# Settings that change results: strict casts (bad text fails the load instead
# of turning into NULL) and a fixed zone for the instant-typed load columns.
_SEMANTIC_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only change the physical plan.  Adaptive execution re-plans
# joins from measured shuffle sizes (broadcasting a side only once its real
# size is known to be small), splits skewed partitions of hot keys such as
# the largest seller or zip, and coalesces small shuffle partitions.
_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every warehouse job expects and return the session."""
    for key, value in {**_SEMANTIC_CONF, **_PLAN_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store), and
    it is used for checkpoints and scratch tables.  Only a local session
    without the setting gets a private temporary folder, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="souk-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to use."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
