"""Session helpers: recommended settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a lakeloom job expects.  Adaptive execution re-plans joins at run
# time (broadcasting only sides measured small, splitting skewed partitions);
# UTC keeps date boundaries identical on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session settings in ``RECOMMENDED_CONF``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below it, so that the
    files survive the loss of any executor.  Where the session names no
    checkpoint folder, a folder below the session's warehouse directory is
    used: managed tables live there, so it is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_lakeloom_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the shared folder, setting it only where it is unset."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about 2 MB, unless the session names a size.

    Spark's usual batches hold up to 64 MB.  With whole texts they fill up, once in
    the executor and once in each of its Python workers.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeloom-work/{job}-{uuid.uuid4().hex[:12]}"
