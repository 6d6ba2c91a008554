"""Session helpers: where durable intermediate data goes."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure checkpoints have a home and return it.

    The session's `spark.checkpoint.dir` is used when set. Only a local-mode
    session without one gets a fresh folder of its own; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; ranks and incremental "
                "tables write their intermediate data there"
            )
        named = tempfile.mkdtemp(prefix="trendlens-checkpoints-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for durable tables a job keeps."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"
