"""Session-level settings shared by jobs: the shared work folder and tuning."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so every executor can
    read them back. Where the setting is unset and Spark runs in local mode
    (tests, a laptop), a fresh local folder is taken and registered; on a
    cluster an unset setting is an error, since a machine-local folder would
    not be visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get(WORK_DIR_CONF, None) or spark.conf.get(WORK_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="spendwise-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set(WORK_DIR_CONF, value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes to the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/spendwise/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/`` so Hadoop URIs (s3a://, hdfs://) stay intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


__all__ = [
    "shared_dir",
    "ensure_checkpoint_dir",
    "new_run_dir",
    "join_path",
]
