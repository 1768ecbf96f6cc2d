"""Session helpers: where jobs keep tables they write, without touching the caller's settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, as a path prefix.

    Jobs put written tables, stream checkpoints and fitted models below it, so they survive the
    loss of any executor.  The folder is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local session without one gets a fresh temporary folder, as
    tests do; a cluster session without the setting is an error, since a machine-local folder
    would not be visible to the other machines.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="blightwatch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one written table or model."""
    return f"{shared_dir(spark)}/blightwatch/{name}-{uuid.uuid4().hex}"
