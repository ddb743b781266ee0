"""Session helpers: the shared work folder and table paths."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and written tables.

    The cluster names it in ``spark.checkpoint.dir``; a folder set with
    ``SparkContext.setCheckpointDir`` also serves. When neither is set, which
    only happens in local sessions such as tests, a fresh folder is made and
    set as the context's checkpoint folder so that later calls agree.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster (master {sc.master})")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="transitpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work folder that no other run uses."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder under the work folder where every run of a job over one data folder publishes."""
    return f"{work_dir(spark)}/{job}/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
