"""Shared working folders for checkpoints, staging and published tables.

On a cluster every intermediate file must live on storage all executors can
reach. The shared folder is the one the session names in
``spark.checkpoint.dir``. Only when that is unset and Spark runs in local
mode is a fresh local folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="condmon-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/condmon/{purpose}-{uuid.uuid4().hex}"
