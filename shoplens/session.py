"""Session settings and shared storage locations.

All calendar logic is in UTC, so every job pins the session time zone.
Scratch state (upsert staging, streaming checkpoints, run outputs) lives in
the shared folder the cluster names in ``spark.checkpoint.dir``; a machine
local temporary folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make dates and hours UTC calendar buckets."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/shoplens/{name}-{uuid.uuid4().hex}"


def set_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/shoplens/rdd-checkpoints")
