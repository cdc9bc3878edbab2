"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "reelstats") -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off.

    For a cluster, build the session with the cluster's own settings; the
    library only needs ``spark.checkpoint.dir`` to name a shared folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there, never to a
    machine-local temporary folder.  The setting belongs to the cluster; a
    caller that has none must set it (tests do).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoint directory at the shared folder."""
    folder = shared_folder(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's intermediate table."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Compute ``df`` once into the shared folder and return a DataFrame that reads it back.

    Used where a plan would otherwise recompute the same input for several
    branches; a reliable checkpoint also cuts the lineage, so a lost
    executor re-reads files instead of re-running the joins.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
