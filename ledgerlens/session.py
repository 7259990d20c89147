"""Spark session settings and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC wall clock, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# conversion from measured sizes) and Arrow for the few Python steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and all
    checkpoints, stream state and published table versions live under it.  When
    it is unset (a local test session) a fresh folder is made and registered,
    and a warning says so.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir names a per-application subfolder; use its parent.
        root = current.rstrip("/").rsplit("/", 1)[0]
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s, "
                "which only suits a single-machine session", root)
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str):
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the rows only once
    (a reliable checkpoint of an uncached plan computes them twice), and the
    result is an ordinary Parquet scan with statistics for the planner.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
