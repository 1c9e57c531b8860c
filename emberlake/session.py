"""Session settings the jobs rely on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package assumes.

    * UTC session time zone: tick, order and event times are UTC instants and
      day boundaries are UTC days.
    * Duplicate JSON keys are accepted by ``parse_json`` with the last value
      winning, which is how raw event attributes with a repeated key are typed.
    * Adaptive execution, so small sides are broadcast only after their real
      size is measured, skewed join partitions are split, and shuffle
      partitions are coalesced at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Output of jobs that must land somewhere durable (gold tables, stream
    sinks, checkpoints) goes below this folder.  On a local session where the
    setting is absent, a fresh local folder is created and registered; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="emberlake-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    path = f"{shared_dir(spark)}/emberlake/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
