"""Session settings the jobs rely on, and the shared folder for durable work files.

Every job labels days and minutes in UTC and expects adaptive query execution, so that
small join sides are broadcast from measured sizes and skewed join partitions are split
at run time.  ``prepare_session`` applies those SQL settings to whatever session the
caller owns; it never creates a session itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs depend on.  All are runtime settings, so they can be applied to a
# session that is already running.
JOB_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partial aggregation must stay on: every count is pre-aggregated map-side.
    "spark.sql.execution.useObjectHashAggregateExec": "true",
    # A task keeps the groups of its rows in memory.  More input makes more tasks, not larger ones.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Partitions of a shuffle before adaptive execution joins small ones.
LEAST_SHUFFLE_PARTITIONS = 400


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job needs (UTC labels, adaptive execution, small tasks)."""
    for key, value in JOB_SQL_SETTINGS.items():
        spark.conf.set(key, value)
    partitions = max(LEAST_SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Durable intermediate tables and streaming checkpoints live below it, so they
    survive the loss of an executor.  Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs need a shared folder for durable state"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-specific folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallystream/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage for iterative work (model training reads its input many times), and
    unlike a cache the written table survives the loss of an executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
