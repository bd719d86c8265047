"""Shared working folders for stage tables, checkpoints and written results.

Everything the jobs write for themselves goes under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be shared storage
that survives the loss of an executor. A session without one gets a private
folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# With this on, a query's shuffle files go as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; stage tables and "
            "checkpoints must survive the loss of an executor"
        )
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/linkrank-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table under the checkpoint folder and reads it back.

    Used between iterations and before results are shared by several
    consumers, so a lost executor never forces a replay of the whole
    history. One write job does it (``checkpoint()`` needs a count and a
    write). The frame read back keeps neither the hash partitioning nor the
    order of partitions; use :func:`ordered_checkpoint` where that matters.
    The table replaces the shuffle files that led to it, so they are freed at once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "cut")
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def ordered_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps partitions and their order (``checkpoint()``)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
