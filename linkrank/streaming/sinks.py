"""Idempotent sinks for micro-batches: keyed change logs and snapshots.

A keyed table is kept as a change log: each micro-batch appends only the
rows whose value changed, in its own folder ``log/batch=<id>``. Writing that
folder again after a restart (a replayed batch) replaces it with the same
rows, so results are exactly-once on top of the stream's checkpoint. A
reader takes, for every key, the row of the highest batch id: an
aggregation with map-side combining, so a hot key costs one row per task.
Each batch therefore writes in proportion to its changes, not to the table.

:func:`compact_log` writes the current table as ``base/upto=<id>``; readers
then start from the newest complete base and only read later batches, so a
long-running stream's reads stay proportional to the table, not its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.stages import latest_version_path, load_stage, numbered_folders, path_exists, version_path

BATCH = "batch"
UPTO = "upto="


def _batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/log/{BATCH}={batch_id:09d}"


def append_changes(changes: DataFrame, sink: str, batch_id: int) -> None:
    """Writes one micro-batch's changed rows as its own part of the log."""
    changes.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))


def _log_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame | None:
    """Rows of the newest complete base (as its batch id) and of later batches."""
    root = sink.rstrip("/")
    bases = numbered_folders(spark, f"{root}/base", UPTO)
    parts = []
    since = -1
    if bases:
        since = bases[-1]
        base = spark.read.schema(schema).parquet(f"{root}/base/{UPTO}{since:09d}")
        parts.append(base.withColumn(BATCH, F.lit(since)))
    if path_exists(spark, f"{root}/log"):
        log = spark.read.schema(schema + f", {BATCH} int").parquet(f"{root}/log")
        parts.append(log.where(F.col(BATCH) > F.lit(since)))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_current(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of a change log: the newest row of every key."""
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    rows = _log_rows(spark, sink, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    values = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def compact_log(spark: SparkSession, sink: str, keys: list[str], schema: str) -> int | None:
    """Writes the current table as a base covering every batch so far.

    Returns the newest batch id it covers (None when the log is empty). Safe
    to run while the stream is stopped; older folders stay and are skipped.
    """
    root = sink.rstrip("/")
    rows = _log_rows(spark, sink, schema)
    if rows is None:
        return None
    upto = rows.agg(F.max(BATCH)).first()[0]
    read_current(spark, sink, keys, schema).write.mode("overwrite").parquet(f"{root}/base/{UPTO}{upto:09d}")
    return int(upto)


def replace_snapshot(rows: DataFrame, sink: str, batch_id: int) -> None:
    """Writes ``rows`` as the whole (small) table for snapshot ``batch_id``."""
    rows.write.mode("overwrite").parquet(version_path(sink, batch_id))


def read_snapshot(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest snapshot of a replaced table (empty when no batch ran)."""
    latest = latest_version_path(spark, sink)
    if latest is None:
        return spark.createDataFrame([], schema)
    return load_stage(spark, latest, schema)


def append_batch(rows: DataFrame, sink: str, batch_id: int) -> None:
    """Writes ``rows`` as the part of an append-only table that batch ``batch_id`` owns."""
    rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH}={batch_id:09d}")
