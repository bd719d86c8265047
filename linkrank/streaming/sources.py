"""Streaming sources: dump lines and edit messages arriving as Parquet files.

New files dropped into a folder are picked up by Spark's file stream
source; ``pattern`` selects which files in the folder belong to the stream.
Schemas are declared, as a stream cannot infer them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.tables import DUMP_LINES, PAGE_EDITS


def dump_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Dump lines (``line_id, file, byte_offset, value``) as they arrive."""
    reader = spark.readStream.schema(DUMP_LINES).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def edit_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Edit-feed messages as they arrive (files in arrival order)."""
    reader = spark.readStream.schema(PAGE_EDITS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
