"""Declared schemas of the workload's input tables and a typed table loader.

Schemas are declared rather than inferred: titles can look numeric, and a
declared schema also lets Spark prune columns at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DUMP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PAGE_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RANK_STATE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("outlinks", T.ArrayType(T.StringType())),
        T.StructField("iteration", T.IntegerType()),
    ]
)

RANKING_LINES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

NAMESPACES = T.StructType(
    [
        T.StructField("ns_id", T.IntegerType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("content", T.BooleanType()),
    ]
)

SCHEMAS = {
    "dump_lines": DUMP_LINES,
    "page_edits": PAGE_EDITS,
    "rank_state": RANK_STATE,
    "ranking_lines": RANKING_LINES,
    "namespaces": NAMESPACES,
}


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))
