"""Reading a corpus: one page of wiki markup per text line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_corpus(spark: SparkSession, paths: str | Sequence[str], fmt: str = "text") -> DataFrame:
    """Reads files, folders or globs as one bag of lines: ``value string``.

    ``fmt="text"`` reads raw text files, one line per row. ``fmt="parquet"``
    reads tables that hold the lines in a ``value`` column. Several locations
    are read as one input; the schema is declared, never inferred, and lines
    are kept byte for byte, including empty lines and exact repeats. Only a
    line feed ends a line.
    """
    locations = [paths] if isinstance(paths, str) else list(paths)
    if not locations:
        raise ValueError("read_corpus needs at least one location")
    if fmt == "text":
        return spark.read.schema(CORPUS_SCHEMA).option("lineSep", "\n").text(locations)
    if fmt == "parquet":
        return spark.read.schema(CORPUS_SCHEMA).parquet(*locations).select("value")
    raise ValueError(f"unknown corpus format {fmt!r}; use 'text' or 'parquet'")
