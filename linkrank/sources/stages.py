"""Typed stage tables: the graph, the line count and rank states on storage.

A stage is a folder of Parquet files. Saving refuses an existing folder so a
rerun never mixes outputs; loading declares the schema that was saved, so a
stage can be run alone or resumed later by another job.

A *versioned* stage keeps numbered snapshots under one folder, for tables that
are updated in place (the graph after an edit upsert). Readers take the
newest complete snapshot; a writer adds the next number, so a failed write
never damages the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAPH_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("outlinks", T.ArrayType(T.StringType())),
    ]
)

COUNT_SCHEMA = T.StructType([T.StructField("total", T.LongType())])

RANK_STATE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("outlinks", T.ArrayType(T.StringType())),
        T.StructField("iteration", T.IntegerType()),
    ]
)


def save_stage(df: DataFrame, path: str) -> None:
    """Writes a stage table; fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def load_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a stage table back, with ``schema`` declared when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def complete_stages(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written stage folders directly below ``path``."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if fs.exists(s.getPath().suffix("/_SUCCESS"))]


def delete_stage(spark: SparkSession, path: str) -> None:
    """Deletes a stage folder; for stages that the calling job wrote itself."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def numbered_folders(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Numbers of the complete (``_SUCCESS``) subfolders named ``<prefix><n>``."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return numbered_folders(spark, path, "v=")


def latest_version_path(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete snapshot (numbered below ``before`` when given)."""
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    return version_path(path, versions[-1]) if versions else None


def version_path(path: str, version: int) -> str:
    """Folder of snapshot ``version`` of a versioned stage."""
    return f"{path.rstrip('/')}/v={version:06d}"


def save_version(df: DataFrame, path: str) -> str:
    """Writes ``df`` as the next snapshot of a versioned stage and returns it."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = version_path(path, nxt)
    save_stage(df, target)
    return target


def load_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads the newest snapshot of a versioned stage."""
    latest = latest_version_path(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return load_stage(spark, latest, schema)
