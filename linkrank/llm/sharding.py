"""Deals documents into shards of bounded size by extendible hashing.

A shard is a prefix of the rows' hash bits. Only shards over the limit are
split on another bit, so a directory of hash prefixes leads to shards of
different depths. Sizes are summed per prefix, eight bits at a time, and only
rows of shards that are still too large take part in the next turn.

Defined results: a null text counts 0 bytes; a document above the limit gets a
shard of its own; rows that are equal in every kept column share all bits and
are dealt over numbered pages of one shard; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import free_name
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

MOST_BYTES = 8 << 20
_STEP = 8


def _prefix(depth: Column | int) -> Column:
    """The first ``depth`` of the 64 hash bits, as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", "row_hash", (64 - depth).cast("int")))


def _directory(rows: DataFrame, depth: int, most_bytes: int) -> DataFrame:
    """``cell, depth``: how deep the shard of each prefix of ``depth + 8`` bits is; null if not deep enough."""
    cells = rows.groupBy(_prefix(depth + _STEP).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
    )
    levels = F.explode(F.sequence(F.lit(depth), F.lit(depth + _STEP))).alias("depth")
    above = cells.select("*", levels).withColumn(
        "prefix", F.expr(f"shiftright(cell, {depth + _STEP} - depth)")
    )
    sizes = above.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("total"), F.sum("n_rows").alias("all_rows"))
    fits = F.when((F.col("total") <= most_bytes) | (F.col("all_rows") == 1), F.col("depth"))
    return above.join(sizes, ["depth", "prefix"]).groupBy("cell").agg(F.min(fits).alias("depth"))


def _hashable(docs: DataFrame) -> list[Column]:
    """All columns, those with maps as JSON text, as maps have no hash."""
    return [F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in docs.schema]


def _placed(docs: DataFrame, most_bytes: int, keep: tuple[str, ...]) -> DataFrame:
    """``row, n_bytes, shard, page``, with the columns in ``keep`` inside ``row``."""
    every = F.xxhash64(*_hashable(docs))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    left = cut_lineage(docs.select(F.struct(*keep).alias("row"), size.alias("n_bytes"), every.alias("row_hash")))
    shards, depth = [], 0
    while depth < 64 and not left.isEmpty():
        directory = _directory(left, depth, most_bytes)
        placed = cut_lineage(left.withColumn("cell", _prefix(depth + _STEP)).join(directory, "cell").drop("cell"))
        bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("left(lpad(bin(row_hash), 64, '0'), depth)"))
        shards.append(placed.where("depth is not null").select("row", "n_bytes", bits.alias("shard"), F.lit(0).cast("long").alias("page")))
        left, depth = placed.where("depth is null").drop("depth"), depth + _STEP
    per_page = F.greatest(F.lit(1), F.expr(f"{most_bytes} div greatest(n_bytes, 1)"))
    pages = (
        left.groupBy("row", "n_bytes", "row_hash")
        .agg(F.count("*").alias("copies"))
        .withColumn("per_page", per_page)
        .withColumn("page", F.explode(F.expr("sequence(0, (copies - 1) div per_page)")))
        .repartition("row_hash", "page")
    )
    copies = F.explode(F.expr("sequence(1, least(per_page, copies - page * per_page))"))
    shards.append(pages.withColumn("copy", copies).select("row", "n_bytes", F.expr("lpad(bin(row_hash), 64, '0')").alias("shard"), "page"))
    result = shards[0]
    for more in shards[1:]:
        result = result.union(more)
    return result


def assign_shards(docs: DataFrame, most_bytes: int = MOST_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep, n_bytes, shard, page`` for every row; ``shard`` spells the hash bits.

    The rows of one shard and page hold at most ``most_bytes`` of UTF-8 text,
    or are a single longer document.
    """
    return _placed(docs, most_bytes, keep).select("row.*", "n_bytes", "shard", "page")


def write_shards(docs: DataFrame, path: str, most_bytes: int = MOST_BYTES) -> None:
    """Writes ``docs`` as one folder of Parquet files for each shard and page.

    The columns ``n_bytes``, ``shard`` and ``page`` are added; a name that
    ``docs`` has already gets an underscore.
    """
    size, shard, page = (free_name(docs, name) for name in ("n_bytes", "shard", "page"))
    added = F.col("n_bytes").alias(size), F.concat(F.lit("b"), "shard").alias(shard), F.col("page").alias(page)
    rows = _placed(docs, most_bytes, tuple(docs.columns)).select("row.*", *added)
    rows.repartition(shard, page).write.partitionBy(shard, page).parquet(path)


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """The shard of each of ``documents``, for shards of at most 8 MB of text."""
    return assign_shards(load_table(spark, table_dir, "documents"))
