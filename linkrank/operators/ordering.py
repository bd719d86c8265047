"""Ordering operators: full sorts with positions, top-k, and tie-aware order.

Positions over a whole table are computed without a single-task window:
rows are range-partitioned and sorted in parallel, tagged with their place
inside the partition, and the partition sizes (one number per partition)
give each partition's starting offset.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.markup import significant12
from linkrank.operators.rank import shuffle_partitions
from linkrank.sources.scratch import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def best_first(rank: str = "rank", title: str = "title", tolerant: bool = True) -> list[Column]:
    """Order: rank descending, then title ascending (binary).

    With ``tolerant`` ranks equal to 12 significant digits count as tied.
    """
    key = significant12(F.col(rank)) if tolerant else F.col(rank)
    return [key.desc(), F.col(title).asc()]


def running_totals(df: DataFrame, order: list[Column], weight: Column, name: str) -> DataFrame:
    """Adds the sum of the integer ``weight`` over all rows up to each one in the given total order."""
    spark = df.sparkSession
    ordered = df.withColumn("_w", weight).repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    # One row per partition reaches the driver: bounded by the partition count.
    sizes = {row["_part"]: row["_n"] for row in tagged.groupBy(part.alias("_part")).agg(F.sum("_w").alias("_n")).collect()}
    starts = [0, *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    start = F.element_at(F.array(*map(F.lit, starts)).cast("array<long>"), (part + 1).cast("int"))
    within = F.sum("_w").over(Window.partitionBy(part).orderBy("_rid"))
    return tagged.withColumn(name, start + within).drop("_rid", "_w")


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds consecutive 1-based positions in the given total order."""
    spark = df.sparkSession
    ordered = df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    # One row per partition reaches the driver: bounded by the partition count.
    sizes = {
        row["_part"]: row["_n"]
        for row in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    }
    starts: list[int] = []
    total = 0
    for index in range(max(sizes, default=-1) + 1):
        starts.append(total)
        total += sizes.get(index, 0)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    if starts:
        start = F.element_at(F.array(*[F.lit(s) for s in starts]).cast("array<long>"), (part + 1).cast("int"))
    else:
        start = F.lit(0).cast("long")
    return tagged.withColumn(name, start + local + F.lit(1)).drop("_rid")


def sort_ranks(ranks: DataFrame, tolerant: bool = False) -> DataFrame:
    """``position, title, rank`` for every page, best first, positions without gaps."""
    numbered = number_rows(ranks.select("title", "rank"), best_first(tolerant=tolerant))
    return numbered.select(F.col("position").cast("long"), "title", "rank").orderBy("position")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (a bounded top-k)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, name: str = "place") -> DataFrame:
    """The first ``k`` rows of every group, with places 1..k.

    Spark plans this as a partial per-partition group limit before the
    shuffle, so a group holding most rows sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def ranked_positions(ranks: DataFrame) -> DataFrame:
    """``title, rank, position`` where position = 1 + pages ranked strictly higher.

    Ranks equal to 12 significant digits share a position.
    """
    keyed = ranks.select("title", "rank", significant12(F.col("rank")).alias("_key"))
    numbered = number_rows(keyed, [F.col("_key").desc(), F.col("title").asc()], "_row")
    firsts = numbered.groupBy("_key").agg(F.min("_row").alias("position"))
    return numbered.join(firsts, "_key").select("title", "rank", F.col("position").cast("long"))

