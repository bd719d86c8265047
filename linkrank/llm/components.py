"""Connected components of an edge table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources.scratch import cut_lineage


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs neighbours of every node on its smallest neighbour.

    Two-way edges move each node's larger neighbours (a large star), one-way
    edges from larger to smaller ends move its smaller ones (a small star).
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = edges.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Large and small stars take turns until nothing moves; each turn is saved
    on shared storage. A node with very many edges is only ever one side of a
    join, which Spark can split, and never one group.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current, state = cut_lineage(ends.distinct()), None
    while True:
        current = cut_lineage(_stars(_stars(current, both_ways=True), both_ways=False))
        row = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
