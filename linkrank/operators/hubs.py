"""Hub and authority scores of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import laid_out
from linkrank.operators.rank import save_state

ROUNDS = 10


def _unit_length(scores: DataFrame) -> DataFrame:
    length = scores.agg(F.sqrt(F.sum(F.col("score") ** 2))).first()[0]
    return scores.withColumn("score", F.col("score") / F.lit(length)) if length else scores


def hubs_and_authorities(links: DataFrame, pages: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``title, authority, hub`` of all ``pages``, from links between pages (``src, dst, n``).

    Authority is the sum of the hub scores over all link occurrences that arrive
    at a page, hub then the sum of the authorities that it links to. Both scores
    have unit length over all pages; those of a graph without links are 0.

    The links are kept twice, by source and by target, so each half of a round
    moves scores only. Scores are divided by the largest one after every round,
    which changes no result and keeps them finite.
    """
    by_source, by_target = laid_out(links, "src"), laid_out(links, "dst")
    hubs = save_state(by_source.select(F.col("src").alias("title"), F.lit(1.0).alias("score")).distinct())
    for k in range(1, rounds + 1):
        scale = F.lit(hubs.agg(F.max("score")).first()[0] or 1.0)
        arriving = by_source.join(hubs.withColumnRenamed("title", "src"), "src")
        authorities = arriving.groupBy(F.col("dst").alias("title")).agg(F.sum(F.col("n") * F.col("score") / scale).alias("score"))
        if k == rounds:
            authorities = save_state(authorities)
        leaving = by_target.join(authorities.withColumnRenamed("title", "dst"), "dst")
        hubs = save_state(leaving.groupBy(F.col("src").alias("title")).agg(F.sum(F.col("n") * F.col("score")).alias("score")))
    by_source.unpersist()
    by_target.unpersist()
    named = lambda scores, name: _unit_length(scores).withColumnRenamed("score", name)
    scored = pages.select("title").join(named(authorities, "authority"), "title", "left").join(named(hubs, "hub"), "title", "left")
    return scored.select("title", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))
