"""Approximate ranks by simulating damped random walks (Monte Carlo).

``walkers`` walks start at every page. At each step a walk goes on with
probability ``d`` along one of its page's link occurrences (so repeated links
weigh more); it ends at a page without links or at a target that is not a
page. Every visit to a page is counted, including the start. Because the
update's fixed point is ``r = (1 - d) * SUM_k (d M^T)^k 1``, the estimate
``(1 - d) * visits(p) / walkers`` converges to it as walkers grow.

Walks are carried as one count per page, not as rows. Each link passes on its
expected number of walks, rounded up or down at random so that the mean stays
right. The counts are summed per target before they meet, so a hub that holds
most walks is still one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import DAMPING, RankGraph, edge_contributions
from linkrank.sources.scratch import cut_lineage


def random_walk_ranks(
    graph: RankGraph,
    walkers: int = 32,
    damping: float = DAMPING,
    seed: int = 7,
) -> DataFrame:
    """Monte Carlo estimate of every page's rank: ``title, rank``.

    Every walk runs until it stops; none is cut short. The number of live
    walks shrinks geometrically, so the loop ends after about
    ``log(walks) / log(1 / d)`` steps. Each step's counts are written under
    the checkpoint folder, which fixes their random choices before they are
    counted and moved on.
    """
    titles = graph.pages.select("title")
    visits = [titles.withColumn("rank", F.lit(float(walkers)))]
    while True:
        passed = F.floor(F.col("contribution") * damping + F.rand(seed + len(visits))).cast("double")
        moved = (
            edge_contributions(graph, visits[-1])
            .select(F.col("dst").alias("title"), passed.alias("walks"))
            .where("walks > 0")
            .groupBy("title")
            .agg(F.sum("walks").alias("rank"))
        )
        walks = cut_lineage(moved.join(titles, "title", "left_semi"))
        if walks.isEmpty():
            break
        visits.append(walks)
    share = F.sum("rank") * F.lit((1.0 - damping) / walkers)
    return reduce(DataFrame.unionByName, visits).groupBy("title").agg(share.alias("rank"))
