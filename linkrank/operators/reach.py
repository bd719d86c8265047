"""How many pages readers can get to from each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import laid_out, numbered_links
from linkrank.sources.scratch import cut_lineage

#: Registers of a sketch as a power of two; its standard error is about 1.6%.
SKETCH_SIZE = 12
#: The sketches of so many most linked pages are sent to all links at once (at most 4 KB each).
MOST_LINKED = 8192


def estimated_reach(links: DataFrame, pages: DataFrame, clicks: int, most_linked: int = MOST_LINKED) -> DataFrame:
    """``title, reach``: about how many pages at most ``clicks`` (1 or more) links lead to, each page itself included.

    Every page keeps a sketch of the distinct pages that it reaches. A sketch
    holds at most 4 KB however many pages it counts, so what a round moves is
    bounded by the number of ``links`` (``src, dst``) between pages. A large part
    of all links leads to few pages. Their sketches go to where the links are,
    and what they add to a linking page is put together there.
    """
    links, names = numbered_links(links, pages)
    reached = names.select(F.col("id").alias("dst"), F.col("title").alias("target"))
    first = names.select("id", F.col("title").alias("target")).union(links.join(reached, "dst").select("src", "target"))
    sketches = first.groupBy("id").agg(F.hll_sketch_agg("target", SKETCH_SIZE).alias("reached"))
    if clicks > 1:
        linked = links.groupBy("dst").agg(F.count("*").alias("linkers"))
        top = cut_lineage(linked.orderBy(F.desc("linkers"), "dst").limit(most_linked).select("dst"))
        to_top = laid_out(links.join(F.broadcast(top), "dst", "left_semi").select("src", "dst"), "src")
        to_others = laid_out(links.join(F.broadcast(top), "dst", "left_anti").select("src", "dst"), "dst")
        for _ in range(clicks - 1):
            sketches = cut_lineage(sketches)
            ends = sketches.withColumnRenamed("id", "dst")
            near = to_top.join(F.broadcast(ends.join(F.broadcast(top), "dst", "left_semi")), "dst")
            united = near.groupBy("src").agg(F.hll_union_agg("reached").alias("reached"))
            beyond = to_others.join(ends.hint("merge"), "dst").select("src", "reached")
            sketches = sketches.union(united).union(beyond).groupBy("id").agg(F.hll_union_agg("reached").alias("reached"))
    reach = cut_lineage(sketches.select("id", F.hll_sketch_estimate("reached").alias("reach")))
    if clicks > 1:
        to_top.unpersist()
        to_others.unpersist()
    return reach.join(names, "id").select("title", "reach")
