"""How deep pages lie in the densely linked part of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.links import laid_out, numbered_links
from linkrank.operators.rank import save_state


def core_numbers(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``title, core``: the greatest k such that a page has k neighbours in a set of pages that all have k in it.

    Every page starts with its number of neighbours. In each round it takes the
    greatest h for which h neighbours have a value of at least h, until no value
    falls any more; these are the core numbers. Only counts of equal values are
    brought together for a page, never its list of neighbours. Rounds are far
    fewer than removing the pages of one degree after another would take.
    Values are saved in the layout of the links and merged with them in place.
    """
    links, names = numbered_links(links, pages)
    ends = F.array(
        F.struct(F.col("src").alias("title"), F.col("dst").alias("neighbour")),
        F.struct(F.col("dst").alias("title"), F.col("src").alias("neighbour")),
    )
    pairs = laid_out(links.where("src != dst").select(F.inline(ends)).distinct(), "neighbour")
    values = save_state(pairs.groupBy("title").agg(F.count("*").alias("core"), F.lit(True).alias("fell")))
    at_least = F.sum("n").over(Window.partitionBy("title").orderBy(F.desc("core")))
    while not values.where("fell").isEmpty():
        around = pairs.join(values.select(F.col("title").alias("neighbour"), "core").hint("merge"), "neighbour")
        counts = around.groupBy("title", "core").agg(F.count("*").alias("n"))
        held = counts.select("title", F.least("core", at_least).alias("held")).groupBy("title").agg(F.max("held").alias("held"))
        values = save_state(
            values.join(held.hint("merge"), "title").select("title", F.col("held").alias("core"), (F.col("held") < F.col("core")).alias("fell"))
        )
    pairs.unpersist()
    values = values.withColumnRenamed("title", "id")
    return names.join(values.hint("merge"), "id", "left").select("title", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
