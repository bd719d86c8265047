"""Groups of pages that can be reached from one another (strongly connected components)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.clicks import click_distances
from linkrank.operators.links import laid_out, numbered_links
from linkrank.sources.scratch import cut_lineage


def _trimmed(links: DataFrame) -> DataFrame:
    """The links left once pages without a link in or without one out have gone, again and again."""
    links = cut_lineage(links)
    count = links.count()
    while count:
        both = links.select("src").distinct().join(links.select(F.col("dst").alias("src")), "src", "left_semi")
        links = cut_lineage(links.join(both, "src", "left_semi").join(both.withColumnRenamed("src", "dst"), "dst", "left_semi"))
        before, count = count, links.count()
        if count == before:
            break
    return links.select("src", "dst")


def _first_origins(links: DataFrame) -> DataFrame:
    """``title, origin``: the smallest title from which each linked page can be reached, itself included."""
    followed = laid_out(links, "src")
    titles = links.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    state = cut_lineage(titles.select("title", F.col("title").alias("origin"), F.lit(True).alias("moved")))
    while not state.where("moved").isEmpty():
        sent = followed.join(state.where("moved").select(F.col("title").alias("src"), "origin"), "src")
        best = sent.groupBy(F.col("dst").alias("title")).agg(F.min("origin").alias("best"))
        moved = F.coalesce(F.col("best") < F.col("origin"), F.lit(False)).alias("moved")
        state = cut_lineage(state.join(best, "title", "left").select("title", F.least("origin", "best").alias("origin"), moved))
    followed.unpersist()
    return state.select("title", "origin")


def mutual_groups(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``title, component, pages``: each page's group, named by its smallest title, and the group's size.

    Pages of one group share the smallest title that leads to them. Where a
    page is its own smallest, the pages of that origin that lead back to it are
    its group. Groups found so go, links between different origins too, and the
    rest is searched again. Pages outside any cycle are trimmed beforehand.
    Every step is a join over links or titles; no group is brought together.
    """
    links, names = numbered_links(links, pages)
    links = _trimmed(links.where("src != dst"))
    found = []
    while not links.isEmpty():
        origins = cut_lineage(_first_origins(links))
        start = origins.select(F.col("title").alias("src"), "origin")
        end = origins.select(F.col("title").alias("dst"), "origin")
        inner = cut_lineage(links.join(start, "src").join(end, ["dst", "origin"]).select("src", "dst"))
        backwards = inner.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        group = click_distances(backwards, origins.where("title = origin")).select("title", F.col("start").alias("component"))
        found.append(group)
        rest = inner.join(group.select(F.col("title").alias("src")), "src", "left_anti")
        links = _trimmed(rest.join(group.select(F.col("title").alias("dst")), "dst", "left_anti"))
    alone = pages.select("title", F.col("title").alias("component"), F.lit(1).cast("long").alias("pages"))
    if not found:
        return alone
    # Numbers follow the order of titles, so the smallest number is that of the smallest title.
    numbered = reduce(DataFrame.union, found).select(F.col("title").alias("id"), "component")
    first = names.select(F.col("id").alias("component"), F.col("title").alias("name"))
    grouped = cut_lineage(numbered.join(names, "id").join(first, "component").select("title", F.col("name").alias("component")))
    sizes = grouped.groupBy("component").agg(F.count("*").alias("pages"))
    return grouped.join(sizes, "component").select("title", "component", "pages").union(alone.join(grouped, "title", "left_anti"))
