"""Graph-profile operators: per-page, per-target and per-link facts.

Everything here starts from the link summary (see ``operators.graph``), so
the corpus text is parsed once. Per-target facts are aggregated by target
*before* they meet the page table: a hub target that receives a large share
of all links becomes one row, and the page/target join is one row per key
on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import literal_miss_base
from linkrank.operators.graph import page_links, page_table


def target_table(summary: DataFrame) -> DataFrame:
    """``target, occurrences, linking_pages, is_page`` for every link target.

    Edges are distinct per (page, target), so counting them per target gives
    the number of distinct linking pages without a distinct aggregate.
    """
    edges = page_links(summary)
    per_target = edges.groupBy("dst").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("linking_pages")
    )
    titles = page_table(summary).select(F.col("title"), F.lit(True).alias("is_page"))
    return per_target.join(titles, per_target["dst"] == titles["title"], "left").select(
        F.col("dst").alias("target"),
        F.col("occurrences").cast("long").alias("occurrences"),
        F.col("linking_pages").cast("long").alias("linking_pages"),
        F.coalesce(F.col("is_page"), F.lit(False)).alias("is_page"),
    )


def inbound_per_page(summary: DataFrame) -> DataFrame:
    """``title, inbound_links, linking_pages`` for every page (zeros when none)."""
    pages = page_table(summary).select("title")
    targets = target_table(summary).where("is_page").select(
        F.col("target").alias("title"), "occurrences", "linking_pages"
    )
    return pages.join(targets, "title", "left").select(
        "title",
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("long").alias("inbound_links"),
        F.coalesce(F.col("linking_pages"), F.lit(0)).cast("long").alias("linking_pages"),
    )


def orphan_pages(summary: DataFrame) -> DataFrame:
    """Pages that no link occurrence targets: ``title, out_degree``."""
    pages = page_table(summary)
    targets = target_table(summary).where("is_page").select(F.col("target").alias("title"))
    return pages.join(targets, "title", "left_anti").select(
        "title", F.col("out_degree").cast("long").alias("out_degree")
    )


def dead_end_pages(summary: DataFrame) -> DataFrame:
    """Pages without any link occurrence: ``title, lines``."""
    return page_table(summary).where(F.col("out_degree") == 0).select(
        "title", F.col("lines").cast("long").alias("lines")
    )


def merged_title_pages(summary: DataFrame) -> DataFrame:
    """Titles carried by two or more lines: ``title, lines, out_degree``."""
    return page_table(summary).where(F.col("lines") >= 2).select(
        "title", F.col("lines").cast("long").alias("lines"), F.col("out_degree").cast("long").alias("out_degree")
    )


def self_link_pages(summary: DataFrame) -> DataFrame:
    """Pages linking to themselves: ``title, self_links, out_degree``."""
    selfs = page_links(summary).where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("title"), F.col("n").cast("long").alias("self_links")
    )
    return selfs.join(page_table(summary), "title").select(
        "title", "self_links", F.col("out_degree").cast("long").alias("out_degree")
    )


def reciprocal_links(summary: DataFrame) -> DataFrame:
    """Pairs of different pages linking both ways: ``page_a < page_b`` with counts.

    A link's reverse is found by an equi-join on both ends, so each link
    meets at most one partner row; a source is always a page, so a matched
    reverse link proves both ends are pages.
    """
    edges = page_links(summary)
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("n").alias("a_to_b")
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("n").alias("b_to_a")
    )
    return forward.join(backward, ["page_a", "page_b"]).select(
        "page_a", "page_b", F.col("a_to_b").cast("long"), F.col("b_to_a").cast("long")
    )


def missing_link_targets(summary: DataFrame) -> DataFrame:
    """Targets that are no page: ``target, occurrences, linking_pages``."""
    return target_table(summary).where(~F.col("is_page")).select("target", "occurrences", "linking_pages")


def labelled_link_losses(summary: DataFrame) -> DataFrame:
    """Pages that lose inbound links to labels or sections.

    A lost link targets no page, but its text before the first ``|`` or
    ``#`` (stripped) is a page title. Only targets holding ``|`` or ``#`` can
    qualify, so they are filtered before anything is shuffled.
    """
    titles = page_table(summary).select("title")
    missing = (
        target_table(summary)
        .where(~F.col("is_page") & F.col("target").rlike("[|#]"))
        .select("target", literal_miss_base(F.col("target")).alias("base"))
    )
    lost_targets = missing.join(titles, missing["base"] == titles["title"], "left_semi")
    edges = page_links(summary)
    lost = edges.join(lost_targets, edges["dst"] == lost_targets["target"]).select(
        F.col("base").alias("title"), "src", "n"
    )
    per_source = lost.groupBy("title", "src").agg(F.sum("n").alias("n"))
    return per_source.groupBy("title").agg(
        F.sum("n").cast("long").alias("lost_links"), F.count(F.lit(1)).cast("long").alias("linking_pages")
    )
