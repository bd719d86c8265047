"""The link graph: from lines to a compact, typed summary, and from there to
adjacency lists, line counts and degrees.

The central intermediate is the *link summary*: one row per
``(title, target)`` with the number of link occurrences, plus one row per
title with a null target whose count is the number of lines carrying that
title. It is built with a single scan of the corpus and one shuffle; the map
side combines repeated pairs first, so a title or target that holds a large
share of all lines sends at most one row per map task. Lines with a blank
title appear under the empty title so that they still count as lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import checked_title_of, link_targets, title_of


def link_summary(lines: DataFrame, id_col: str | None = None, strict: bool = True) -> DataFrame:
    """``title, target, n`` summary of a corpus (see the module docstring).

    Empty lines are dropped. Blank-title lines keep the title ``''`` and
    contribute only their line count, never links.
    """
    value = F.col("value")
    where = F.col(id_col) if id_col else None
    title = checked_title_of(value, where) if strict else F.coalesce(title_of(value), F.lit(""))
    parsed = lines.where(F.length(value) > 0).select(title.alias("title"), value)
    # Each line emits its link targets plus one null marker that counts the line.
    targets = F.when(F.length("title") > 0, link_targets(value)).otherwise(F.array().cast("array<string>"))
    marked = F.concat(targets, F.array(F.lit(None).cast("string")))
    return (
        parsed.select("title", F.explode(marked).alias("target"))
        .groupBy("title", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def summary_from_adjacency(graph: DataFrame) -> DataFrame:
    """Link summary of an adjacency table ``title, outlinks`` (one line per row)."""
    marked = F.concat(F.col("outlinks"), F.array(F.lit(None).cast("string")))
    return (
        graph.select("title", F.explode(marked).alias("target"))
        .groupBy("title", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def page_links(summary: DataFrame) -> DataFrame:
    """``src, dst, n``: distinct links between a page and a target, with multiplicity."""
    return summary.where(F.col("target").isNotNull() & (F.length("title") > 0)).select(
        F.col("title").alias("src"), F.col("target").alias("dst"), "n"
    )


def page_table(summary: DataFrame) -> DataFrame:
    """``title, lines, out_degree, distinct_targets`` for every page."""
    is_link = F.col("target").isNotNull()
    return (
        summary.where(F.length("title") > 0)
        .groupBy("title")
        .agg(
            F.sum(F.when(~is_link, F.col("n")).otherwise(F.lit(0))).alias("lines"),
            F.sum(F.when(is_link, F.col("n")).otherwise(F.lit(0))).alias("out_degree"),
            F.count("target").alias("distinct_targets"),
        )
    )


def line_count(summary: DataFrame) -> DataFrame:
    """One row ``total``: non-empty lines, blank titles included (0 when empty)."""
    return summary.where(F.col("target").isNull()).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total")
    )


def count_pages(lines: DataFrame) -> DataFrame:
    """One row ``total``: the number of non-empty lines of a raw corpus."""
    return lines.where(F.length("value") > 0).agg(F.count(F.lit(1)).cast("long").alias("total"))


def build_link_graph(summary: DataFrame) -> DataFrame:
    """Adjacency lists ``title, outlinks`` from a link summary.

    Every occurrence is kept (repeats and self-links), sorted in binary
    order; a page without links gets an empty array. Only distinct
    ``(target, n)`` runs cross the shuffle; they are expanded afterwards.
    """
    run = F.when(F.col("target").isNotNull(), F.struct(F.col("target"), F.col("n").cast("int").alias("n")))
    return (
        summary.where(F.length("title") > 0)
        .groupBy("title")
        .agg(F.array_sort(F.collect_list(run)).alias("runs"))
        .select(
            "title",
            F.flatten(F.transform("runs", lambda r: F.array_repeat(r["target"], r["n"]))).alias("outlinks"),
        )
    )
