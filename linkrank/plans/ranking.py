"""Ranking jobs over the dump corpus: the whole job, top lists and reports.

Each public function takes ``(spark, table_dir)`` (a folder holding the
Parquet tables by name) and returns a DataFrame. Jobs that write files put
them in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.markup import namespace_prefix, significant12
from linkrank.operators.extract import extract_pages
from linkrank.operators.graph import count_pages, line_count, link_summary
from linkrank.operators.ordering import (
    best_first,
    ranked_positions as positions_of,
    running_totals,
    top_k,
    top_k_per_group,
)
from linkrank.operators.rank import (
    edge_contributions,
    initial_ranks,
    iterate_ranks,
    prepare_rank_graph,
    rank_step,
    starting_rank,
)
from linkrank.plans.corpus_sql import PARSED_LINES_CTE, SIG12, TEN_STEP_RANKS_CTES
from linkrank.plans.runs import dump_ranks, rank_lines
from linkrank.sources.ranking_file import write_ranking_file
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import load_stage, save_stage
from linkrank.sources.tables import load_table

SUMMARY_STAGE_SCHEMA = "title string, target string, n bigint"


def _dump(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "dump_lines").select("line_id", "value")


def rank_corpus_job(spark: SparkSession, lines: DataFrame, work_dir: str, iterations: int = 10) -> DataFrame:
    """The whole ranking job over corpus ``lines`` (a ``value`` column).

    Saves the link graph (``links``, one row per page and target with its
    occurrence count, plus each page's line count) and the line count
    (``line_count``) as typed stage tables, ranks from ``1/N`` with
    ``iterations`` steps, writes ``ranking`` as one ``title<TAB>rank`` file,
    best first, and returns ``title, rank`` in the same order.
    """
    id_col = "line_id" if "line_id" in lines.columns else None
    return rank_summary_job(spark, link_summary(lines, id_col=id_col), work_dir, iterations)


def rank_summary_job(spark: SparkSession, summary: DataFrame, work_dir: str, iterations: int = 10) -> DataFrame:
    """The ranking job from a link summary (see :func:`rank_corpus_job`)."""
    links_stage = f"{work_dir}/links"
    count_stage = f"{work_dir}/line_count"
    save_stage(summary, links_stage)
    summary = load_stage(spark, links_stage, SUMMARY_STAGE_SCHEMA)
    save_stage(line_count(summary), count_stage)
    graph = prepare_rank_graph(summary)
    ranks = iterate_ranks(graph, initial_ranks(graph, graph.total_lines), iterations)
    graph.release()
    return write_ranking_file(ranks, f"{work_dir}/ranking", best_first())


def rank_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole ranking job on dump_lines: every page's rank after ten steps, best first."""
    return rank_corpus_job(spark, _dump(spark, table_dir), fresh_folder(spark, "rank-corpus"))


RANK_CORPUS_SQL = "WITH " + TEN_STEP_RANKS_CTES + "\nSELECT title, rank FROM r10"


def top_pages(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` best pages after ten steps: ``position, title, rank``."""
    ranks = dump_ranks(spark, table_dir)
    return top_k(ranks, best_first(), k).select("position", "title", "rank")


TOP_PAGES_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + f"""
SELECT CAST(row_number() OVER (ORDER BY {SIG12.format(col='rank')} DESC, title) AS INTEGER) AS position,
       title, rank
FROM r10
ORDER BY position
LIMIT 100"""
)


def init_ranks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page of the corpus at the starting rank ``1/N``."""
    lines = _dump(spark, table_dir)
    start = starting_rank(count_pages(lines).first()["total"])
    return extract_pages(lines).select("title").distinct().withColumn("rank", start)


INIT_RANKS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + "\nSELECT title, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM line_total) AS DOUBLE) AS rank FROM pages"
)


def ranked_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page with its final rank and place; tied pages share a place."""
    return positions_of(dump_ranks(spark, table_dir))


RANKED_POSITIONS_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + f"""
SELECT title, rank,
       CAST(rank() OVER (ORDER BY {SIG12.format(col='rank')} DESC) AS BIGINT) AS position
FROM r10"""
)


def rank_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages, min, mean, max and the 50/90/99/99.9th percentile ranks.

    ``pq`` is the smallest rank r with at least ``q * pages`` pages at or
    below r. Pages are first counted per distinct rank, so that many tied
    pages are one row, and the counts are then added up in rank order.
    """
    ranks = dump_ranks(spark, table_dir).groupBy("rank").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(ranks, [F.col("rank").asc()], F.col("n"), "_below")
    pages = placed.agg(F.sum("n")).first()[0] or 0
    wanted = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    picks = [
        F.min(F.when(F.col("_below") >= F.lit(max(1, math.ceil(q * pages))), F.col("rank"))).alias(name)
        for name, q in wanted.items()
    ]
    return placed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("pages"),
        F.min("rank").alias("min_rank"),
        (F.sum(F.col("rank") * F.col("n")) / F.sum("n")).alias("mean_rank"),
        F.max("rank").alias("max_rank"),
        *picks,
    )


RANK_PERCENTILES_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + """,
ordered AS (SELECT rank, row_number() OVER (ORDER BY rank) AS pos, count(*) OVER () AS pages FROM r10)
SELECT CAST(max(pages) AS BIGINT) AS pages, min(rank) AS min_rank, avg(rank) AS mean_rank, max(rank) AS max_rank,
       max(CASE WHEN pos = CAST(ceil(0.5 * pages) AS BIGINT) THEN rank END) AS p50,
       max(CASE WHEN pos = CAST(ceil(0.9 * pages) AS BIGINT) THEN rank END) AS p90,
       max(CASE WHEN pos = CAST(ceil(0.99 * pages) AS BIGINT) THEN rank END) AS p99,
       max(CASE WHEN pos = CAST(ceil(0.999 * pages) AS BIGINT) THEN rank END) AS p999
FROM ordered"""
)


def rank_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages and rank mass per power-of-ten band ``floor(log10(rank))``."""
    ranks = dump_ranks(spark, table_dir)
    band = F.floor(F.log10(F.col("rank"))).cast("int")
    return ranks.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum")
    )


RANK_HISTOGRAM_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + """
SELECT CAST(floor(log10(rank)) AS INTEGER) AS band, count(*) AS pages, sum(rank) AS rank_sum
FROM r10 GROUP BY 1"""
)


def _namespaced(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Adds ``ns_id, prefix``: the namespace whose non-empty prefix starts the title.

    Titles without a known prefix belong to namespace 0 with prefix ``''``.
    The namespace list is a small fixed table, so it is broadcast.
    """
    named = namespaces.where(F.length("prefix") > 0).select(
        F.col("prefix").alias("_prefix"), F.col("ns_id").alias("_ns")
    )
    with_ns = ranks.withColumn("_head", namespace_prefix(F.col("title"))).join(
        F.broadcast(named), F.col("_head") == F.col("_prefix"), "left"
    )
    return with_ns.select(
        *ranks.columns,
        F.coalesce(F.col("_ns"), F.lit(0)).alias("ns_id"),
        F.coalesce(F.col("_prefix"), F.lit("")).alias("prefix"),
    )


def namespace_rank_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages, rank mass and best rank per title namespace after ten steps."""
    ranks = dump_ranks(spark, table_dir)
    namespaces = load_table(spark, table_dir, "namespaces")
    return (
        _namespaced(ranks, namespaces)
        .groupBy("ns_id", "prefix")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"))
    )


_NAMESPACED_SQL = """,
named AS (
  SELECT r.title, r.rank, coalesce(n.ns_id, 0) AS ns_id, coalesce(n.prefix, '') AS prefix
  FROM r10 r LEFT JOIN namespaces n
    ON n.prefix <> '' AND instr(r.title, ':') > 0
   AND n.prefix = substr(r.title, 1, instr(r.title, ':') - 1)
)"""

NAMESPACE_RANK_SUMMARY_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + _NAMESPACED_SQL
    + """
SELECT ns_id, prefix, count(*) AS pages, sum(rank) AS rank_sum, max(rank) AS max_rank
FROM named GROUP BY ns_id, prefix"""
)


def top_pages_per_namespace(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best pages of every title namespace: ``ns_id, place, title, rank``."""
    ranks = dump_ranks(spark, table_dir)
    namespaces = load_table(spark, table_dir, "namespaces")
    named = _namespaced(ranks, namespaces)
    return top_k_per_group(named, "ns_id", best_first(), k).select("ns_id", "place", "title", "rank")


TOP_PAGES_PER_NAMESPACE_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + _NAMESPACED_SQL
    + f""",
placed AS (
  SELECT ns_id, CAST(row_number() OVER (PARTITION BY ns_id ORDER BY {SIG12.format(col='rank')} DESC, title) AS INTEGER) AS place,
         title, rank
  FROM named
)
SELECT ns_id, place, title, rank FROM placed WHERE place <= 10"""
)


def top_contributors(spark: SparkSession, table_dir: str, k: int = 100, per_page: int = 5) -> DataFrame:
    """For each of the ``k`` best pages, the ``per_page`` sources passing it the most rank.

    The contribution of source q to page p in the last step is
    ``occurrences(q -> p) * rank_9(q) / deg(q)``. The top list is bounded
    (``k`` rows), so it is broadcast to pick the edges that reach it; each
    distinct link is one edge row, so no further aggregation is needed.
    """
    run = rank_lines(_dump(spark, table_dir), iterations=9, id_col="line_id")
    before_last = run.ranks
    final = rank_step(run.graph, before_last)
    best = top_k(final, best_first(), k).select(F.col("title").alias("dst"))
    contributions = edge_contributions(run.graph, before_last).join(F.broadcast(best), "dst")
    order = [significant12(F.col("contribution")).desc(), F.col("src").asc()]
    picked = top_k_per_group(contributions, "dst", order, per_page)
    result = cut_lineage(
        picked.select(F.col("dst").alias("title"), "place", F.col("src").alias("source"), "contribution")
    )
    run.release()
    return result


TOP_CONTRIBUTORS_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + f""",
best AS (
  SELECT title FROM r10 ORDER BY {SIG12.format(col='rank')} DESC, title LIMIT 100
),
contrib AS (
  SELECT o.dst AS title, o.src AS source, sum(r.rank / d.deg) AS contribution
  FROM occ o JOIN best b ON b.title = o.dst
  JOIN r9 r ON r.title = o.src JOIN degrees d ON d.title = o.src
  GROUP BY o.dst, o.src
),
placed AS (
  SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY {SIG12.format(col='contribution')} DESC, source) AS INTEGER) AS place,
         source, contribution
  FROM contrib
)
SELECT title, place, source, contribution FROM placed WHERE place <= 5"""
)
