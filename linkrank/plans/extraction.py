"""Extraction and stage jobs: corpus lines to titles, links, graph and count.

Each public function takes ``(spark, table_dir)`` and returns a DataFrame.
Stage jobs save their output as typed Parquet stage tables under a new
folder of the checkpoint root and return what they read back, so a later
job can start from the saved stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.extract import extract_links as links_of
from linkrank.operators.extract import extract_pages as pages_of
from linkrank.operators.graph import build_link_graph as graph_of
from linkrank.operators.graph import count_pages as count_of
from linkrank.operators.graph import line_count, link_summary
from linkrank.operators.rank import starting_rank
from linkrank.plans.corpus_sql import PARSED_LINES_CTE
from linkrank.sources.corpus import read_corpus as read_lines
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import (
    COUNT_SCHEMA,
    GRAPH_SCHEMA,
    RANK_STATE_SCHEMA,
    load_stage,
    save_stage,
)
from linkrank.sources.tables import load_table, table_path


def _dump(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "dump_lines")


def read_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every dump line as one ``value`` row, byte for byte, with a declared schema."""
    return read_lines(spark, [table_path(table_dir, "dump_lines")], fmt="parquet")


READ_CORPUS_SQL = "SELECT value FROM dump_lines"


def extract_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """``line_id, title`` for every dump line with a non-blank title."""
    return pages_of(_dump(spark, table_dir))


EXTRACT_PAGES_SQL = "WITH " + PARSED_LINES_CTE + "\nSELECT line_id, title FROM titled"


def extract_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every link occurrence: ``line_id, title, ordinal, target``."""
    return links_of(_dump(spark, table_dir))


EXTRACT_LINKS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT line_id, title, CAST(generate_subscripts(targets, 1) AS INTEGER) AS ordinal, unnest(targets) AS target
FROM line_links"""
)


def build_link_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    """One adjacency row per page: ``title, outlinks`` (sorted, every occurrence)."""
    return graph_of(link_summary(_dump(spark, table_dir), id_col="line_id"))


# Adjacency lists: every page with all its targets, sorted, empty when none.
LINK_GRAPH_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT p.title,
       coalesce(list_sort(list(o.dst) FILTER (WHERE o.dst IS NOT NULL)), CAST([] AS VARCHAR[])) AS outlinks
FROM pages p LEFT JOIN occ o ON o.src = p.title
GROUP BY p.title"""
)
BUILD_LINK_GRAPH_SQL = LINK_GRAPH_SQL


def count_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row ``total``: non-empty dump lines (the N of the ranking)."""
    return count_of(_dump(spark, table_dir).select("value"))


COUNT_PAGES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total FROM dump_lines WHERE value <> ''"


def stage_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saves the link graph as a typed stage table and returns it as read back."""
    path = fresh_folder(spark, "graph-stage")
    save_stage(graph_of(link_summary(_dump(spark, table_dir), id_col="line_id")), path)
    return load_stage(spark, path, GRAPH_SCHEMA)


STAGE_ROUNDTRIP_SQL = LINK_GRAPH_SQL


def extract_graph_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Graph-extraction job: dump lines to the saved adjacency stage table."""
    return stage_roundtrip(spark, table_dir)


EXTRACT_GRAPH_STAGE_SQL = LINK_GRAPH_SQL


def count_lines_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line-count job: saves the one-row non-empty line count as a stage table."""
    path = fresh_folder(spark, "count-stage")
    save_stage(count_of(_dump(spark, table_dir).select("value")), path)
    return load_stage(spark, path, COUNT_SCHEMA)


COUNT_LINES_STAGE_SQL = COUNT_PAGES_SQL


def initialize_rank_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saves rank state zero: every page at ``1/N`` beside its sorted outlinks."""
    summary = cut_lineage(link_summary(_dump(spark, table_dir), id_col="line_id"))
    start = starting_rank(line_count(summary).first()["total"])
    state = graph_of(summary).select("title", start.alias("rank"), "outlinks", F.lit(0).alias("iteration"))
    path = fresh_folder(spark, "rank-state-0")
    save_stage(state, path)
    return load_stage(spark, path, RANK_STATE_SCHEMA).select("title", "rank", "outlinks")


INITIALIZE_RANK_STATE_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
graph AS (
  SELECT p.title,
         coalesce(list_sort(list(o.dst) FILTER (WHERE o.dst IS NOT NULL)), CAST([] AS VARCHAR[])) AS outlinks
  FROM pages p LEFT JOIN occ o ON o.src = p.title
  GROUP BY p.title
)
SELECT title, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM line_total) AS DOUBLE) AS rank, outlinks FROM graph"""
)
