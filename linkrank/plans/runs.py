"""Shared building blocks of the ranking jobs: parse once, rank, release.

A :class:`RankRun` holds the materialised link summary of a corpus, the
persisted rank graph derived from it, the line count N and the final ranks.
Every job that needs final ranks starts from :func:`rank_lines`, so the
corpus is scanned and parsed exactly once per job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import link_summary, summary_from_adjacency
from linkrank.operators.rank import (
    DAMPING,
    ITERATIONS,
    RankGraph,
    initial_ranks,
    iterate_ranks,
    prepare_rank_graph,
)
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table


@dataclass
class RankRun:
    summary: DataFrame
    graph: RankGraph
    total: int
    ranks: DataFrame | None = None

    def release(self) -> None:
        self.graph.release()


def prepare_lines(lines: DataFrame, id_col: str | None = None) -> RankRun:
    """Parses a corpus and builds its rank graph, without iterating.

    The link summary is written once under the checkpoint folder; the page
    and edge tables are derived from it.
    """
    summary = cut_lineage(link_summary(lines, id_col=id_col))
    graph = prepare_rank_graph(summary)
    return RankRun(summary=summary, graph=graph, total=graph.total_lines)


def rank_lines(
    lines: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    id_col: str | None = None,
    on_step=None,
) -> RankRun:
    """Ranks a corpus from ``1/N`` with ``iterations`` damped steps."""
    run = prepare_lines(lines, id_col=id_col)
    start = initial_ranks(run.graph, run.total)
    run.ranks = iterate_ranks(run.graph, start, iterations, damping, on_step=on_step)
    return run


def dump_ranks(spark: SparkSession, table_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Final ranks ``title, rank`` of the dump_lines corpus (graph released)."""
    run = rank_lines(load_table(spark, table_dir, "dump_lines").select("line_id", "value"), iterations, id_col="line_id")
    run.release()
    return run.ranks


def state_graph(state: DataFrame) -> RankGraph:
    """Rank graph of a saved rank state: every row is a page with its outlinks."""
    summary = cut_lineage(summary_from_adjacency(state.select("title", "outlinks")))
    return prepare_rank_graph(summary)


def state_ranks(state: DataFrame) -> DataFrame:
    """The ``title, rank`` columns of a rank state."""
    return state.select("title", F.col("rank").cast("double").alias("rank"))
