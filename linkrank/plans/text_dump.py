"""The whole ranking from raw text files to a ranking file, stage by stage.

Every stage reads its input from a path and writes its result to another one, so
that any of them can run alone. ``rank_text_dump`` runs them all below one working
folder and picks up where an earlier run stopped:

    links-<run>          link graph: title, target, n
    line-count-<run>     number of non-empty lines
    ranks-<step>-<run>   title, rank after this many steps

Only complete results count. A run never writes into a folder of another run,
so a half-written one left by a stop does no harm. A rank state goes once its
successor is complete, if the same run wrote it; older runs' folders stay for
whoever owns them to delete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import line_count, link_summary
from linkrank.operators.links import page_titles
from linkrank.operators.ordering import best_first
from linkrank.operators.rank import ITERATIONS, RankGraph, prepare_rank_graph, rank_step, starting_rank
from linkrank.sources.corpus import read_corpus
from linkrank.sources.ranking_file import read_ranking_file, write_ranking_file
from linkrank.sources.stages import (
    COUNT_SCHEMA,
    complete_stages,
    delete_stage,
    load_stage,
    path_exists,
    save_stage,
)

LINKS_SCHEMA = "title string, target string, n bigint"
RANKS_SCHEMA = "title string, rank double"


def extract_links_stage(spark: SparkSession, dump: str | Sequence[str], links: str) -> None:
    """Text files to the link graph: distinct links with their occurrences, and each page's lines."""
    save_stage(link_summary(read_corpus(spark, dump)), links)


def count_lines_stage(spark: SparkSession, links: str, count: str) -> None:
    """Link graph to the number of non-empty lines."""
    save_stage(line_count(load_stage(spark, links, LINKS_SCHEMA)), count)


def start_ranks_stage(spark: SparkSession, links: str, count: str, ranks: str) -> None:
    """Link graph and line count to every page's starting rank."""
    total = load_stage(spark, count, COUNT_SCHEMA).first()["total"]
    pages = page_titles(load_stage(spark, links, LINKS_SCHEMA))
    save_stage(pages.select("title", starting_rank(total).alias("rank")), ranks)


def rank_step_stage(spark: SparkSession, links: str, before: str, after: str) -> None:
    """One damped step from a saved rank state to the next."""
    graph = prepare_rank_graph(load_stage(spark, links, LINKS_SCHEMA))
    save_stage(rank_step(graph, load_stage(spark, before, RANKS_SCHEMA)), after)
    graph.release()


def write_ranking_stage(spark: SparkSession, ranks: str, ranking: str) -> None:
    """A saved rank state to one ``title<TAB>rank`` file, highest rank first."""
    write_ranking_file(load_stage(spark, ranks, RANKS_SCHEMA), ranking, best_first())


def _newest(spark: SparkSession, work: str, pattern: str) -> tuple[int, str | None]:
    """Number and path of the complete stage below ``work`` with the highest number in its name."""
    found = [(int(m[1] or 0), name) for name in complete_stages(spark, work) if (m := re.fullmatch(pattern, name))]
    number, name = max(found, default=(0, None))
    return number, name and f"{work}/{name}"


def rank_text_dump(
    spark: SparkSession,
    dump: str | Sequence[str],
    work: str,
    ranking: str,
    iterations: int = ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Ranks text files with one page per line and returns ``title, rank`` as read back from the ranking file.

    ``work`` holds the stages; a later call with the same folder goes on from
    the newest complete ones. ``ranking`` is the folder of the ranking file and
    must not exist. ``stop_after`` ends the run after that many steps, with the
    state saved and nothing returned.
    """
    if path_exists(spark, ranking):
        raise FileExistsError(f"output folder {ranking} exists already")
    work, run = work.rstrip("/"), uuid.uuid4().hex[:8]
    _, links = _newest(spark, work, r"links()-\w+")
    if links is None:
        extract_links_stage(spark, dump, links := f"{work}/links-{run}")
    _, count = _newest(spark, work, r"line-count()-\w+")
    if count is None:
        count_lines_stage(spark, links, count := f"{work}/line-count-{run}")
    done, state = _newest(spark, work, r"ranks-(\d+)-\w+")
    if state is None:
        start_ranks_stage(spark, links, count, state := f"{work}/ranks-0000-{run}")
    last = iterations if stop_after is None else min(stop_after, iterations)
    if done < last:
        graph = prepare_rank_graph(load_stage(spark, links, LINKS_SCHEMA))
        for step in range(done + 1, last + 1):
            state = _save_next(spark, graph, state, f"{work}/ranks-{step:04d}-{run}", run)
        graph.release()
    if stop_after is not None and stop_after < iterations:
        return None
    write_ranking_stage(spark, state, ranking)
    return read_ranking_file(spark, ranking)


def _save_next(spark: SparkSession, graph: RankGraph, before: str, after: str, run: str) -> str:
    save_stage(rank_step(graph, load_stage(spark, before, RANKS_SCHEMA)), after)
    if before.endswith(f"-{run}"):
        delete_stage(spark, before)
    return after
