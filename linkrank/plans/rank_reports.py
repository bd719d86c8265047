"""Ranking jobs that look inside the iteration or compare runs.

Per-iteration reports checkpoint every state, so each report row reads a
materialised state instead of replaying the steps before it. Each public
function takes ``(spark, table_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import math

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import (
    DAMPING,
    ITERATIONS,
    RankGraph,
    inbound_totals,
    initial_ranks,
    iterate_ranks,
    rank_step,
    save_state,
    with_titles,
)
from linkrank.plans.corpus_sql import PARSED_LINES_CTE, TEN_STEP_RANKS_CTES, rank_steps_cte
from linkrank.operators.walks import random_walk_ranks
from linkrank.plans.runs import dump_ranks, prepare_lines
from linkrank.sources.ranking_file import parse_ranking_lines
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import save_stage
from linkrank.sources.tables import load_table


def _dump(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "dump_lines").select("line_id", "value")


def _all_states(graph: RankGraph, start: DataFrame, iterations: int) -> list[DataFrame]:
    """States 0..iterations, each saved (see ``save_state``)."""
    states = [save_state(start)]
    for _ in range(iterations):
        states.append(save_state(rank_step(graph, states[-1])))
    return states


def rank_mass_by_iteration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per iteration 0..10: total and maximum rank, share lost to missing targets,
    and rank held by dead-end pages."""
    run = prepare_lines(_dump(spark, table_dir), id_col="line_id")
    graph = run.graph
    states = _all_states(graph, initial_ranks(graph, run.total), ITERATIONS)
    known = graph.pages.select(F.col("title").alias("dst"))
    rows = []
    for i, state in enumerate(states):
        iteration = F.lit(i).cast("int").alias("iteration")
        dead_end = F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("dead_end_rank")
        rows.append(
            state.join(graph.pages, "title").agg(iteration, F.sum("rank").alias("total_rank"), F.max("rank").alias("max_rank"), dead_end)
        )
        # Shares are summed per target first: a missing hub is one row when it meets the pages.
        lost = inbound_totals(graph, state).join(known, "dst", "left_anti")
        rows.append(lost.agg(iteration, F.sum("inbound").alias("lost_share")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    result = cut_lineage(
        every.groupBy("iteration").agg(
            F.sum("total_rank").alias("total_rank"),
            F.max("max_rank").alias("max_rank"),
            F.coalesce(F.sum("lost_share"), F.lit(0.0)).alias("lost_share"),
            F.coalesce(F.sum("dead_end_rank"), F.lit(0.0)).alias("dead_end_rank"),
        )
    )
    run.release()
    return result


def _per_state_sql(body: str, first: int, last: int) -> str:
    return "\nUNION ALL\n".join(body.format(i=i, prev=i - 1) for i in range(first, last + 1))


RANK_MASS_BY_ITERATION_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + """,
missing AS (
  SELECT o.src AS title, count(*) AS m FROM occ o WHERE o.dst NOT IN (SELECT title FROM pages) GROUP BY o.src
)
"""
    + _per_state_sql(
        """SELECT CAST({i} AS INTEGER) AS iteration, sum(r.rank) AS total_rank, max(r.rank) AS max_rank,
       coalesce(sum(CASE WHEN d.deg > 0 THEN r.rank * coalesce(m.m, 0) / d.deg ELSE 0.0 END), 0.0) AS lost_share,
       coalesce(sum(CASE WHEN d.deg = 0 THEN r.rank END), 0.0) AS dead_end_rank
FROM r{i} r JOIN degrees d ON d.title = r.title LEFT JOIN missing m ON m.title = r.title""",
        0,
        10,
    )
)


def convergence_trace(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per step 1..10: largest and total absolute rank change of any page."""
    run = prepare_lines(_dump(spark, table_dir), id_col="line_id")
    states = _all_states(run.graph, initial_ranks(run.graph, run.total), ITERATIONS)
    rows = []
    for i in range(1, len(states)):
        before = states[i - 1].withColumnRenamed("rank", "before")
        change = F.abs(F.col("rank") - F.col("before"))
        rows.append(
            states[i].join(before, "title").agg(
                F.lit(i).cast("int").alias("iteration"),
                F.max(change).alias("max_abs_change"),
                F.sum(change).alias("sum_abs_change"),
            )
        )
    result = cut_lineage(reduce(DataFrame.unionByName, rows))
    run.release()
    return result


CONVERGENCE_TRACE_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + "\n"
    + _per_state_sql(
        """SELECT CAST({i} AS INTEGER) AS iteration, max(abs(a.rank - b.rank)) AS max_abs_change,
       sum(abs(a.rank - b.rank)) AS sum_abs_change
FROM r{i} a JOIN r{prev} b ON a.title = b.title""",
        1,
        10,
    )
)


def steps_to_fixed_point(pages: int, tolerance: float, damping: float = DAMPING) -> int:
    """Steps after which ranks of ``pages`` pages are within ``tolerance`` of the fixed point.

    The ranks at the start and at the fixed point sum to at most ``pages``
    each in distance, and every step shrinks the distance by ``damping``.
    """
    return math.ceil(math.log(max(pages, 1) / (tolerance * (1.0 - damping))) / -math.log(damping))


def _best_mix(products: list[list[float]]) -> list[float]:
    """Weights with sum one for which the mixed changes are smallest, from the changes' products with one another."""
    sizes = np.sqrt(np.diag(products))
    scaled = np.array(products) / np.outer(sizes, sizes) + 1e-15 * np.eye(len(sizes))
    weights = np.linalg.lstsq(scaled, 1.0 / sizes, rcond=None)[0] / sizes
    return (weights / weights.sum()).tolist()


def settled_ranks(graph: RankGraph, tolerance: float = 1e-7, round_steps: int = 3, mixed: int = 4) -> DataFrame:
    """``title, rank, residual`` at the step's fixed point; ``residual`` is what one more step adds.

    Ranks are within ``tolerance`` of the fixed point, relative to it, once a
    round changes no page by more than ``tolerance * (1 - d)``: a step is linear,
    and the same sum over ``1 - d`` is the rank itself. This holds for any number
    of pages.

    Where pages link in circles, plain steps take long to settle. Every round
    therefore starts from a mix of what the last ``mixed`` rounds came to. The
    mix has the same mix of their changes, so the weights that make it smallest
    follow from the sums of products of the changes; only these few sums reach
    the driver. Should rounding keep changes above the bound, the number of
    plain steps that suffices from any start ends the loop.
    """
    numbered, names = graph.numbered()
    start = initial_ranks(numbered, graph.total_lines)
    none = F.array().cast("array<double>")
    state = start.select("title", F.array("rank").alias("ranks"), none.alias("changes"))
    done, enough, weights = 0, steps_to_fixed_point(numbered.pages.count(), tolerance), [1.0]
    while True:
        mix = reduce(Column.__add__, [F.lit(w) * F.get("ranks", F.lit(k)) for k, w in enumerate(weights)])
        ranks = state.select("title", mix.alias("rank"))
        for _ in range(round_steps):
            ranks = rank_step(numbered, ranks)
        newest = lambda value, name: F.slice(F.concat(F.array(value), name), 1, mixed).alias(name)
        earlier = state.select("title", mix.alias("before"), "ranks", "changes").hint("merge")
        state = save_state(
            ranks.join(earlier, "title").select("title", newest(F.col("rank"), "ranks"), newest(F.col("rank") - F.col("before"), "changes"))
        )
        done += round_steps
        kept = range(min(done // round_steps, mixed))
        change = [F.get("changes", F.lit(k)) for k in kept]
        pairs = [(a, b) for a in kept for b in kept if a <= b]
        found = state.agg(F.max(F.abs(change[0])), *[F.sum(change[a] * change[b]) for a, b in pairs]).first()
        if found[0] is None or found[0] <= tolerance * (1.0 - DAMPING) or done >= enough:
            break
        products = dict(zip(pairs, found[1:]))
        weights = _best_mix([[products[min(a, b), max(a, b)] for b in kept] for a in kept])
    last = state.select("title", F.get("ranks", F.lit(0)).alias("rank"))
    following = rank_step(numbered, last).withColumnRenamed("rank", "next")
    settled = last.join(following.hint("merge"), "title").select("title", "rank", (F.col("next") - F.col("rank")).alias("residual"))
    return save_state(with_titles(settled, names))


def fixed_point(graph: RankGraph, tolerance: float = 1e-7) -> DataFrame:
    """Ranks until the update stops changing them: the step's fixed point (see ``settled_ranks``)."""
    return settled_ranks(graph, tolerance).select("title", (F.col("rank") + F.col("residual")).alias("rank"))


def rank_until_converged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ranks of the dump at the fixed point of the damped update, however many steps it takes."""
    run = prepare_lines(_dump(spark, table_dir), id_col="line_id")
    ranks = fixed_point(run.graph)
    run.release()
    return ranks


def warm_start_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten steps from an earlier run's saved ranks (``1/N`` for pages it lacks)."""
    run = prepare_lines(_dump(spark, table_dir), id_col="line_id")
    saved = load_table(spark, table_dir, "rank_state").select("title", F.col("rank").alias("saved"))
    start = initial_ranks(run.graph, run.total).join(saved, "title", "left").select(
        "title", F.coalesce(F.col("saved"), F.col("rank")).alias("rank")
    )
    ranks = iterate_ranks(run.graph, start, ITERATIONS)
    run.release()
    return ranks


WARM_START_RANK_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
r0 AS (
  SELECT p.title, coalesce(s.rank, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM line_total) AS DOUBLE)) AS rank
  FROM pages p LEFT JOIN rank_state s ON s.title = p.title
),"""
    + rank_steps_cte(10)
    + "\nSELECT title, rank FROM r10"
)


def parse_ranking_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parses a published ranking file's lines into ``entry_id, title, rank``.

    Bad non-empty lines are written to a quarantine table with their
    ``entry_id`` and reason; empty lines are skipped.
    """
    parsed = parse_ranking_lines(load_table(spark, table_dir, "ranking_lines"))
    bad = parsed.where(F.col("problem").isNotNull() & (F.col("problem") != "empty")).select(
        "entry_id", F.col("problem").alias("reason")
    )
    save_stage(bad, fresh_folder(spark, "quarantine-ranking"))
    return parsed.where(F.col("problem").isNull()).select("entry_id", "title", "rank")


# Ranking lines split at the last tab (after dropping one trailing CR).
RANKING_LINES_CTE = r"""
stripped AS (
  SELECT entry_id, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM ranking_lines
),
split AS (
  SELECT entry_id, v, length(v) - instr(reverse(v), chr(9)) + 1 AS tab_at, instr(v, chr(9)) > 0 AS has_tab
  FROM stripped
),
typed AS (
  SELECT entry_id, has_tab, v,
         CASE WHEN has_tab THEN left(v, tab_at - 1) END AS title,
         CASE WHEN has_tab THEN TRY_CAST(trim(substr(v, tab_at + 1)) AS DOUBLE) END AS rank
  FROM split
),
good AS (
  SELECT entry_id, title, rank FROM typed
  WHERE v <> '' AND has_tab AND title <> '' AND rank IS NOT NULL AND isfinite(rank)
)"""

PARSE_RANKING_FILE_SQL = "WITH " + RANKING_LINES_CTE + "\nSELECT entry_id, title, rank FROM good"


def rank_movers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Old published rank against the current corpus's rank, title by title."""
    parsed = parse_ranking_lines(load_table(spark, table_dir, "ranking_lines"))
    old = (
        parsed.where(F.col("problem").isNull())
        .groupBy("title")
        .agg(F.min(F.struct("entry_id", "rank")).alias("first"))
        .select("title", F.col("first.rank").alias("old_rank"))
    )
    new = dump_ranks(spark, table_dir).withColumnRenamed("rank", "new_rank")
    return old.join(new, "title", "full").select(
        "title", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change")
    )


RANK_MOVERS_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + ","
    + RANKING_LINES_CTE
    + """,
old AS (SELECT title, arg_min(rank, entry_id) AS old_rank FROM good GROUP BY title)
SELECT coalesce(o.title, n.title) AS title, o.old_rank, n.rank AS new_rank, n.rank - o.old_rank AS change
FROM old o FULL OUTER JOIN r10 n ON n.title = o.title"""
)


def approx_rank_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile ranks (``q, rank``).

    Uses Spark's mergeable quantile sketch; ``accuracy`` bounds the rank
    error to ``1 / accuracy`` of the pages, well inside one percent.
    """
    qs = [0.5, 0.9, 0.99]
    ranks = dump_ranks(spark, table_dir)
    picked = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return picked.select(
        F.posexplode("v").alias("i", "rank")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "rank")



def approx_rank_random_walks(spark: SparkSession, table_dir: str, walkers: int = 32) -> DataFrame:
    """Fast approximate ranks from simulated damped random walks: ``title, rank``.

    Estimates the update's fixed point (see ``operators.walks``); with
    ``walkers`` walks per page the error of a page's rank shrinks like
    ``1 / sqrt(walkers * rank)``.
    """
    run = prepare_lines(_dump(spark, table_dir), id_col="line_id")
    ranks = cut_lineage(random_walk_ranks(run.graph, walkers=walkers))
    run.release()
    return ranks
