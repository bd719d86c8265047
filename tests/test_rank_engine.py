"""The damped update on the hand-checkable graph and the published values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from fixtures import (
    HAND_GRAPH,
    HAND_GRAPH_OUTLINKS,
    HAND_GRAPH_RANKS,
    PUBLISHED_PADDING,
    PUBLISHED_RANKS,
    PUBLISHED_SUBGRAPHS,
)
from linkrank.operators.graph import build_link_graph, line_count, link_summary
from linkrank.operators.rank import (
    RankGraph,
    inbound_totals,
    initial_ranks,
    iterate_ranks,
    known_page_inbound,
    prepare_rank_graph,
    rank_step,
)
from linkrank.operators.walks import random_walk_ranks
from linkrank.plans.runs import rank_lines
from linkrank.sources.stages import load_stage, save_stage
from linkrank.sources.scratch import fresh_folder


def corpus(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def as_dict(df, key="title", value="rank"):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, tol=1e-12):
    assert set(a) == set(b)
    for k in a:
        assert math.isclose(a[k], b[k], rel_tol=tol, abs_tol=tol), (k, a[k], b[k])


@pytest.fixture(scope="module")
def hand(spark):
    summary = link_summary(corpus(spark, HAND_GRAPH)).persist()
    graph = prepare_rank_graph(summary)
    yield summary, graph
    graph.release()


def test_graph_and_count(spark, hand):
    summary, graph = hand
    assert as_dict(build_link_graph(summary), value="outlinks") == HAND_GRAPH_OUTLINKS
    assert line_count(summary).first()["total"] == 7
    assert graph.total_lines == 7


@pytest.mark.parametrize("steps", [1, 2, 10])
def test_hand_graph_ranks(spark, hand, steps):
    _, graph = hand
    ranks = iterate_ranks(graph, initial_ranks(graph, graph.total_lines), steps)
    close(as_dict(ranks), HAND_GRAPH_RANKS[steps])


def test_contributions_and_known_pages(spark, hand):
    _, graph = hand
    start = initial_ranks(graph, 7)
    inbound = as_dict(inbound_totals(graph, start), key="dst", value="inbound")
    # Missing and the labelled link keep their share; D gets a third of C's rank.
    close(inbound, {"B": 2 / 28, "C": 1 / 28 + 1 / 14 + 1 / 21, "Missing": 1 / 28, "A|label": 1 / 14,
                    "A": 1 / 21 + 1 / 7, "D": 1 / 21})
    known = as_dict(known_page_inbound(graph, start), value="inbound")
    assert set(known) == set(HAND_GRAPH_OUTLINKS)
    assert known["E"] == 0.0


def test_base_rank_is_computed_not_literal(spark, hand):
    _, graph = hand
    ranks = as_dict(rank_step(graph, initial_ranks(graph, 7)))
    assert ranks["E"] == 1.0 - 0.85 != 0.15


def test_published_values(spark):
    lines = PUBLISHED_SUBGRAPHS + [f"<title>Pad {i}</title>" for i in range(PUBLISHED_PADDING)]
    run = rank_lines(corpus(spark, lines))
    ranks = as_dict(run.ranks)
    run.release()
    assert run.total == 2427
    for title, value in PUBLISHED_RANKS.items():
        assert ranks[title] == pytest.approx(value, rel=1e-12)
    assert ranks["Pad 0"] == 1.0 - 0.85


def test_salted_graph_gives_the_same_ranks(spark, hand):
    summary, _ = hand
    salted = prepare_rank_graph(summary, targets_per_bucket=1, max_fanout=3)
    assert salted.salted
    ranks = iterate_ranks(salted, initial_ranks(salted, 7), 10)
    close(as_dict(ranks), HAND_GRAPH_RANKS[10])
    salted.release()


def test_line_order_and_partitions_do_not_matter(spark):
    lines = HAND_GRAPH * 3
    a = rank_lines(corpus(spark, lines))
    b = rank_lines(corpus(spark, list(reversed(lines))).repartition(5))
    close(as_dict(a.ranks), as_dict(b.ranks))
    a.release()
    b.release()


def test_page_set_stays_and_ranks_stay_above_base(spark, hand):
    _, graph = hand
    ranks = initial_ranks(graph, 7)
    for _ in range(3):
        ranks = rank_step(graph, ranks)
        got = as_dict(ranks)
        assert set(got) == set(HAND_GRAPH_OUTLINKS)
        assert min(got.values()) >= 1.0 - 0.85


def test_resume_after_save_equals_straight_run(spark, hand):
    _, graph = hand
    four = iterate_ranks(graph, initial_ranks(graph, 7), 4)
    path = fresh_folder(spark, "test-state")
    save_stage(four, path)
    resumed = iterate_ranks(graph, load_stage(spark, path, "title string, rank double"), 6)
    close(as_dict(resumed), HAND_GRAPH_RANKS[10])


def test_fixed_point_matches_linear_solve(spark, hand):
    """Many steps reach the solution of r = (1 - d) + d M^T r (brute force)."""
    _, graph = hand
    titles = sorted(HAND_GRAPH_OUTLINKS)
    index = {t: i for i, t in enumerate(titles)}
    m = np.zeros((len(titles), len(titles)))
    for src, targets in HAND_GRAPH_OUTLINKS.items():
        for t in targets:
            if t in index:
                m[index[t], index[src]] += 1.0 / len(targets)
    exact = np.linalg.solve(np.eye(len(titles)) - 0.85 * m, np.full(len(titles), 0.15))
    ranks = as_dict(iterate_ranks(graph, initial_ranks(graph, 7), 150))
    for t in titles:
        assert ranks[t] == pytest.approx(exact[index[t]], rel=1e-9)


def test_step_plan_has_no_python_and_no_edge_shuffle(spark, hand):
    _, graph = hand
    graph = RankGraph(graph.pages, graph.edges, graph.salted, graph.total_lines)
    step = rank_step(graph, rank_step(graph, initial_ranks(graph, 7)))
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ShuffledHashJoin" not in plan and "BroadcastHashJoin" not in plan
    step.collect()
    # Only the per-target sums move: one exchange per step, on dst; the
    # persisted pages and edges are read where they are.
    moves = exchanges_outside_cache(step._jdf.queryExecution().executedPlan())
    assert len(moves) == 2 and all(m.startswith("hashpartitioning(dst") for m in moves), moves


def exchanges_outside_cache(plan) -> list[str]:
    """Shuffle exchanges of a physical plan, not descending into cached tables."""
    name = plan.nodeName()
    if name == "InMemoryTableScan":
        return []
    if name == "AdaptiveSparkPlan":
        return exchanges_outside_cache(plan.executedPlan())
    if "QueryStage" in name:
        return exchanges_outside_cache(plan.plan())
    found = [plan.outputPartitioning().toString()] if name == "Exchange" else []
    children = plan.children()
    for i in range(children.size()):
        found += exchanges_outside_cache(children.apply(i))
    return found


def test_many_walks_meet_the_fixed_point(spark, hand):
    summary, graph = hand
    exact = as_dict(iterate_ranks(graph, initial_ranks(graph, 7), 60))
    salted = prepare_rank_graph(summary, targets_per_bucket=1, max_fanout=2)
    for layout in (graph, salted):
        walked = as_dict(random_walk_ranks(layout, walkers=100_000))
        assert set(walked) == set(exact)
        for title, rank in exact.items():
            assert walked[title] == pytest.approx(rank, rel=0.01)
    salted.release()


def test_salted_step_moves_only_shares_and_sums(spark, hand):
    summary, _ = hand
    salted = prepare_rank_graph(summary, targets_per_bucket=1, max_fanout=3)
    step = rank_step(salted, initial_ranks(salted, 7))
    step.collect()
    moves = sorted(exchanges_outside_cache(step._jdf.queryExecution().executedPlan()))
    # The page-sized shares go to the edge buckets; the edges stay in place.
    assert len(moves) == 2
    assert moves[0].startswith("hashpartitioning(dst") and moves[1].startswith("hashpartitioning(src")
    salted.release()


def test_several_steps_run_on_numbers_without_lost_links(spark, hand):
    _, graph = hand
    numbered, names = graph.numbered()
    assert names.count() == len(HAND_GRAPH_OUTLINKS)
    assert dict(numbered.edges.dtypes)["dst"] == dict(numbered.pages.dtypes)["title"] == "bigint"
    inner = {(s, t) for s, targets in HAND_GRAPH_OUTLINKS.items() for t in targets if t in HAND_GRAPH_OUTLINKS}
    assert numbered.edges.count() == len(inner)
