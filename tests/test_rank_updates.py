"""Incremental rank updates against ranking the edited graph from scratch (made-up graphs)."""

from __future__ import annotations

import numpy as np
import pytest
from graphs import corpus, known, random_graph

from linkrank.operators.graph import link_summary
from linkrank.operators.rank import prepare_rank_graph
from linkrank.operators.rank_updates import update_ranks, with_residuals
from linkrank.plans import edit_jobs, rank_reports
from linkrank.plans.runs import rank_lines


def exact_ranks(graph):
    titles, inner = list(graph), known(graph)
    shares = np.array([[inner[s].count(t) / max(len(graph[s]), 1) for s in titles] for t in titles])
    return dict(zip(titles, np.linalg.solve(np.eye(len(titles)) - 0.85 * shares, np.full(len(titles), 1.0 - 0.85))))


def test_batches_of_edits_reach_the_fixed_point(spark):
    graph = random_graph(25, 60, seed=8)
    apart = {f"Apart{k}": [f"Apart{(k + 1) % 5}"] for k in range(5)}
    graph |= apart | {"P007": ["Born", "Born", "P008"], "P009": ["Gone"], "Gone": ["P001", "P002"]}
    run = rank_lines(corpus(spark, graph))
    # Ten steps are not enough; the first update settles the rest too.
    state, before = with_residuals(run.graph, run.ranks), run.summary
    run.release()
    first = {"P001": ["P003", "Missing"], "Gone": None, "P005": []}
    second = {"Born": ["P002", "Born", "P007"], "P001": ["P004", "Born"], "Gone": ["P006"]}
    got = {}
    for edits in (first, second):
        graph = {t: x for t, x in (graph | edits).items() if x is not None}
        after = link_summary(corpus(spark, graph))
        edited = spark.createDataFrame([(t,) for t in edits], "title string")
        state, moved = update_ranks(state, before, after, edited)
        earlier, got = got, {r.title: r.rank for r in state.collect()}
        assert got == pytest.approx(exact_ranks(graph), rel=1e-6)
        before = after
    # The separate ring had settled, and no edit reaches it.
    assert {t: got[t] for t in apart} == {t: earlier[t] for t in apart} and 0 < moved <= len(graph) - len(apart)


def test_the_edit_feed_updates_ranks_to_those_of_the_merged_corpus(spark, sf_small):
    from linkrank.operators.edits import latest_versions, merge_summary
    from linkrank.sources.tables import load_table

    got = {r.title: r.rank for r in edit_jobs.rank_delta_update(spark, sf_small).collect()}
    latest = latest_versions(load_table(spark, sf_small, "page_edits")).persist()
    fresh = link_summary(latest.where("kind != 'delete'").select("value"))
    graph = prepare_rank_graph(merge_summary(link_summary(load_table(spark, sf_small, "dump_lines")), latest, fresh))
    expected = {r.title: r.rank for r in rank_reports.fixed_point(graph).collect()}
    graph.release()
    latest.unpersist()
    assert got == pytest.approx(expected, rel=1e-6)
