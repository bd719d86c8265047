"""Reports on pages in the link graph against brute-force versions on made-up graphs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from graphs import corpus, known, random_graph
from pyspark.sql import functions as F

from linkrank.operators import related
from linkrank.operators.clicks import click_distances
from linkrank.operators.graph import link_summary
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.links import known_links, page_titles
from linkrank.operators.related import related_pages
from linkrank.plans.page_reports import rank_by_origin, rank_without_busiest
from linkrank.plans.runs import rank_lines


def links_of(spark, graph):
    return known_links(link_summary(corpus(spark, graph)))


def brute_related(graph, k):
    linkers = {t: {s for s, targets in graph.items() if t in targets} for t in graph}
    for t, own in linkers.items():
        scored = [(-len(own & x) / len(own | x), other, len(own & x)) for other, x in linkers.items() if other != t and own & x]
        for place, (score, other, shared) in enumerate(sorted(scored)[:k], 1):
            yield t, place, other, shared, -score


@pytest.mark.parametrize("hubs, many_targets", [(0, 1000), (1, 20), (3, 5), (3, 1000)])
def test_related_pages_match_brute_force(spark, hubs, many_targets):
    graph = random_graph(60, 150, seed=hubs, hubs=hubs)
    links = links_of(spark, graph).select("src", "dst")
    got = sorted(map(tuple, related_pages(links, k=4, many_targets=many_targets).collect()))
    assert got == sorted(brute_related(known(graph), 4))


def test_a_page_that_links_to_everything_forms_no_pairs(spark):
    pages = [f"Q{k}" for k in range(3000)]
    graph = {"All": pages, "Q1": ["Q5", "Q6"], **{p: [] for p in pages if p != "Q1"}}
    found = related_pages(links_of(spark, graph).select("src", "dst"), k=2)
    best = {(r.title, r.related): (r.shared, r.score) for r in found.collect()}
    assert best[("Q5", "Q6")] == (2, 1.0) and best[("Q7", "Q0")] == (1, 1.0)
    assert len(best) == 2 * len(pages)


def brute_clicks(graph, starts):
    found, last = {s: (0, s) for s in starts}, {s: s for s in starts}
    while last:
        following = {}
        for page, start in last.items():
            for target in graph[page]:
                if target not in found:
                    following[target] = min(start, following.get(target, start))
        clicks = 1 + max(c for c, _ in found.values())
        found |= {page: (clicks, start) for page, start in following.items()}
        last = following
    return found


def test_clicks_match_brute_force_with_ties_and_a_long_chain(spark):
    chain = {f"C{k}": [f"C{k + 1}"] for k in range(55)} | {"C55": ["C3"]}
    graph = random_graph(50, 70, seed=4) | chain | {"S2": ["P001", "C0"], "S1": ["P002", "C0", "S1"], "S3": ["S2"], "Alone": []}
    starts = ["S1", "S2", "P010"]
    got = click_distances(links_of(spark, graph), spark.createDataFrame([(s,) for s in starts], "title string"))
    expected = brute_clicks(known(graph), starts)
    assert {r.title: (r.clicks, r.start) for r in got.collect()} == expected
    assert expected["C55"] == (56, "S1") and "Alone" not in expected


def test_hub_scores_match_a_matrix_and_stay_finite(spark):
    graph = random_graph(40, 120, seed=5, hubs=12)
    titles, inner = list(graph), known(graph)
    matrix = np.array([[inner[s].count(t) for t in titles] for s in titles], dtype=float)
    hub = np.ones(len(titles))
    for _ in range(10):
        authority = matrix.T @ hub
        hub = matrix @ authority
    summary = link_summary(corpus(spark, graph))
    got = {r.title: r for r in hubs_and_authorities(known_links(summary), page_titles(summary)).collect()}
    assert [got[t].authority for t in titles] == pytest.approx(list(authority / np.linalg.norm(authority)), abs=1e-12)
    assert [got[t].hub for t in titles] == pytest.approx(list(hub / np.linalg.norm(hub)), abs=1e-12)


def test_pages_without_links_have_no_hub_scores(spark):
    summary = link_summary(corpus(spark, {"A": ["Missing"], "B": []}))
    got = hubs_and_authorities(known_links(summary), page_titles(summary)).collect()
    assert sorted(map(tuple, got)) == [("A", 0.0, 0.0), ("B", 0.0, 0.0)]


def test_ranks_by_origin_add_up_to_the_ordinary_rank(spark):
    graph = random_graph(30, 90, seed=6)
    graph = {("Help:" + t if k % 3 == 0 else t): ["Help:" + x if x[-1] in "036" else x for x in targets] for k, (t, targets) in enumerate(graph.items())}
    namespaces = spark.createDataFrame([(0, "", True), (12, "Help", False), (14, "Unused", False)], "ns_id int, prefix string, content boolean")
    rows = rank_by_origin(link_summary(corpus(spark, graph)), namespaces).collect()
    ranks = {r.title: r.rank for r in rank_lines(corpus(spark, graph)).ranks.collect()}
    added = dict.fromkeys(graph, 0.0)
    for r in rows:
        added[r.title] += r.rank
    assert added == pytest.approx(ranks, rel=1e-12)
    assert {r.ns_id for r in rows} == {0, 12} and len(rows) > len(graph)


def test_sensitivity_equals_two_full_rankings(spark):
    graph = random_graph(30, 90, seed=7)
    graph["P004"] += ["P009"] * 40 + ["P004"] * 99
    got = {r.title: r for r in rank_without_busiest(link_summary(corpus(spark, graph))).collect()}
    before = {r.title: r.rank for r in rank_lines(corpus(spark, graph)).ranks.collect()}
    after = {r.title: r.rank for r in rank_lines(corpus(spark, {t: x for t, x in graph.items() if t != "P009"})).ranks.collect()}
    place = lambda ranks, t: 1 + sum(float(f"{r:.11e}") > float(f"{ranks[t]:.11e}") for r in ranks.values())
    assert (got["P009"].rank_after, got["P009"].position_after, got["P009"].ratio) == (None, None, None)
    for t, r in got.items():
        assert (r.rank_before, r.position_before) == (pytest.approx(before[t]), place(before, t))
        if t != "P009":
            assert (r.rank_after, r.position_after) == (pytest.approx(after[t]), place(after, t))
            assert r.ratio == pytest.approx(after[t] / before[t])


def test_pairs_of_related_pages_are_counted_where_they_are_formed(spark, monkeypatch):
    links = spark.createDataFrame([(s, d) for s in range(3) for d in range(10, 15 + s)], "src long, dst long")
    pages = links.groupBy(F.col("dst").alias("title")).agg(F.count("*").alias("linkers"), F.lit(0).cast("long").alias("bits"))
    whole = related._pairs(links, pages, 10)
    assert not re.search(r"hashpartitioning\([^)]*related", whole._jdf.queryExecution().executedPlan().toString())
    expected = sorted(map(tuple, whole.collect()))
    assert (10, 16, 1, 3, 1) in expected and len(expected) == 7 * 6
    # Long lists of targets are split; the pairs stay the same.
    monkeypatch.setattr(related, "MANY_TARGETS", 2)
    assert sorted(map(tuple, related._pairs(links, pages, 10).collect())) == expected
