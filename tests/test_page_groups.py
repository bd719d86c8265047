"""Reach, cores and mutually reachable pages against brute-force versions on made-up graphs."""

from __future__ import annotations

import math

import pytest
from graphs import corpus, known, random_graph

from linkrank.operators import cores
from linkrank.operators.cores import core_numbers
from linkrank.operators.graph import link_summary
from linkrank.operators.links import known_links, numbered_links, page_titles
from linkrank.operators.mutual import mutual_groups
from linkrank.operators.reach import estimated_reach


def tables(spark, graph):
    summary = link_summary(corpus(spark, graph)).cache()
    return known_links(summary), page_titles(summary)


def within(graph, start, clicks=None):
    found, last = {start}, {start}
    while last and clicks != 0:
        last = {target for page in last for target in graph[page]} - found
        found |= last
        clicks = clicks and clicks - 1
    return found


@pytest.mark.parametrize("clicks", [1, 3])
def test_reach_is_close_to_exact_counts(spark, clicks):
    graph = random_graph(3000, 30_000, seed=1) | {"Alone": [], "Self": ["Self", "Missing"]}
    got = {r.title: r.reach for r in estimated_reach(*tables(spark, graph), clicks).collect()}
    exact = {page: len(within(known(graph), page, clicks)) for page in graph}
    assert got.keys() == exact.keys() and max(exact.values()) > (400 if clicks == 3 else 5)
    assert all(abs(got[page] - n) <= math.ceil(0.1 * n) for page, n in exact.items())


def brute_cores(graph):
    near = {page: set() for page in graph}
    for page, targets in graph.items():
        for target in set(targets) - {page}:
            near[page].add(target)
            near[target].add(page)
    cores, k = {}, 0
    while near:
        low = [page for page, others in near.items() if len(others) <= k]
        k += not low
        for page in low:
            cores[page] = k
            for other in near.pop(page):
                near[other].discard(page)
    return cores


@pytest.mark.parametrize("hubs", [0, 4])
def test_cores_match_removal_by_degree(spark, hubs):
    clique = {f"K{a}": [f"K{b}" for b in range(a + 1)] * 2 for a in range(9)}
    chain = {f"C{k}": [f"C{k + 1}"] for k in range(12)} | {"C12": ["K0"]}
    graph = random_graph(80, 260, seed=hubs, hubs=hubs) | clique | chain | {"Alone": ["Alone", "Missing"]}
    got = {r.title: r.core for r in core_numbers(*tables(spark, graph)).collect()}
    assert got == brute_cores(known(graph))
    assert (got["K0"], got["C5"], got["Alone"]) == (8, 1, 0)


@pytest.mark.parametrize("links", [60, 110])
def test_mutual_groups_match_brute_force(spark, links):
    ring = {f"R{k}": [f"R{(k + 1) % 15}"] for k in range(15)}
    pair = {"B": ["A", "R3"], "A": ["B"], "Z1": ["Z2", "A"], "Z2": ["Z1"]}
    graph = random_graph(70, links, seed=links) | ring | pair | {"In": ["R0"], "Self": ["Self"]}
    graph["R7"].append("P000")
    reach = {page: within(known(graph), page) for page in graph}
    groups = {page: sorted(other for other in reach[page] if page in reach[other]) for page in graph}
    rows = mutual_groups(*tables(spark, graph)).collect()
    assert sorted(map(tuple, rows)) == sorted((page, group[0], len(group)) for page, group in groups.items())


def test_graphs_without_links_between_pages(spark):
    links, pages = tables(spark, {"A": ["Missing"], "B": ["B"]})
    assert sorted(map(tuple, mutual_groups(links, pages).collect())) == [("A", "A", 1), ("B", "B", 1)]
    assert sorted(map(tuple, core_numbers(links, pages).collect())) == [("A", 0), ("B", 0)]
    assert sorted(map(tuple, estimated_reach(links, pages, 3).collect())) == [("A", 1), ("B", 1)]


def test_core_rounds_send_no_table_to_every_task(spark, monkeypatch):
    plans, save = [], cores.save_state
    monkeypatch.setattr(cores, "save_state", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or save(rows))
    links, pages = tables(spark, {"A": ["B", "C"], "B": ["C"], "C": ["D"], "D": []})
    assert {r.title: r.core for r in core_numbers(links, pages).collect()} == {"A": 2, "B": 2, "C": 2, "D": 1}
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_reach_through_most_linked_pages(spark):
    graph = random_graph(60, 150, seed=5, hubs=2)
    got = {r.title: r.reach for r in estimated_reach(*tables(spark, graph), 3, most_linked=5).collect()}
    exact = {page: len(within(known(graph), page, 3)) for page in graph}
    assert all(abs(got[page] - n) <= math.ceil(0.1 * n) for page, n in exact.items())


def test_links_and_groups_use_numbers_in_the_order_of_titles(spark):
    links, names = numbered_links(*tables(spark, {"b": ["a", "B"], "a": ["b", "Missing"], "B": []}))
    assert sorted(map(tuple, names.collect())) == [("B", 1), ("a", 2), ("b", 3)]
    assert sorted(map(tuple, links.collect())) == [(2, 3), (3, 1), (3, 2)]
