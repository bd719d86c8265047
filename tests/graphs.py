"""Made-up link graphs for tests, as corpus lines and as plain Python sets."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame


def line(title: str, targets: list[str]) -> str:
    return f"<title>{title}</title>" + " ".join(f"[[{t}]]" for t in targets)


def random_graph(pages: int, links: int, seed: int = 0, hubs: int = 0) -> dict[str, list[str]]:
    """Titles with their targets; some targets are no pages, and ``hubs`` pages link to all."""
    rng = random.Random(seed)
    titles = [f"P{k:03d}" for k in range(pages)]
    graph = {t: [] for t in titles}
    for _ in range(links):
        graph[rng.choice(titles)].append(rng.choice([*titles, "Missing", "P001|label"]))
    for t in titles[:hubs]:
        graph[t] += titles
    return graph


def corpus(spark, graph: dict[str, list[str]]) -> DataFrame:
    lines = [(k, line(t, targets)) for k, (t, targets) in enumerate(graph.items())]
    return spark.createDataFrame(lines, "line_id long, value string")


def known(graph: dict[str, list[str]]) -> dict[str, list[str]]:
    """The graph without links to titles that are no pages."""
    return {t: [x for x in targets if x in graph] for t, targets in graph.items()}
