"""Several ranks for every page, carried over one link graph together.

A page's ``rank`` is an array here, one number for each question asked at once:
how much comes from each namespace, or how ranks look with and without a page.
All numbers of a page travel in one row, so a step costs one shuffle as for a
single rank.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import laid_out
from linkrank.operators.rank import ITERATIONS, RankGraph, page_shares, save_state, with_titles

_SAVE_EVERY = 3


def numbers(values: list[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def iterate_vectors(
    graph: RankGraph,
    marks: dict[str, Column],
    start: list[Column],
    update: Callable[[list[Column]], list[Column]],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """``title, rank``: every page's numbers after some steps.

    ``start`` gives a page's first numbers and ``update`` its next ones from the
    shares that arrived. Both may use the columns in ``marks``, which are worked
    out once from every page's ``title``.
    """
    width = range(len(start))
    numbered, names = graph.numbered()
    pages = laid_out(names.select(F.col("id").alias("title"), *[c.alias(name) for name, c in marks.items()]), "title")
    state = pages.select("title", numbers(start).alias("rank"))
    split = F.transform("rank", lambda r: r / F.col("out_degree"))
    for step in range(1, iterations + 1):
        sent = numbered.edges.join(page_shares(numbered, state, split).hint("merge"), numbered.edge_keys)
        inbound = sent.groupBy(F.col("dst").alias("title")).agg(*[F.sum(F.col("n") * F.get("share", F.lit(k))).alias(f"in{k}") for k in width])
        arrived = [F.coalesce(f"in{k}", F.lit(0.0)) for k in width]
        state = pages.join(inbound.hint("merge"), "title", "left").select("title", numbers(update(arrived)).alias("rank"))
        if step % _SAVE_EVERY == 0 and step < iterations:
            state = save_state(state)
    state = save_state(with_titles(state, names))
    pages.unpersist()
    return state
