"""Keeps converged ranks up to date after edits by passing on what changed.

Beside its rank every page keeps a residual: what one more step would add to the
rank. Residuals of at most ``e * (1 - d)`` on all pages mean that every rank is
within a share ``e`` of its fixed point, because a step is linear and the same
sum over ``1 - d`` is the rank itself. An edit changes the residuals of the pages
that the edited page links to, or used to. Only pages whose residual is then too
large take it up and pass it on along their links, until none is left. All other
pages keep their ranks, and the residuals are saved with them, so errors do not
add up over many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import page_links
from linkrank.operators.links import known_links, laid_out, page_titles
from linkrank.operators.rank import DAMPING, RankGraph, rank_step, save_state
from linkrank.sources.scratch import cut_lineage

TOLERANCE = 5e-7
_STEPS_PER_SAVE = 6


def with_residuals(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``title, rank, residual`` for ranks of a whole graph, saved."""
    following = rank_step(graph, ranks).withColumnRenamed("rank", "next")
    joined = ranks.join(following, "title")
    return save_state(joined.select("title", "rank", (F.col("next") - F.col("rank")).alias("residual")))


def _sent(summary: DataFrame, sources: DataFrame, ranks: DataFrame) -> DataFrame:
    """``title, sent``: the shares that the titles in ``sources`` pass on, per link."""
    links = page_links(summary).join(sources.select(F.col("title").alias("src")), "src", "left_semi")
    degrees = links.groupBy("src").agg(F.sum("n").alias("degree"))
    share = (F.col("n") * F.col("rank") / F.col("degree")).alias("sent")
    ranked = ranks.select(F.col("title").alias("src"), "rank")
    return links.join(degrees, "src").join(ranked, "src").select(F.col("dst").alias("title"), share)


def _after_edits(state: DataFrame, before: DataFrame, after: DataFrame, edited: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State of the edited graph with the ranks as they were, and ``title, residual`` of what the edits changed."""
    old, new = page_titles(before), page_titles(after)
    created = cut_lineage(new.join(old, "title", "left_anti"))
    unlinked = F.lit(1.0 - DAMPING)
    to_created = page_links(before).join(created.withColumnRenamed("title", "dst"), "dst", "left_semi")
    waiting = to_created.select(F.col("src").alias("title")).distinct().join(edited, "title", "left_anti")
    changes = [
        _sent(after, edited, state).join(new, "title", "left_semi"),
        _sent(before, edited, state).join(new.join(old, "title", "left_semi"), "title", "left_semi").select("title", -F.col("sent")),
        _sent(before, waiting, state).join(created, "title", "left_semi"),
    ]
    arrived = changes[0].unionAll(changes[1]).unionAll(changes[2]).select("title", (F.lit(DAMPING) * F.col("sent")).alias("residual"))
    changed = arrived.unionAll(created.select("title", unlinked)).groupBy("title").agg(F.sum("residual").alias("residual"))
    kept = new.join(state, "title", "left")
    return save_state(kept.select("title", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("rank", "residual")])), changed


def _weighted_links(summary: DataFrame) -> DataFrame:
    """Links between pages with the share of a residual that they pass on, and a link without weight from each page to itself."""
    degrees = page_links(summary).groupBy("src").agg(F.sum("n").alias("degree"))
    weight = (F.lit(DAMPING) * F.col("n") / F.col("degree")).alias("weight")
    own = page_titles(summary).select(F.col("title").alias("src"), F.col("title").alias("dst"), F.lit(None).cast("double").alias("weight"))
    return laid_out(known_links(summary).join(degrees, "src").select("src", "dst", weight).unionAll(own), "src")


def update_ranks(
    state: DataFrame, before: DataFrame, after: DataFrame, edited: DataFrame, tolerance: float = TOLERANCE
) -> tuple[DataFrame, int]:
    """The state ``title, rank, residual`` after a batch of edits, saved, and how many pages took up a new rank.

    ``state`` belongs to the link summary ``before``; ``after`` is the summary
    with the edits, and ``edited`` lists all titles whose lines differ between the
    two. Every rank is within ``tolerance`` of its fixed point, relative to it.
    """
    base, changed = _after_edits(state, before, after, edited)
    links, most = _weighted_links(after), tolerance * (1.0 - DAMPING)
    too_large = F.abs("residual") > most
    held = base.select("title", F.col("residual").alias("held"))

    def met(rows: DataFrame) -> DataFrame:
        # A page that is reached for the first time brings the residual it held.
        summed = rows.groupBy("title").agg(F.sum("gain").alias("gain"), F.sum("residual").alias("residual"), F.max("known").alias("known"))
        residual = F.col("residual") + F.when(F.col("known"), 0.0).otherwise(F.col("held"))
        return summed.join(held.hint("merge"), "title").select("title", "gain", residual.alias("residual"))

    def pass_on(reached: DataFrame) -> DataFrame:
        taken = F.when(too_large, F.col("residual")).otherwise(0.0)
        stays = F.col("weight").isNull()
        sent = links.join(reached.withColumnRenamed("title", "src").hint("merge"), "src").where(stays | too_large)
        return met(
            sent.select(
                F.col("dst").alias("title"),
                F.when(stays, F.col("gain") + taken).otherwise(0.0).alias("gain"),
                F.when(stays, F.col("residual") - taken).otherwise(taken * F.col("weight")).alias("residual"),
                stays.alias("known"),
            )
        )

    start = changed.unionAll(base.where(too_large).select("title", F.lit(0.0)))
    reached = save_state(met(start.select("title", F.lit(0.0).alias("gain"), "residual", F.lit(False).alias("known"))))
    while not reached.where(too_large).isEmpty():
        for _ in range(_STEPS_PER_SAVE):
            reached = pass_on(reached)
        reached = save_state(reached)
    links.unpersist()
    moved = reached.select("title", "gain", F.col("residual").alias("left"))
    result = base.join(moved, "title", "left").select(
        "title", (F.col("rank") + F.coalesce("gain", F.lit(0.0))).alias("rank"), F.coalesce("left", "residual").alias("residual")
    )
    return save_state(result), moved.where("gain != 0").count()
