"""Edit-feed operators: deduplication, payload checks, latest versions, merge.

The feed is delivered at least once, so copies of a message share an
``edit_id`` and are collapsed first. Every per-title reduction here is an
aggregation with map-side combining (``max`` over a struct ordered by event
time, then edit id), never a window that sorts a whole title in one task: a
title that receives a large share of all edits still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import has_title_tags, link_targets, title_of
from linkrank.operators.ordering import number_rows
from linkrank.sources.scratch import cut_lineage

DELETE = "delete"


def unique_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (redelivered copies are identical)."""
    return edits.dropDuplicates(["edit_id"])


def edit_problem(kind: F.Column, value: F.Column, title: F.Column) -> F.Column:
    """Why an edit's payload is unusable, or null when it is fine.

    Deletes are never bad. Otherwise the first that applies of
    ``empty_payload``, ``no_title_tags`` and ``title_mismatch`` (the
    stripped text between the first title tags differs from ``title``).
    """
    return (
        F.when(kind == F.lit(DELETE), F.lit(None).cast("string"))
        .when(value.isNull() | (F.length(value) == 0), F.lit("empty_payload"))
        .when(~has_title_tags(value), F.lit("no_title_tags"))
        .when(title_of(value) != title, F.lit("title_mismatch"))
    )


def classify_edits(edits: DataFrame) -> DataFrame:
    """Edits with a ``problem`` column (null for usable edits)."""
    return edits.withColumn(
        "problem", edit_problem(F.col("kind"), F.col("value"), F.col("title"))
    )


def bad_edits(edits: DataFrame) -> DataFrame:
    """``edit_id, title, reason`` for every unusable message, without its payload."""
    bad = classify_edits(edits).where(F.col("problem").isNotNull())
    return unique_edits(bad.select("edit_id", "title", F.col("problem").alias("reason")))


def latest_versions(edits: DataFrame) -> DataFrame:
    """Each title's latest valid edit: ``title, edit_id, kind, event_time, value``.

    Latest means greatest event time, ties broken by greatest edit id;
    arrival order and redelivered copies do not matter. Deletes keep a null value.
    """
    valid = classify_edits(edits).where(F.col("problem").isNull())
    newest = valid.groupBy("title").agg(
        F.max(F.struct("event_time", "edit_id", "kind", "value")).alias("v")
    )
    return newest.select(
        "title",
        F.col("v.edit_id").alias("edit_id"),
        F.col("v.kind").alias("kind"),
        F.col("v.event_time").alias("event_time"),
        F.when(F.col("v.kind") != F.lit(DELETE), F.col("v.value")).alias("value"),
    )


def merge_summary(summary: DataFrame, latest: DataFrame, fresh_summary: DataFrame) -> DataFrame:
    """Link summary of the corpus after the edits, merged at the summary level.

    ``summary`` is the dump's link summary, ``fresh_summary`` the summary of
    the newest non-delete versions. Rows of titles with a valid edit (the
    blank title included, as for whole lines) are replaced. Only compact
    ``(title, target, n)`` rows meet the edited titles, never the raw text.
    """
    edited = latest.select(F.col("title").alias("_edited"))
    kept = summary.join(edited, summary["title"] == edited["_edited"], "left_anti")
    return kept.unionByName(fresh_summary)


def link_changes(edits: DataFrame, summary: DataFrame) -> DataFrame:
    """``edit_id, title, target, change``: links that each valid edit added or removed.

    A title's versions are its dump page and then its valid edits by event time,
    ties by edit id, however late they arrived; a delete has no links. ``summary``
    is the dump's link summary. Every version's links count once for its own edit
    and once, taken away, for the edit after it, so no task ever holds a title's
    whole history.
    """
    kept = ["edit_id", "title", "event_time", "kind", "value"]
    valid = cut_lineage(unique_edits(classify_edits(edits).where(F.col("problem").isNull()).select(kept)))
    order = [F.col("title").asc(), F.col("event_time").asc(), F.col("edit_id").asc()]
    placed = number_rows(valid.select("edit_id", "title", "event_time"), order, "at").select("edit_id", "title", "at")
    before = placed.select((F.col("at") + 1).alias("at"), F.col("title").alias("same"), F.col("edit_id").alias("earlier"))
    steps = cut_lineage(placed.join(before, "at", "left").withColumn("earlier", F.when(F.col("same") == F.col("title"), F.col("earlier"))))
    linked = valid.where((F.col("kind") != F.lit(DELETE)) & (F.length("title") > 0))
    links = cut_lineage(
        linked.select("edit_id", F.explode(link_targets(F.col("value"))).alias("target"))
        .groupBy("edit_id", "target")
        .agg(F.count("*").alias("n"))
    )
    follows = steps.where(F.col("earlier").isNotNull()).select("edit_id", F.col("earlier"))
    first = steps.where(F.col("earlier").isNull()).select("edit_id", "title")
    gone = links.withColumnRenamed("edit_id", "earlier").join(follows, "earlier").select("edit_id", "target", -F.col("n"))
    dumped = summary.where(F.col("target").isNotNull()).join(first, "title").select("edit_id", "target", -F.col("n"))
    change = links.unionAll(gone).unionAll(dumped).groupBy("edit_id", "target").agg(F.sum("n").alias("change")).where("change != 0")
    return change.join(steps.select("edit_id", "title"), "edit_id").select("edit_id", "title", "target", "change")
