"""Structured Streaming jobs: running counts, the live link graph, edit upserts.

Every job keeps its progress and aggregation state in a checkpoint folder,
so a stopped job restarts where it left off: each input row is counted once
even across restarts. Keyed results go to change logs (see ``sinks``) that
each micro-batch appends to idempotently. Each ``run_*`` function starts a
query and returns it; the ``stream_*`` functions run a query over a table
folder until all available data is consumed and return the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.markup import checked_title_of, link_targets
from linkrank.operators.edits import DELETE, edit_problem, merge_summary
from linkrank.operators.graph import build_link_graph, link_summary
from linkrank.operators.rank import initial_ranks, iterate_ranks, prepare_rank_graph
from linkrank.plans.corpus_sql import PARSED_LINES_CTE
from linkrank.plans.edit_jobs import EDITS_CTE, RERANK_AFTER_EDITS_SQL
from linkrank.plans.extraction import LINK_GRAPH_SQL
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import is_folder
from linkrank.sources.tables import table_path
from linkrank.streaming.sinks import append_batch, append_changes, read_current, read_snapshot, replace_snapshot
from linkrank.streaming.sources import dump_line_stream, edit_stream

PAIR_SCHEMA = "title string, target string, n bigint"
PAGE_SCHEMA = "title string, edit_id bigint, event_time timestamp, value string"
QUARANTINE_SCHEMA = "edit_id bigint, title string, reason string"
COUNT_SCHEMA = "total bigint"
RANK_SCHEMA = "title string, rank double"


def _start(df: DataFrame, checkpoint: str, mode: str, handler, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_line_count(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of non-empty lines, kept as a one-row table."""
    counts = lines.where(F.length("value") > 0).agg(F.count(F.lit(1)).cast("long").alias("total"))
    return _start(counts, checkpoint, "complete", lambda df, bid: replace_snapshot(df, sink, bid), available_now)


def link_pairs(lines: DataFrame) -> DataFrame:
    """Per line: ``title`` (blank kept as ``''``) and each link target, plus a null
    marker that counts the line (the streaming form of the link summary)."""
    value = F.col("value")
    titled = lines.where(F.length(value) > 0).select(checked_title_of(value, F.col("line_id")).alias("title"), value)
    targets = F.when(F.length("title") > 0, link_targets(value)).otherwise(F.array().cast("array<string>"))
    return titled.select("title", F.explode(F.concat(targets, F.array(F.lit(None).cast("string")))).alias("target"))


def run_link_pairs(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintains ``title, target, n`` (the link summary) as lines stream in.

    The running counts live in the stream's state store; each micro-batch
    appends only the pairs whose counts changed to the sink's change log.
    """
    counts = link_pairs(lines).groupBy("title", "target").agg(F.count(F.lit(1)).cast("long").alias("n"))

    def handle(df: DataFrame, batch_id: int) -> None:
        append_changes(df, sink, batch_id)

    return _start(counts, checkpoint, "update", handle, available_now)


def current_pairs(spark: SparkSession, sink: str) -> DataFrame:
    """The maintained link summary: newest count of every (title, target)."""
    return read_current(spark, sink, ["title", "target"], PAIR_SCHEMA)


def graph_from_pairs(spark: SparkSession, sink: str) -> DataFrame:
    """Adjacency lists from the maintained link summary."""
    return build_link_graph(current_pairs(spark, sink))


def inbound_from_pairs(spark: SparkSession, sink: str) -> DataFrame:
    """``target, occurrences, linking_titles`` from the maintained link summary."""
    pairs = current_pairs(spark, sink).where(F.col("target").isNotNull() & (F.length("title") > 0))
    return pairs.groupBy("target").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("linking_titles")
    )


def run_edit_quarantine(edits: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps unusable edit messages, one row per edit id, with the reason."""
    bad = edits.select(
        "edit_id", "title", edit_problem(F.col("kind"), F.col("value"), F.col("title")).alias("reason")
    ).where(F.col("reason").isNotNull())

    def handle(df: DataFrame, batch_id: int) -> None:
        append_changes(df.dropDuplicates(["edit_id"]), sink, batch_id)

    return _start(bad, checkpoint, "append", handle, available_now)


def quarantined_edits(spark: SparkSession, sink: str) -> DataFrame:
    """Unusable edit messages kept by :func:`run_edit_quarantine`, one per edit id."""
    return read_current(spark, sink, ["edit_id"], QUARANTINE_SCHEMA)


def run_edit_upsert(
    edits: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    after_batch=None,
) -> StreamingQuery:
    """Keeps the current-pages table: each title's newest valid version.

    The newest edit per title (greatest event time, then edit id) is a
    running maximum in the state store, so a late or redelivered message
    can only replace a title's row if it is really newer. A title whose
    newest edit is a delete keeps a tombstone row (``kind = 'delete'``, no
    value) so later jobs still know the dump's page is gone; readers of the
    current pages skip tombstones. ``after_batch(batch_id)`` runs after each
    upsert, for jobs that refresh something from the table.
    """
    valid = edits.where(edit_problem(F.col("kind"), F.col("value"), F.col("title")).isNull())
    newest = valid.groupBy("title").agg(F.max(F.struct("event_time", "edit_id", "kind", "value")).alias("v"))

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            "title",
            F.col("v.edit_id").alias("edit_id"),
            F.col("v.event_time").alias("event_time"),
            F.col("v.value").alias("value"),
            F.col("v.kind").alias("kind"),
        )
        append_changes(rows, sink, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return _start(newest, checkpoint, "update", handle, available_now)


def current_pages(spark: SparkSession, sink: str) -> DataFrame:
    """The current-pages table without tombstones: ``title, edit_id, event_time, value``."""
    pages = read_current(spark, sink, ["title"], PAGE_SCHEMA + ", kind string")
    return pages.where(F.col("kind") != F.lit(DELETE)).select("title", "edit_id", "event_time", "value")


def run_edits_per_hour(
    edits: DataFrame, sink: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Edits and deletes per event-time hour on the live feed.

    An hour is closed and written once the watermark (latest event time
    seen minus ``lateness``) passes its end; messages for a closed hour are
    dropped as too late. Redelivered copies are dropped within the
    watermark.
    """
    hours = (
        edits.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["edit_id"])
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("edits"),
            F.sum(F.when(F.col("kind") == F.lit(DELETE), 1).otherwise(0)).cast("long").alias("deletes"),
        )
        .select(F.col("window.start").alias("hour_start"), "edits", "deletes")
    )
    return _start(hours, checkpoint, "append", lambda df, bid: append_batch(df, sink, bid), available_now)


def merged_ranks(spark: SparkSession, pairs_sink: str, pages_sink: str, iterations: int = 10) -> DataFrame:
    """Ranks of the dump corpus with the current pages applied.

    Dump pages (and their line counts) whose title has a current version are
    replaced by that version's links; deleted titles are absent from both.
    """
    pairs = current_pairs(spark, pairs_sink)
    pages = read_current(spark, pages_sink, ["title"], PAGE_SCHEMA + ", kind string")
    fresh = link_summary(pages.where(F.col("kind") != F.lit(DELETE)).select("value"))
    summary = cut_lineage(merge_summary(pairs, pages, fresh))
    total = summary.where(F.col("target").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    graph = prepare_rank_graph(summary)
    ranks = iterate_ranks(graph, initial_ranks(graph, int(total)), iterations)
    graph.release()
    return ranks


# --- whole jobs over a folder of tables ---------------------------------------------


def _files(spark: SparkSession, table_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, be it a folder of parts or a single file."""
    path = table_path(table_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (table_dir, f"{name}.parquet")


def _dump_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    return dump_line_stream(spark, *_files(spark, table_dir, "dump_lines"))


def _edit_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    return edit_stream(spark, *_files(spark, table_dir, "page_edits"))


def stream_line_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running count of non-empty dump lines, consumed as a stream: ``total``."""
    work = fresh_folder(spark, "stream-count")
    run_line_count(_dump_stream(spark, table_dir), f"{work}/count", f"{work}/checkpoint").awaitTermination()
    return read_snapshot(spark, f"{work}/count", COUNT_SCHEMA)


def stream_link_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    """The link graph maintained from streamed dump lines: ``title, outlinks``."""
    work = fresh_folder(spark, "stream-graph")
    run_link_pairs(_dump_stream(spark, table_dir), f"{work}/pairs", f"{work}/checkpoint").awaitTermination()
    return graph_from_pairs(spark, f"{work}/pairs")


def stream_inbound_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running link occurrences and linking titles per target from streamed lines."""
    work = fresh_folder(spark, "stream-inbound")
    run_link_pairs(_dump_stream(spark, table_dir), f"{work}/pairs", f"{work}/checkpoint").awaitTermination()
    return inbound_from_pairs(spark, f"{work}/pairs")


def stream_edit_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current-pages table kept from the streamed edit feed: ``title, edit_id, event_time, value``."""
    work = fresh_folder(spark, "stream-pages")
    run_edit_quarantine(_edit_stream(spark, table_dir), f"{work}/quarantine", f"{work}/checkpoint-q").awaitTermination()
    run_edit_upsert(_edit_stream(spark, table_dir), f"{work}/pages", f"{work}/checkpoint").awaitTermination()
    return current_pages(spark, f"{work}/pages")


def stream_edits_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Closed event-time hours of the streamed edit feed: ``hour_start, edits, deletes``."""
    work = fresh_folder(spark, "stream-hours")
    run_edits_per_hour(_edit_stream(spark, table_dir), f"{work}/hours", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema("hour_start timestamp, edits bigint, deletes bigint, batch int").parquet(f"{work}/hours").drop("batch")


def stream_rank_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page ranks kept current while dump lines and edits stream in.

    The dump's link summary and the current-pages table are maintained by
    two streams; after every batch of edits the merged corpus is re-ranked
    (ten steps from ``1/N``) and the ranks saved as a new snapshot.
    """
    work = fresh_folder(spark, "stream-ranks")
    pairs, pages, ranks_sink = f"{work}/pairs", f"{work}/pages", f"{work}/ranks"
    run_link_pairs(_dump_stream(spark, table_dir), pairs, f"{work}/checkpoint-lines").awaitTermination()

    def refresh(batch_id: int) -> None:
        replace_snapshot(merged_ranks(spark, pairs, pages), ranks_sink, batch_id)

    run_edit_upsert(_edit_stream(spark, table_dir), pages, f"{work}/checkpoint-edits", after_batch=refresh).awaitTermination()
    return read_snapshot(spark, ranks_sink, RANK_SCHEMA)



# Checking SQL: once all input is consumed, each stream's table equals these batch results.
STREAM_LINE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total FROM dump_lines WHERE value <> ''"
STREAM_LINK_GRAPH_SQL = LINK_GRAPH_SQL
STREAM_INBOUND_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT dst AS target, count(*) AS occurrences, count(DISTINCT src) AS linking_titles FROM occ GROUP BY dst"""
)
STREAM_EDIT_UPSERT_SQL = "WITH " + EDITS_CTE + "\nSELECT title, edit_id, event_time, value FROM latest WHERE kind <> 'delete'"
STREAM_RANK_REFRESH_SQL = RERANK_AFTER_EDITS_SQL
