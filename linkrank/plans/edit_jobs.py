"""Jobs over the page edit feed: versions, quarantine, graph upsert, re-rank, reports.

Each public function takes ``(spark, table_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.edits import bad_edits, latest_versions, link_changes, merge_summary, unique_edits
from linkrank.operators.graph import build_link_graph, link_summary
from linkrank.operators.rank import prepare_rank_graph
from linkrank.operators.rank_updates import update_ranks
from linkrank.plans.corpus_sql import PARSED_LINES_CTE, START_RANKS_CTE, rank_steps_cte
from linkrank.plans.rank_reports import settled_ranks
from linkrank.plans.ranking import rank_summary_job
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import GRAPH_SCHEMA, load_latest, load_stage, save_stage, save_version
from linkrank.sources.tables import load_table

RANKS_WITH_RESIDUALS = "title string, rank double, residual double"


def _edits(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "page_edits")


def quarantine(bad: DataFrame, folder: str) -> DataFrame:
    """Writes bad edits to a quarantine table and returns it as read back."""
    save_stage(bad, folder)
    return load_stage(bad.sparkSession, folder, "edit_id bigint, title string, reason string")


# Edit feed CTEs: unique messages, their problem, and each title's newest valid edit.
EDITS_CTE = r"""
uniq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id ORDER BY arrival_time) AS copy FROM page_edits)
  WHERE copy = 1
),
checked AS (
  SELECT *, instr(value, '<title>') AS open_at,
         CASE WHEN instr(value, '<title>') > 0
              THEN instr(substr(value, instr(value, '<title>') + 7), '</title>') END AS close_rel
  FROM uniq
),
classified AS (
  SELECT *,
         CASE WHEN kind = 'delete' THEN NULL
              WHEN value IS NULL OR value = '' THEN 'empty_payload'
              WHEN open_at = 0 OR coalesce(close_rel, 0) = 0 THEN 'no_title_tags'
              WHEN regexp_replace(substr(value, open_at + 7, close_rel - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> title
                THEN 'title_mismatch'
         END AS problem
  FROM checked
),
latest AS (
  SELECT title, edit_id, kind, event_time, CASE WHEN kind <> 'delete' THEN value END AS value
  FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY event_time DESC, edit_id DESC) AS rn
    FROM classified WHERE problem IS NULL
  ) WHERE rn = 1
)"""


def latest_page_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each title's newest valid version, ignoring redelivered copies and bad payloads."""
    return latest_versions(_edits(spark, table_dir))


LATEST_PAGE_VERSIONS_SQL = "WITH " + EDITS_CTE + "\nSELECT title, edit_id, kind, event_time, value FROM latest"


def quarantine_bad_edits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unusable edit messages with the reason, written to a quarantine table."""
    return quarantine(bad_edits(_edits(spark, table_dir)), fresh_folder(spark, "quarantine-edits"))


QUARANTINE_BAD_EDITS_SQL = (
    "WITH " + EDITS_CTE + "\nSELECT edit_id, title, problem AS reason FROM classified WHERE problem IS NOT NULL"
)


def upsert_graph(graph_stage: str, edits: DataFrame) -> DataFrame:
    """Applies the newest valid edits to a versioned graph stage, in place.

    Pages with a valid edit are replaced by the graph of their newest value
    (deleted pages disappear, created pages join); other pages are kept.
    The result is saved as the stage's next snapshot and returned as read
    back. Applying the same edits again yields the same graph.
    """
    spark = edits.sparkSession
    current = load_latest(spark, graph_stage, GRAPH_SCHEMA)
    latest = latest_versions(edits)
    edited = latest.select(F.col("title").alias("_edited"))
    fresh_lines = latest.where(F.col("kind") != F.lit("delete")).select("value")
    fresh_pages = build_link_graph(link_summary(fresh_lines))
    kept = current.join(edited, current["title"] == edited["_edited"], "left_anti")
    path = save_version(kept.unionByName(fresh_pages), graph_stage)
    return load_stage(spark, path, GRAPH_SCHEMA)


def apply_page_edits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upserts the edit feed into the saved link graph: ``title, outlinks``.

    Builds the graph stage from the dump, quarantines bad edits, then
    upserts the newest valid versions into the stage.
    """
    edits = _edits(spark, table_dir)
    quarantine(bad_edits(edits), fresh_folder(spark, "quarantine-edits"))
    stage = fresh_folder(spark, "graph")
    save_version(build_link_graph(link_summary(load_table(spark, table_dir, "dump_lines").select("line_id", "value"), id_col="line_id")), stage)
    return upsert_graph(stage, edits)


# Corpus after applying the edits, as dump_lines-shaped rows.
MERGED_LINES_CTE = (
    EDITS_CTE
    + """,
merged AS (
  SELECT d.line_id, d.file, d.byte_offset, d.value FROM (
    SELECT *, instr(value, '<title>') AS o FROM dump_lines WHERE value <> ''
  ) d
  WHERE coalesce(regexp_replace(substr(d.value, d.o + 7, instr(substr(d.value, d.o + 7), '</title>') - 1),
                               '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') NOT IN (SELECT title FROM latest)
  UNION ALL
  SELECT -edit_id, 'edits', 0, value FROM latest WHERE kind <> 'delete'
)"""
)


def _on_merged(sql_after: str) -> str:
    body = PARSED_LINES_CTE.replace("FROM dump_lines\n", "FROM merged\n").replace(
        "SELECT count(*) AS n FROM dump_lines WHERE value <> ''", "SELECT count(*) AS n FROM merged WHERE value <> ''"
    )
    return "WITH " + MERGED_LINES_CTE + "," + body + sql_after


APPLY_PAGE_EDITS_SQL = _on_merged(
    """
SELECT p.title,
       coalesce(list_sort(list(o.dst) FILTER (WHERE o.dst IS NOT NULL)), CAST([] AS VARCHAR[])) AS outlinks
FROM pages p LEFT JOIN occ o ON o.src = p.title
GROUP BY p.title"""
)


def rerank_after_edits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refresh job: merges the edit feed into the dump and ranks the result.

    Bad edits are quarantined; the ranking file is written best first. The
    dump is parsed once and merged with the newest versions at the level of
    the link summary, so the corpus text is never shuffled by title.
    """
    edits = _edits(spark, table_dir)
    folder = fresh_folder(spark, "rerank")
    quarantine(bad_edits(edits), f"{folder}/quarantine")
    latest = cut_lineage(latest_versions(edits))
    dump = link_summary(load_table(spark, table_dir, "dump_lines").select("line_id", "value"), id_col="line_id")
    fresh = link_summary(latest.where(F.col("kind") != F.lit("delete")).select("value"))
    return rank_summary_job(spark, merge_summary(dump, latest, fresh), folder)


RERANK_AFTER_EDITS_SQL = _on_merged("," + START_RANKS_CTE + "," + rank_steps_cte(10) + "\nSELECT title, rank FROM r10")


def rank_delta_update(spark: SparkSession, table_dir: str) -> DataFrame:
    """Converged ranks of the dump, brought up to date with the edit feed: ``title, rank``.

    The ranks before the edits are saved as a stage. Only pages that the edits
    affect are ranked again, and the new state is saved for the next batch.
    """
    folder = fresh_folder(spark, "rank-update")
    dump = cut_lineage(link_summary(load_table(spark, table_dir, "dump_lines").select("line_id", "value"), id_col="line_id"))
    graph = prepare_rank_graph(dump)
    save_stage(settled_ranks(graph), f"{folder}/before")
    graph.release()
    latest = cut_lineage(latest_versions(_edits(spark, table_dir)))
    fresh = link_summary(latest.where(F.col("kind") != F.lit("delete")).select("value"))
    merged = cut_lineage(merge_summary(dump, latest, fresh))
    state = load_stage(spark, f"{folder}/before", RANKS_WITH_RESIDUALS)
    updated, _ = update_ranks(state, dump, merged, latest.select("title"))
    save_stage(updated, f"{folder}/after")
    return load_stage(spark, f"{folder}/after", RANKS_WITH_RESIDUALS).select("title", "rank")


def _utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _utc_hour(time: str) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def link_change_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links that each valid edit added to or removed from its page: ``edit_id, title, target, change``."""
    lines = load_table(spark, table_dir, "dump_lines").select("line_id", "value")
    return link_changes(_edits(spark, table_dir), link_summary(lines, id_col="line_id"))


def late_edit_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per event day: edits, edits more than an hour late, and the longest delay."""
    edits = unique_edits(_edits(spark, table_dir))
    delay_us = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return edits.groupBy(_utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("long").alias("edits"),
        F.sum(F.when(delay_us > F.lit(3_600_000_000), 1).otherwise(0)).cast("long").alias("late_edits"),
        F.max(delay_us).alias("_max_us"),
    ).select("event_date", "edits", "late_edits", (F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


LATE_EDIT_REPORT_SQL = (
    "WITH "
    + EDITS_CTE
    + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS edits,
       CAST(sum(CASE WHEN epoch_us(arrival_time) - epoch_us(event_time) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_edits,
       CAST(trunc(max(epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM uniq GROUP BY 1"""
)


def edits_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Edits, distinct titles and deletes per event-time hour, each message once."""
    edits = unique_edits(_edits(spark, table_dir))
    return edits.groupBy(_utc_hour("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("edits"),
        F.countDistinct("title").cast("long").alias("titles"),
        F.sum(F.when(F.col("kind") == "delete", 1).otherwise(0)).cast("long").alias("deletes"),
    )


EDITS_PER_HOUR_SQL = (
    "WITH "
    + EDITS_CTE
    + """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS edits, count(DISTINCT title) AS titles,
       CAST(sum(CASE WHEN kind = 'delete' THEN 1 ELSE 0 END) AS BIGINT) AS deletes
FROM uniq GROUP BY 1"""
)
