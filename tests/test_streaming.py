"""Streaming jobs: results equal the batch results, and restarts never double count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import HAND_GRAPH, HAND_GRAPH_OUTLINKS
from linkrank.sources.scratch import fresh_folder
from linkrank.sources.tables import DUMP_LINES, PAGE_EDITS
from linkrank.streaming import jobs
from linkrank.streaming.sinks import compact_log
from linkrank.streaming.sources import dump_line_stream, edit_stream


def drop_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def lines_rows(lines, start):
    return [(start + i, "f", 0, v) for i, v in enumerate(lines)]


def test_line_count_and_graph_survive_restart(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    work = fresh_folder(spark, "test-stream")
    half = len(HAND_GRAPH) // 2
    drop_file(spark, lines_rows(HAND_GRAPH[:half], 0), DUMP_LINES, inbox, "part-1")
    jobs.run_line_count(dump_line_stream(spark, inbox + "/*", "*.parquet"), f"{work}/count", f"{work}/ck-count").awaitTermination()
    jobs.run_link_pairs(dump_line_stream(spark, inbox + "/*", "*.parquet"), f"{work}/pairs", f"{work}/ck-pairs").awaitTermination()
    # Compact the change log, then restart after more input arrived: the
    # first file must not count again, and the compacted base must be used.
    assert compact_log(spark, f"{work}/pairs", ["title", "target"], jobs.PAIR_SCHEMA) == 0
    drop_file(spark, lines_rows(HAND_GRAPH[half:], 100), DUMP_LINES, inbox, "part-2")
    jobs.run_line_count(dump_line_stream(spark, inbox + "/*", "*.parquet"), f"{work}/count", f"{work}/ck-count").awaitTermination()
    jobs.run_link_pairs(dump_line_stream(spark, inbox + "/*", "*.parquet"), f"{work}/pairs", f"{work}/ck-pairs").awaitTermination()
    # And a restart with nothing new changes nothing.
    jobs.run_line_count(dump_line_stream(spark, inbox + "/*", "*.parquet"), f"{work}/count", f"{work}/ck-count").awaitTermination()
    count = jobs.read_snapshot(spark, f"{work}/count", jobs.COUNT_SCHEMA).first()["total"]
    assert count == 7
    graph = {r.title: r.outlinks for r in jobs.graph_from_pairs(spark, f"{work}/pairs").collect()}
    assert graph == HAND_GRAPH_OUTLINKS
    assert compact_log(spark, f"{work}/pairs", ["title", "target"], jobs.PAIR_SCHEMA) == 1
    compacted = {r.title: r.outlinks for r in jobs.graph_from_pairs(spark, f"{work}/pairs").collect()}
    assert compacted == HAND_GRAPH_OUTLINKS
    inbound = {r.target: (r.occurrences, r.linking_titles) for r in jobs.inbound_from_pairs(spark, f"{work}/pairs").collect()}
    assert inbound["B"] == (2, 1) and inbound["A"] == (2, 2) and inbound["C"] == (3, 3)


def edit(edit_id, title, kind, minute, value, arrival_minute=None):
    import datetime as dt

    base = dt.datetime(2026, 11, 1, 0, 0)
    event = base + dt.timedelta(minutes=minute)
    arrival = base + dt.timedelta(minutes=arrival_minute if arrival_minute is not None else minute + 1)
    return (edit_id, title, 1, 0, kind, event, arrival, value)


def test_edit_upsert_handles_late_copies_and_deletes(spark, tmp_path):
    # A made-up edit feed: P is edited twice (the newer edit arrives late and
    # twice), Q is created then deleted, R has a payload with the wrong title.
    first = [
        edit(1, "P", "edit", 10, "<title>P</title>[[Q]]"),
        edit(3, "Q", "create", 5, "<title>Q</title>"),
        edit(4, "R", "create", 6, "<title>r</title>"),
    ]
    second = [
        edit(2, "P", "edit", 20, "<title>P</title>[[R]]", arrival_minute=600),
        edit(2, "P", "edit", 20, "<title>P</title>[[R]]", arrival_minute=601),
        edit(5, "Q", "delete", 30, None),
        edit(0, "P", "edit", 1, "<title>P</title>[[old]]", arrival_minute=700),
    ]
    inbox = str(tmp_path / "edits")
    work = fresh_folder(spark, "test-edits")
    drop_file(spark, first, PAGE_EDITS, inbox, "batch-1")
    jobs.run_edit_upsert(edit_stream(spark, inbox + "/*"), f"{work}/pages", f"{work}/ck").awaitTermination()
    jobs.run_edit_quarantine(edit_stream(spark, inbox + "/*"), f"{work}/bad", f"{work}/ck-bad").awaitTermination()
    drop_file(spark, second, PAGE_EDITS, inbox, "batch-2")
    jobs.run_edit_upsert(edit_stream(spark, inbox + "/*"), f"{work}/pages", f"{work}/ck").awaitTermination()
    jobs.run_edit_quarantine(edit_stream(spark, inbox + "/*"), f"{work}/bad", f"{work}/ck-bad").awaitTermination()
    pages = {r.title: (r.edit_id, r.value) for r in jobs.current_pages(spark, f"{work}/pages").collect()}
    assert pages == {"P": (2, "<title>P</title>[[R]]")}
    bad = jobs.quarantined_edits(spark, f"{work}/bad").collect()
    assert [(r.edit_id, r.reason) for r in bad] == [(4, "title_mismatch")]


def test_stream_jobs_equal_batch_jobs(spark, sf_small):
    from linkrank.plans import edit_jobs, extraction

    streamed = {r.title: r.outlinks for r in jobs.stream_link_graph(spark, sf_small).collect()}
    batch = {r.title: r.outlinks for r in extraction.build_link_graph(spark, sf_small).collect()}
    assert streamed == batch
    refreshed = {r.title: r.rank for r in jobs.stream_rank_refresh(spark, sf_small).collect()}
    reranked = {r.title: r.rank for r in edit_jobs.rerank_after_edits(spark, sf_small).collect()}
    assert refreshed.keys() == reranked.keys()
    for title, rank in reranked.items():
        assert refreshed[title] == pytest.approx(rank, rel=1e-12)


def test_edits_per_hour_closes_hours(spark, sf_small):
    hours = jobs.stream_edits_per_hour(spark, sf_small)
    assert hours.where(F.col("edits") <= 0).count() == 0
    assert hours.count() > 0


def test_edits_per_hour_drops_data_behind_the_watermark(spark, tmp_path):
    # Made-up feed: two hours of edits, then a day later, then a very late
    # edit for the first hour that the one-day watermark must drop.
    inbox = str(tmp_path / "hours")
    work = fresh_folder(spark, "test-hours")
    drop_file(spark, [edit(1, "A", "edit", 5, "<title>A</title>"), edit(2, "B", "delete", 65, None)], PAGE_EDITS, inbox, "b1")
    jobs.run_edits_per_hour(edit_stream(spark, inbox + "/*"), f"{work}/hours", f"{work}/ck").awaitTermination()
    drop_file(spark, [edit(3, "C", "edit", 60 * 30, "<title>C</title>")], PAGE_EDITS, inbox, "b2")
    jobs.run_edits_per_hour(edit_stream(spark, inbox + "/*"), f"{work}/hours", f"{work}/ck").awaitTermination()
    drop_file(spark, [edit(4, "A", "edit", 10, "<title>A</title>", arrival_minute=60 * 31)], PAGE_EDITS, inbox, "b3")
    jobs.run_edits_per_hour(edit_stream(spark, inbox + "/*"), f"{work}/hours", f"{work}/ck").awaitTermination()
    rows = spark.read.schema("hour_start timestamp, edits bigint, deletes bigint, batch int").parquet(f"{work}/hours").collect()
    got = {r.hour_start.hour + 24 * (r.hour_start.day - 1): (r.edits, r.deletes) for r in rows}
    # Hours 0 and 1 are closed once; hour 30 is still open; the late edit for
    # hour 0 arrived after it closed and is not counted anywhere.
    assert len(rows) == 2
    assert got == {0: (1, 0), 1: (1, 1)}


def test_jobs_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/dump_lines.parquet")
    edits = spark.read.parquet(f"{sf_small}/page_edits.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "dump_lines.parquet"))
    edits.repartition(3).write.parquet(str(tmp_path / "page_edits.parquet"))
    for job in (jobs.stream_line_count, jobs.stream_edit_upsert):
        parts, single = job(spark, str(tmp_path)), job(spark, sf_small)
        assert single.count() > 0
        assert parts.exceptAll(single).isEmpty() and single.exceptAll(parts).isEmpty()
