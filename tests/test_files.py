"""Ranking files, stage tables and ranking-line parsing on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators.ordering import best_first, sort_ranks, top_k
from linkrank.sources.corpus import read_corpus
from linkrank.sources.scratch import fresh_folder
from linkrank.sources.stages import GRAPH_SCHEMA, load_latest, load_stage, save_stage, save_version


def test_positions_without_one_task_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("double").alias("rank"), F.col("id").cast("string").alias("title"))
    ordered = sort_ranks(df.repartition(7))
    rows = ordered.collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    keys = [(-r.rank, r.title) for r in rows]
    assert keys == sorted(keys)
    head = top_k(df, best_first(tolerant=False), 3).collect()
    assert [r.position for r in head] == [1, 2, 3] and head[0].rank == 96.0


def test_stage_roundtrip_keeps_odd_strings(spark):
    graph = spark.createDataFrame(
        [("a\tb", ["x$###$y", "z$XXX$w"]), ("empty", [])], "title string, outlinks array<string>"
    )
    path = fresh_folder(spark, "test-stage")
    save_stage(graph, path)
    back = {r.title: r.outlinks for r in load_stage(spark, path, GRAPH_SCHEMA).collect()}
    assert back == {"a\tb": ["x$###$y", "z$XXX$w"], "empty": []}
    with pytest.raises(Exception):
        save_stage(graph, path)
    versions = fresh_folder(spark, "test-versions")
    save_version(graph, versions)
    save_version(graph.where("title = 'empty'"), versions)
    assert load_latest(spark, versions, GRAPH_SCHEMA).count() == 1


def test_read_corpus_several_locations(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.txt").write_text("<title>A</title>[[B]]\n\n<title>A</title>[[B]]\n")
    (tmp_path / "two.txt").write_text("<title>B</title>\n")
    lines = read_corpus(spark, [str(tmp_path / "a"), str(tmp_path / "t*.txt")])
    assert sorted(r.value for r in lines.collect()) == ["", "<title>A</title>[[B]]", "<title>A</title>[[B]]", "<title>B</title>"]
