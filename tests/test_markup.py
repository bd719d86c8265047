"""Title and link extraction rules, on lines built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import LINK_CASES, TITLE_CASES
from linkrank.functions.markup import (
    has_extra_title,
    has_title_tags,
    link_targets,
    literal_miss_base,
    namespace_prefix,
    significant12,
    strip_control,
)
from linkrank.operators.extract import extract_links, extract_pages, titled_lines


def test_link_cases(spark):
    df = spark.createDataFrame([(f"<title>T</title>{text}",) for text, _ in LINK_CASES], "value string")
    got = [r[0] for r in df.select(link_targets(F.col("value"))).collect()]
    assert got == [expected for _, expected in LINK_CASES]


def test_title_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TITLE_CASES)], "line_id long, value string")
    got = {r.line_id: r.title for r in extract_pages(df).collect()}
    for i, (_, title) in enumerate(TITLE_CASES):
        assert got.get(i) == title


def test_empty_lines_are_dropped_and_missing_tags_fail(spark):
    ok = spark.createDataFrame([(1, ""), (2, "<title>X</title>")], "line_id long, value string")
    assert [r.title for r in extract_pages(ok).collect()] == ["X"]
    for bad in ["no tags", "<title>A", " "]:
        df = spark.createDataFrame([(7, bad)], "line_id long, value string")
        with pytest.raises(Exception, match="without <title>"):
            titled_lines(df, id_col="line_id").collect()


def test_strip_removes_control_characters_only(spark):
    df = spark.createDataFrame([("\x00\t A \x1f\x20",), ("\xa0B\xa0",)], "v string")
    assert [r[0] for r in df.select(strip_control(F.col("v"))).collect()] == ["A", "\xa0B\xa0"]


def test_tag_checks(spark):
    rows = [("<title>A</title>",), ("</title><title>",), ("<title>A</title> <title>B</title>",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(has_title_tags(F.col("v")), has_extra_title(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (True, True)]


def test_extract_links_ordinals(spark):
    df = spark.createDataFrame([(3, "<title>P</title>[[x]] [[]] [[y]] [[x]]")], "line_id long, value string")
    rows = [(r.ordinal, r.target) for r in extract_links(df).orderBy("ordinal").collect()]
    assert rows == [(1, "x"), (2, "y"), (3, "x")]


def test_helpers(spark):
    df = spark.createDataFrame([("Category:A b|x#y", 0.123456789012345)], "t string, r double")
    row = df.select(
        literal_miss_base(F.col("t")), namespace_prefix(F.col("t")), significant12(F.col("r"))
    ).first()
    assert row[0] == "Category:A b"
    assert row[1] == "Category"
    assert row[2] == 0.123456789012
