"""Line-level reports on made-up dump files, against a straightforward Python check."""

from __future__ import annotations

from linkrank.plans.graph_reports import dump_file_profile, repeated_lines, validate_corpus
from linkrank.sources.tables import DUMP_LINES


def brute_force_offsets_ok(rows):
    ordered = sorted(rows, key=lambda r: r[1])
    expected = 0
    for _, offset, value in ordered:
        if offset != expected:
            return False
        expected = offset + len(value.encode("utf-8")) + 1
    return True


def write_dump(spark, tmp_path, rows):
    table_dir = tmp_path / "tables"
    spark.createDataFrame(rows, DUMP_LINES).write.parquet(str(table_dir / "dump_lines.parquet"))
    return str(table_dir)


def test_offsets_check_matches_brute_force(spark, tmp_path):
    a, b, c = "<title>A</title>", "<title>É</title>[[x]]", ""
    la, lb = len(a.encode()) + 1, len(b.encode()) + 1
    files = {
        "good": [(0, a), (la, b), (la + lb, c)],
        "gap": [(0, a), (la + 1, b)],
        "overlap": [(0, a), (la - 1, b)],
        "late_start": [(5, a), (5 + la, b)],
        "same_start": [(0, a), (0, a), (la, b)],
        "shuffled_good": [(la, b), (0, a)],
        "one_line": [(0, c)],
    }
    rows, line_id = [], 0
    for name, lines in files.items():
        for offset, value in lines:
            rows.append((line_id, name, offset, value))
            line_id += 1
    got = {r.file: r for r in dump_file_profile(spark, write_dump(spark, tmp_path, rows)).collect()}
    for name, lines in files.items():
        expected = brute_force_offsets_ok([(None, o, v) for o, v in lines])
        assert got[name].offsets_ok == expected, name
        assert got[name].lines == len(lines)
        assert got[name].bytes == sum(len(v.encode()) + 1 for _, v in lines)
        assert got[name].max_line_bytes == max(len(v.encode()) for _, v in lines)


def test_validation_and_repeats(spark, tmp_path):
    # Made-up dump lines covering every issue and a repeated line.
    rows = [
        (1, "f", 0, ""),
        (2, "f", 1, "no tags here"),
        (3, "f", 2, "<title> \t</title>[[A]]"),
        (4, "f", 3, "<title>A</title> then <title>B</title>"),
        (5, "f", 4, "<title>C</title>[[A]]"),
        (6, "f", 5, "<title>C</title>[[A]]"),
        (7, "f", 6, "<title>C</title>[[A]]"),
    ]
    table_dir = write_dump(spark, tmp_path, rows)
    issues = {r.line_id: r.issue for r in validate_corpus(spark, table_dir).collect()}
    assert issues == {1: "empty_line", 2: "no_title_tags", 3: "blank_title", 4: "extra_title"}
    repeats = [(r.first_line_id, r.title, r.copies, r.value_length) for r in repeated_lines(spark, table_dir).collect()]
    assert repeats == [(5, "C", 3, len("<title>C</title>[[A]]"))]
