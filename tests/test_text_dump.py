"""The ranking of text files: stages at named paths, stopping, resuming and the written file."""

from __future__ import annotations

import pytest
from fixtures import HAND_GRAPH, HAND_GRAPH_RANKS

from linkrank.operators.graph import link_summary
from linkrank.plans.ranking import rank_summary_job
from linkrank.plans.text_dump import (
    count_lines_stage,
    extract_links_stage,
    rank_step_stage,
    rank_text_dump,
    start_ranks_stage,
    write_ranking_stage,
)
from linkrank.sources.stages import complete_stages


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.txt").write_text("\n".join(HAND_GRAPH[:4]) + "\n")
    (tmp_path / "dump" / "b.txt").write_text("\n".join(HAND_GRAPH[4:]) + "\n")
    return tmp_path


EXPECTED = sorted(HAND_GRAPH_RANKS[10].items(), key=lambda x: (-x[1], x[0]))


def written(folder):
    (file,) = folder.glob("part-*")
    return [(t, float(r)) for t, r in (line.rsplit("\t", 1) for line in file.read_text().splitlines())]


def assert_ranking(rows):
    assert [t for t, _ in rows] == [t for t, _ in EXPECTED]
    assert [r for _, r in rows] == pytest.approx([r for _, r in EXPECTED], rel=1e-12)


def test_whole_run_gives_the_ranking_in_order(spark, dump):
    got = rank_text_dump(spark, str(dump / "dump"), str(dump / "work"), str(dump / "ranking"))
    assert_ranking([tuple(r) for r in got.collect()])
    assert_ranking(written(dump / "ranking"))
    # Every state but the last is gone.
    assert sorted(n.rsplit("-", 1)[0] for n in complete_stages(spark, str(dump / "work"))) == ["line-count", "links", "ranks-0010"]


def test_a_stopped_run_goes_on_from_its_newest_complete_state(spark, dump):
    paths = [str(dump / x) for x in ("dump", "work", "ranking")]
    assert rank_text_dump(spark, *paths, stop_after=4) is None
    (state,) = [n for n in complete_stages(spark, paths[1]) if n.startswith("ranks")]
    assert state.startswith("ranks-0004-")
    # A made-up half-written state of a run that was stopped, and a dump that is needed no more.
    (dump / "work" / "ranks-0005-deadbeef").mkdir()
    (dump / "work" / "ranks-0005-deadbeef" / "part-0.parquet").write_text("half")
    (dump / "dump" / "a.txt").write_text("no title tags")
    assert_ranking([tuple(r) for r in rank_text_dump(spark, *paths).collect()])
    assert (dump / "work" / "ranks-0005-deadbeef").exists() and (dump / "work" / state).exists()


def test_an_existing_output_folder_is_refused(spark, dump):
    (dump / "ranking").mkdir()
    with pytest.raises(FileExistsError):
        rank_text_dump(spark, str(dump / "dump"), str(dump / "work"), str(dump / "ranking"))
    assert not (dump / "work").exists()


def test_a_line_without_title_tags_fails_clearly(spark, dump):
    (dump / "dump" / "c.txt").write_text("<title>A</title>\nno tags here\n")
    with pytest.raises(Exception, match="no tags here"):
        rank_text_dump(spark, str(dump / "dump"), str(dump / "work"), str(dump / "ranking"))


def test_each_stage_runs_alone_between_named_paths(spark, dump):
    path = lambda name: str(dump / name)
    extract_links_stage(spark, [path("dump/a.txt"), path("dump/b.txt")], path("links"))
    count_lines_stage(spark, path("links"), path("count"))
    start_ranks_stage(spark, path("links"), path("count"), path("ranks-0"))
    for step in range(10):
        rank_step_stage(spark, path("links"), path(f"ranks-{step}"), path(f"ranks-{step + 1}"))
    write_ranking_stage(spark, path("ranks-10"), path("ranking"))
    assert_ranking(written(dump / "ranking"))
    with pytest.raises(Exception, match="already exists"):
        count_lines_stage(spark, path("links"), path("count"))


def test_the_ranking_job_returns_rows_in_the_order_of_its_file(spark, tmp_path):
    lines = spark.createDataFrame([(line,) for line in HAND_GRAPH], "value string")
    ranks = rank_summary_job(spark, link_summary(lines), str(tmp_path / "job"))
    assert_ranking([tuple(r) for r in ranks.collect()])
    assert_ranking(written(tmp_path / "job" / "ranking"))
