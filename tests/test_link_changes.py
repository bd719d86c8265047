"""Links that edits add and remove, against a brute-force replay of made-up edits."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from graphs import line

from linkrank.operators.edits import link_changes
from linkrank.operators.graph import link_summary

SCHEMA = "edit_id long, title string, page_id long, ns int, kind string, event_time timestamp, arrival_time timestamp, value string"


def made_up_edits(count, seed=0):
    """Edits of a few titles, most of one; some late, repeated, deleting or with a payload that is no use."""
    rng = random.Random(seed)
    start = datetime.datetime(2026, 11, 1)
    edits = []
    for k in range(count):
        title = rng.choice(["Hot", "Hot", "Hot", "A", "B", "New"])
        made = start + datetime.timedelta(hours=rng.randrange(count // 3))
        kind = "delete" if rng.random() < 0.15 else "edit"
        value = None if kind == "delete" else line(title, rng.choices(["x", "y", "z", "A", "Hot"], k=rng.randrange(6)))
        if kind == "edit" and rng.random() < 0.1:
            value = rng.choice(["", None, "<title>Hot", line("other", ["x"]), line(title.upper() + "!", ["x"])])
        edits.append((k * 7 % count, title, 1, 0, kind, made, made + datetime.timedelta(days=rng.randrange(3)), value))
    edits += rng.sample(edits, count // 10)
    rng.shuffle(edits)
    return edits


def targets_of(value):
    return Counter(part.split("]]")[0] for part in (value or "").split("[[")[1:])


def replay(dump, edits):
    versions = {title: targets_of(value) for title, value in dump.items()}
    for edit_id, title, _, _, kind, _, _, value in sorted(set(edits), key=lambda e: (e[5], e[0])):
        if kind != "delete" and not (value or "").startswith(f"<title>{title}</title>"):
            continue
        new, old = targets_of(value), versions.get(title, Counter())
        for target in new | old:
            if new[target] != old[target]:
                yield edit_id, title, target, new[target] - old[target]
        versions[title] = new


def test_changes_match_a_replay(spark):
    dump = {"Hot": line("Hot", ["x", "x", "y"]), "A": line("A", ["Hot"]), "Still": line("Still", ["x"])}
    lines = spark.createDataFrame([(v,) for v in dump.values()], "value string")
    edits = made_up_edits(300)
    got = link_changes(spark.createDataFrame(edits, SCHEMA).repartition(5), link_summary(lines))
    assert got.columns == ["edit_id", "title", "target", "change"]
    assert sorted(map(tuple, got.collect())) == sorted(replay(dump, edits))


def test_no_edits_change_nothing(spark):
    lines = spark.createDataFrame([(line("A", ["B"]),)], "value string")
    assert link_changes(spark.createDataFrame([], SCHEMA), link_summary(lines)).collect() == []
