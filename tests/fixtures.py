"""Small corpora built by the tests (all titles and links are made up)."""

from __future__ import annotations

# Eight lines, the third empty: N = 7, five pages, ten link occurrences. It
# covers a repeated link, a missing target, a labelled link, a self-link, a
# repeated title, a blank title, a page without links and an unlinked page.
HAND_GRAPH = [
    "<title>A</title>[[B]] [[B]] [[C]] [[Missing]]",
    "<title>B</title>[[C]] [[A|label]]",
    "",
    "<title>C</title>[[A]]",
    "<title>C</title>[[C]] [[ D ]] [[]]",
    "<title>D</title>no links",
    "<title> E </title>[[A]]",
    "<title> </title>[[A]]",
]

HAND_GRAPH_OUTLINKS = {
    "A": ["B", "B", "C", "Missing"],
    "B": ["A|label", "C"],
    "C": ["A", "C", "D"],
    "D": [],
    "E": ["A"],
}

# Ranks after 1, 2 and 10 steps from 1/7 (worked out by hand and by a
# straightforward reimplementation of the update).
HAND_GRAPH_RANKS = {
    1: {"A": 0.3119047619047619, "B": 0.21071428571428574, "C": 0.28154761904761905,
        "D": 0.1904761904761905, "E": 0.15000000000000002},
    2: {"A": 0.35727182539682545, "B": 0.2825595238095238, "C": 0.38560515873015877,
        "D": 0.22977182539682542, "E": 0.15000000000000002},
    10: {"A": 0.42795525139343554, "B": 0.33165430537897156, "C": 0.5320634691369467,
         "D": 0.30045525139343554, "E": 0.15000000000000002},
}

# A corpus with N = 2427 whose small subgraphs produce five distinct ranks
# after ten steps, each of which can be worked out by hand from its subgraph.
PUBLISHED_SUBGRAPHS = [
    "<title>Half</title>[[Half]] [[Missing]]",
    "<title>Third</title>[[Third]] [[Twice]] [[Twice]]",
    "<title>Twice</title>",
    "<title>S1</title>[[One]]",
    "<title>One</title>",
    "<title>S2</title>[[Two]]",
    "<title>S3</title>[[Two]]",
    "<title>Two</title>",
]
PUBLISHED_PADDING = 2419
PUBLISHED_RANKS = {
    "Two": 0.405,
    "One": 0.2775,
    "Twice": 0.26860325824666154,
    "Half": 0.2608194896101226,
    "Third": 0.20930162912333078,
}

# Link extraction cases: line fragment -> targets, left to right.
LINK_CASES = [
    ("[[A]] [[A]]", ["A", "A"]),
    ("[[A|label]]", ["A|label"]),
    ("[[A#s]]", ["A#s"]),
    ("[[A &amp; B]]", ["A &amp; B"]),
    ("[[ \tA ]]", ["A"]),
    ("[[\xa0A]]", ["\xa0A"]),
    ("[[]] [[ ]]", []),
    ("[[A", []),
    ("[[A] b]]", ["A] b"]),
    ("[[[A]]]", ["[A"]),
    ("[[a][[]b]]", ["ab"]),
    ("[[x [[B]] y]]", ["x B"]),
    ("[[File:x|see [[B]] and [[C]]]]", ["File:x|see B", "C"]),
    ("[[A B]] [[C]]", ["C"]),
    ("[[A\u0085B]] [[C]]", ["C"]),
    ("[[A\nB]] [[C]]", ["C"]),
    ("<comment>[[A]]</comment>", ["A"]),
    ("[[a$###$b]] [[c$XXX$d]]", ["a$###$b", "c$XXX$d"]),
]

# Title cases: line -> title (None: line dropped).
TITLE_CASES = [
    ("<title> A\t</title>", "A"),
    ("<title>A</title><title>B</title>", "A"),
    ("<title>A\tB</title>", "A\tB"),
    ("<title> </title>[[A]]", None),
    ("<title>a$XXX$b</title>", "a$XXX$b"),
]
