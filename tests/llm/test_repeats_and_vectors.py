"""Repeat removal, vector codebooks and whitening against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from texts import ODD_TEXTS, prose

from linkrank.llm import codebooks, repeats, whitening

NAN, INFINITE = float("nan"), float("inf")


def brute_kept(rows, size):
    """Kept words of ``(doc_id, text)`` rows by looking every window up among all documents."""
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    owners = {}
    for doc, words in split:
        for at in range(len(words) - size + 1):
            if doc is not None:
                owners.setdefault(tuple(words[at : at + size]), set()).add(doc)
    for doc, words in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if doc is not None and min(owners[tuple(words[at : at + size])]) < doc:
                gone.update(range(at, at + size))
        yield doc, len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_repeats_match_brute_force(spark):
    shared, line = prose(1, 40), "the same line of words that stands here again and again until the end "
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        prose(2, 30) + " " + shared + " " + prose(3, 30),
        prose(4, 9) + "\n" + shared.replace(" ", "\t") + " " + prose(5, 9),
        shared.upper(),
        *[prose(6, 20) + " " + " ".join(shared.split()[k : k + 13]) for k in range(5)],
        *[" ".join(shared.split()[k : k + 12]) for k in range(3)],
        line * 4,
        line * 900,
        *[prose(7, 60, vocabulary=2) for _ in range(2)],
        prose(8, 5000, vocabulary=3),
    ]
    rows = [(1000 - 3 * k if k % 2 else 3 * k, text) for k, text in enumerate(texts)]
    rows += [(None, shared), (None, None), rows[20], (rows[20][0], shared + " other words")]
    random.Random(9).shuffle(rows)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, windows string, seed int")
    got = [(r.doc_id, r.n_words, r.text) for r in repeats.remove_repeats(docs.repartition(5)).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    expected = sorted(brute_kept(rows, repeats.WINDOW), key=order)
    assert sorted(got, key=order) == expected
    assert sum(n - len(text.split()) for _, n, text in expected) > 1000


def test_no_documents_have_no_repeats(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def made_up_vectors(count, dims, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, dims)) / 3
    rows = [(k, (centres[k % 7] + rng.normal(size=dims) / 20).tolist(), k % 3 or None) for k in range(count)]
    for k in range(5, count, 4):
        rows[k] = (k, rows[5][1], 1)
    return rows


BROKEN = [(-1, None, 1), (-2, [], 1), (-3, [NAN] * 8, 1), (-4, [0.0] * 7 + [INFINITE], None), (-5, [None] + [0.0] * 7, 2)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_codebooks(x, parts, entries, rounds):
    pieces = np.split(x, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    nearest = lambda p, b: ((p[:, None] - b) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            found = nearest(piece, book)
            for k in np.unique(found):
                book[k] = piece[found == k].sum(axis=0) // (found == k).sum()
    found = [nearest(p, b) for p, b in zip(pieces, books)]
    errors = sum(((p - b[f]) ** 2).sum(axis=1) for p, b, f in zip(pieces, books, found))
    return books, np.stack(found, axis=1), errors


@pytest.mark.parametrize("count, entries", [(900, 32), (20, 32), (1, 256)])
def test_codes_match_brute_force(spark, count, entries):
    rows = made_up_vectors(count, 8)
    table = spark.createDataFrame([*rows, *BROKEN], SCHEMA).repartition(3)
    coded, books = codebooks.compress_vectors(table, "vec_id", "embedding", ("label",), parts=2, entries=entries)
    expected, codes, errors = brute_codebooks(np.floor(1024 * np.array([r[1] for r in rows])).astype(int), 2, entries, 4)
    assert all((a == b).all() for a, b in zip(books, expected))
    got = sorted(map(tuple, coded.select("vec_id", "label", "code", "error").collect()))
    assert got == [(r[0], r[2], bytes(c.astype(np.uint8)).hex(), e) for r, c, e in zip(rows, codes, errors)]
    flat = ",".join(str(x) for b in expected for row in b for x in row)
    assert codebooks.codebooks_checksum(books) == hashlib.sha256(flat.encode()).hexdigest()


def test_balls_hold_their_points():
    points = np.floor(1024 * np.array([r[1] for r in made_up_vectors(700, 8)])).astype(int)
    open_balls, seen = [codebooks.grow_balls(points, np.arange(len(points)))], []
    while open_balls:
        ball = open_balls.pop()
        if ball.inner:
            assert sum(x.count for x in ball.inner) == ball.count
            for x in ball.inner:
                assert np.linalg.norm(x.centre - ball.centre) <= ball.radius * (1 + 1e-9) + 1e-9
            open_balls += ball.inner
        else:
            seen += ball.members.tolist()
            assert (points[ball.members].sum(axis=0) == ball.total).all()
            assert np.linalg.norm(points[ball.members] - ball.centre, axis=1).max() <= ball.radius * (1 + 1e-9) + 1e-9
    assert sorted(seen) == list(range(len(points)))


def test_tables_without_whole_vectors_give_no_rows(spark):
    for rows in ([], BROKEN):
        table = spark.createDataFrame(rows, SCHEMA)
        assert codebooks.compress_vectors(table, "vec_id", "embedding")[0].collect() == []
        assert whitening.whiten(table, "vec_id", "embedding").collect() == []


def test_vectors_of_two_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], SCHEMA)
    for job in (codebooks.compress_vectors, whitening.whiten):
        with pytest.raises(ValueError, match="components"):
            job(table, "vec_id", "embedding")


@pytest.mark.parametrize("size", [3, 2000, 2**33])
def test_cross_products_are_exact(size):
    x = np.random.default_rng(1).integers(0, size, size=(130, 5))
    exact = x.astype(object).T @ x.astype(object)
    assert (np.triu(whitening.cross_products(x)) == np.triu(exact)).all()


def test_whitening_matches_numpy(spark):
    rows = made_up_vectors(900, 8)
    rows += rows[:40]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, *BROKEN]], SCHEMA + ", component int").repartition(3)
    got = whitening.whiten(table, "vec_id", "embedding", components=5).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(int) + whitening.SHIFT
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    along = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 5 * n
    by_id = {r[0]: k for k, r in enumerate(rows)}
    signs = {r.component: math.copysign(1, r.whitened * along[by_id[r.vec_id], r.component - 1]) for r in got if r.vec_id == 3}
    for r in got:
        k = by_id[r.vec_id]
        assert (r.n, int(r.deviation)) == (n, int(((n * x[k] - sums) ** 2).sum()))
        assert r.whitened == pytest.approx(signs[r.component] * along[k, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_components_without_variance_are_null(spark):
    flat = spark.createDataFrame([(k, [float(k), 1.0, 1.0], 0) for k in range(4)], SCHEMA)
    for r in whitening.whiten(flat, "vec_id", "embedding").collect():
        assert (r.whitened is None) == (r.component > 1) and r.identity_error < 1e-9
    same = spark.createDataFrame([(k, [1.0, 2.0], 0) for k in range(3)], SCHEMA)
    assert {(r.deviation, r.whitened, r.identity_error) for r in whitening.whiten(same, "vec_id", "embedding").collect()} == {(0, None, None)}
