"""Compresses vectors to short codes with one codebook for each part of the vector.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in its part's codebook. The codebooks are fitted by assigning all
parts and averaging, round after round, with exact integers.

Parts are assigned ball by ball. Each block of vectors keeps, for each part, a
tree of balls built from the middle out: points gather around anchors, near
anchors join into larger balls above, and each anchor's points split further
below. A ball knows the sum and number of its points. A round hands the list of
entries down from the largest ball. An entry leaves the list when another one is
nearer to every point of the ball, and a ball with one entry left is owned as a
whole, so its points need no look. The trees are built once and saved.

The driver holds the codebooks only, whose size does not depend on the table.

Defined results: rows without a whole vector (see ``whole_vectors``) are dropped;
repeated rows count as often as they occur; rows without an id start no entry
unless there are too few others; with fewer vectors than entries the codebook is
shorter; an empty table gives no rows. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.vectors import scaled, whole_vectors
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4

_BLOCK_ROWS = 4096
_LEAF_POINTS = 48
# Squared distances of parts stay exact in doubles below this component size.
_MOST = 4096.0
# Sums of equal labels are broadcast up to this many labels.
_MOST_BROADCAST_LABELS = 100_000


@dataclass
class Ball:
    """Some rows of a matrix of points with their sum, mean and greatest distance from the mean."""

    total: np.ndarray
    count: int
    centre: np.ndarray
    radius: float
    inner: list[Ball]
    members: np.ndarray | None = None


def _distance(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=-1, dtype=np.float64))


def gather_around_anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """The rows nearest to each of up to ``count`` anchors, each new one the row farthest from its anchor."""
    owner, gap = np.zeros(len(points), dtype=np.int64), _distance(points, points[0])
    anchors = [0]
    while len(anchors) < count and gap[far := int(gap.argmax())] > 0:
        # A row nearer to its anchor than half the way to the new one stays.
        unsure = np.flatnonzero(2 * gap > _distance(points[anchors], points[far])[owner])
        new = _distance(points[unsure], points[far])
        moved = unsure[new < gap[unsure]]
        owner[moved], gap[moved] = len(anchors), new[new < gap[unsure]]
        anchors.append(far)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _join(a: Ball, b: Ball) -> Ball:
    total, count = a.total + b.total, a.count + b.count
    centre = total / count
    return Ball(total, count, centre, max(_distance(x.centre, centre) + x.radius for x in (a, b)), [a, b])


def grow_balls(points: np.ndarray, members: np.ndarray) -> Ball:
    """The tree of balls over ``points[members]``."""
    own = points[members]
    total = own.sum(axis=0)
    centre = total / len(own)
    leaf = Ball(total, len(own), centre, _distance(own, centre).max(), [], members)
    groups = gather_around_anchors(own, int(np.sqrt(len(own))) + 1) if len(own) > _LEAF_POINTS else []
    if len(groups) < 2:
        return leaf
    balls = [grow_balls(points, members[g]) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    width = _distance(centres[:, None], centres[None]) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(width.argmin()), len(balls))
        balls[a] = _join(balls[a], balls[b])
        centres[a], radii[a], radii[b] = balls[a].centre, balls[a].radius, np.inf
        width[b], width[:, b] = np.inf, np.inf
        width[a] = width[:, a] = np.where(np.arange(len(balls)) == a, np.inf, _distance(centres, centres[a]) + radii + radii[a])
    balls[a].radius = min(balls[a].radius, leaf.radius)
    return balls[a]


def nearest_entries(points: np.ndarray, tree: Ball, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (ties to the first), and every entry's sum and number of points."""
    codes = np.empty(len(points), dtype=np.int64)
    totals, counts = np.zeros_like(entries), np.zeros(len(entries), dtype=np.int64)
    norms, between = (entries**2).sum(axis=1), _distance(entries[:, None], entries[None])
    open_balls = [(tree, np.arange(len(entries)))]
    while open_balls:
        ball, listed = open_balls.pop()
        gap = ((entries[listed] - ball.centre) ** 2).sum(axis=1)
        best = gap.argmin()
        # Beyond this lead the best entry is nearer to every point of the ball.
        lead = 2 * ball.radius * between[listed, listed[best]] + 1e-9 * (1 + gap)
        listed = listed[gap - gap[best] <= lead]
        if len(listed) > 1 and ball.inner:
            open_balls += [(x, listed) for x in ball.inner]
        elif len(listed) > 1:
            own = points[ball.members]
            found = listed[(norms[listed] - 2.0 * own @ entries[listed].T.astype(float)).argmin(axis=1)]
            codes[ball.members] = found
            np.add.at(totals, found, own)
            counts += np.bincount(found, minlength=len(entries))
        else:
            _own(ball, codes, listed[0])
            totals[listed[0]] += ball.total
            counts[listed[0]] += ball.count
    return codes, totals, counts


def _own(ball: Ball, codes: np.ndarray, entry: int) -> None:
    if ball.members is not None:
        codes[ball.members] = entry
    for x in ball.inner:
        _own(x, codes, entry)


def ball_blocks(whole: DataFrame, vector: str, dims: int, parts: int) -> DataFrame:
    """One row per block of vectors: its other columns as lists, and ``points`` and ``trees`` of its parts."""
    others = [c for c in whole.columns if c != vector]
    cuts = [dims * k // parts for k in range(parts + 1)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                x = scaled(block.column(vector))
                pieces = [np.ascontiguousarray(x[:, a:b]) for a, b in zip(cuts, cuts[1:])]
                trees = [(p, grow_balls(p, np.arange(len(p)))) for p in pieces]
                edges = pa.array([0, block.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(edges, block.column(c)) for c in others]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps(trees)])], names=[*others, "trees"])

    schema = T.StructType([T.StructField(c, T.ArrayType(whole.schema[c].dataType)) for c in others])
    return whole.mapInArrow(build, schema.add("trees", T.BinaryType()))


def refit(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every entry becomes the floored mean of its parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [(np.zeros_like(b), np.zeros(len(b), dtype=np.int64)) for b in books]
        for batch in batches:
            for trees in batch.column("trees"):
                for (points, tree), book, (total, count) in zip(pickle.loads(trees.as_py()), books, sums):
                    _, some, n = nearest_entries(points, tree, book)
                    total += some
                    count += n
        for part, (total, count) in enumerate(sums):
            used = np.flatnonzero(count)
            columns = [pa.array(np.full(len(used), part)), pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

    width = max(b.shape[1] for b in books)
    added = F.array(*[F.sum(F.get("total", F.lit(k))) for k in range(width)])
    found = blocks.select("trees").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
    after = [b.copy() for b in books]
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), added.alias("total")).collect():
        book = after[row["part"]]
        book[row["entry"]] = np.array(row["total"][: book.shape[1]]) // row["n"]
    return after


def encode(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The blocks' other columns, one row per vector, with its ``code`` and squared ``error``."""
    others = [c for c in blocks.columns if c != "trees"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, trees in enumerate(batch.column("trees")):
                codes, error = [], 0
                for (points, tree), book in zip(pickle.loads(trees.as_py()), books):
                    found, _, _ = nearest_entries(points, tree, book)
                    codes.append(found.astype(np.uint8))
                    error = error + ((points - book[found]) ** 2).sum(axis=1)
                text = [bytes(c).hex() for c in np.stack(codes, axis=1)]
                columns = [batch.column(c).slice(k, 1).flatten() for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string()), pa.array(error)], names=[*others, "code", "error"])

    schema = T.StructType([T.StructField(c, blocks.schema[c].dataType.elementType) for c in others])
    return blocks.mapInArrow(assign, schema.add("code", T.StringType()).add("error", T.LongType()))


def compress_vectors(
    rows: DataFrame,
    key: str,
    vector: str,
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """``key``, the columns ``keep``, ``code`` and ``error`` of every whole vector, and the codebooks.

    The codebooks start as the parts of the vectors with the smallest keys. A
    code has two hex digits for each part, so ``entries`` is at most 256.
    """
    whole, dims = whole_vectors(rows, vector, _MOST, [key, *keep])
    first = whole.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).toArrow()[vector]
    start = scaled(first.combine_chunks()) if dims else np.zeros((0, parts), dtype=np.int64)
    cuts = [start.shape[1] * k // parts for k in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    blocks = cut_lineage(ball_blocks(whole, vector, dims, parts))
    for _ in range(rounds if dims else 0):
        books = refit(blocks, books)
    return encode(blocks, books), books


def codebooks_checksum(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal text joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their error and that of their label."""
    coded, books = compress_vectors(load_table(spark, table_dir, "embeddings"), "vec_id", "embedding", keep=("label",))
    coded = cut_lineage(coded)
    by_label = cut_lineage(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    if by_label.count() <= _MOST_BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_checksum(books)).alias("codebooks_sha256")
    )
