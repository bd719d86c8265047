"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct runs of ``shingle_words`` words; two are
linked when the shared runs make up at least ``percent`` of all their runs.

1. One pass over the texts gives each document a 240-value MinHash signature
   and a fingerprint of its set. Equal sets collapse to one representative.
2. Signatures are cut into 40 bands; representatives that share a band and
   whose sets are not too different in size are candidates. At 80 percent
   similarity a pair misses every band with a probability of about 5e-6.
3. A candidate pair's signatures are compared 48 values at a time. It is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold is below ``miss``. Survivors are verified on their full sets.
4. Links join documents to components. A band shared by many documents is not
   expanded into all pairs: its members are first compared with one hub. While
   that joins many, further turns do the same in wider bands, whose members
   are more alike and find more of the links just above the threshold.
   Documents whose bands still hold several components are then matched on
   their rarest runs, which loses no pair of the required similarity.

Defined results: a null or empty text has no runs and is linked with nothing;
fewer words than a run count as one run; rows that share a doc_id count as one
document; a row without doc_id is kept and linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.words import SPACE_WORDS, hash_words, mix, runs, text_slices
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

VALUES = 240
BAND_VALUES = 6
WIDE_BAND_VALUES = 12
STEP = 48
_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
#: 12 bits number the texts of a slice, the other 52 hold a run's hash.
_TEXTS, _BITS = 1 << 12, np.uint64(52)
_RUN = np.uint64((1 << 52) - 1)


def run_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct run hashes of at most 4096 texts, and where each text's begin."""
    words, first = hash_words(texts, SPACE_WORDS)
    count = np.diff(first)
    hashes = runs(words, size)
    owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)[: len(hashes)]
    whole = np.arange(len(hashes)) + size <= first[1:][owner.astype(np.int64)]
    keys = [(owner[whole] << _BITS) | (hashes[whole] >> np.uint64(12))]
    for text in np.flatnonzero((count > 0) & (count < size)):
        short = runs(words[first[text] : first[text + 1]], int(count[text]))
        keys.append((np.uint64(text) << _BITS) | (mix(short + np.uint64(count[text])) >> np.uint64(12)))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << _BITS)
    return keys & _RUN, starts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", 1 << 20):
            for at in range(0, part.num_rows, _TEXTS - 1):
                yield part.slice(at, _TEXTS - 1)


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column with one value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    edges = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, signature`` for every row of ``docs``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            hashes, starts = run_sets(part.column("text"), shingle_words)
            count = np.diff(starts)
            some, signature = count > 0, np.zeros((part.num_rows, VALUES), dtype=np.uint16)
            marks = np.zeros((2, part.num_rows), dtype=np.uint64)
            if len(hashes):
                first = starts[:-1][some]
                for k in range(VALUES):
                    lowest = np.minimum.reduceat(hashes * _MULTIPLIERS[k], first)
                    signature[some, k] = mix(lowest) >> np.uint64(48)
                marks[0, some] = np.add.reduceat(mix(hashes), first)
                marks[1, some] = np.add.reduceat(mix(hashes ^ _RUN), first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count), *map(pa.array, marks.view(np.int64)), _binary(signature)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def band_keys(sketches: DataFrame, width: int = BAND_VALUES, turn: int = 0) -> DataFrame:
    """``band, doc_id, n_shingles``: one row for each band of ``width`` values of each signature.

    Every ``turn`` but the first deals the values to the bands in another order.
    """
    order = np.random.default_rng(turn).permutation(VALUES) if turn else np.arange(VALUES)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column("signature"), "<u2", VALUES)[:, order].reshape(batch.num_rows, -1, width)
            keys = np.tile(np.arange(values.shape[1], dtype=np.uint64), (batch.num_rows, 1))
            for k in range(width):
                keys = mix((keys << np.uint64(16)) ^ (keys >> np.uint64(48)) ^ values[:, :, k])
            others = [pa.array(np.repeat(batch.column(c).to_numpy(), keys.shape[1])) for c in ("doc_id", "n_shingles")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), *others], names=["band", "doc_id", "n_shingles"]
            )

    return sketches.select("doc_id", "n_shingles", "signature").mapInArrow(bands, "band long, doc_id long, n_shingles long")


def fewest_matches(percent: int, miss: float) -> list[int]:
    """After 48, 96, ... compared values, the matches that a pair needs to stay.

    With a uniform prior the similarity's posterior is a beta distribution,
    whose upper tail is a binomial sum.
    """
    p, needed = percent / 100, []
    for n in range(STEP, VALUES + 1, STEP):
        tail, matches = 0.0, 0
        while True:
            tail += comb(n + 1, matches) * p**matches * (1 - p) ** (n + 1 - matches)
            if tail >= miss or matches == n:
                break
            matches += 1
        needed.append(matches)
    return needed


def _likely(pairs: DataFrame, signatures: DataFrame, percent: int, miss: float) -> DataFrame:
    needed = fewest_matches(percent, miss)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (_matrix(batch.column(c), "<u2", VALUES) for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for step, least in enumerate(needed):
                part = slice(step * STEP, (step + 1) * STEP)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    ends = [signatures.select(F.col("doc_id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab"]
    return pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "signature_a", "signature_b").mapInArrow(prune, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for row, (left, right) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                left, right = (np.frombuffer(x.as_buffer(), dtype="<u8") for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    good.append(row)
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    ends = [sets.select(F.col("doc_id").alias(c), F.col("hashes").alias(f"set_{c}")) for c in "ab"]
    return pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "set_a", "set_b").mapInArrow(verify, "a long, b long")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, hashes``: each document's whole run set as sorted 64-bit values."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            hashes, starts = run_sets(part.column("text"), shingle_words)
            buffers = [None, pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(hashes)]
            column = pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], names=["doc_id", "hashes"])

    return docs.mapInArrow(sets, "doc_id long, hashes binary")


def _similar_size(other: str, percent: int) -> Column:
    """Sets whose sizes differ too much cannot reach the similarity."""
    sizes = F.col("n_shingles"), F.col(other)
    return 100 * F.least(*sizes) >= percent * F.greatest(*sizes)


def _placed(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``members`` with the component that each document belongs to so far."""
    if labels is None:
        return members.withColumn("component", F.col("doc_id"))
    found = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.withColumn("component", F.coalesce("component", "doc_id"))


def _hub_pairs(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each band's members paired with one hub of the band, another one each turn."""
    order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", "band", F.lit(turn))
    hub = F.min(F.struct(order.alias("o"), "component", "doc_id", "n_shingles")).alias("hub")
    return (
        members.join(members.groupBy("band").agg(hub), "band")
        .where((F.col("component") != F.col("hub.component")) & _similar_size("hub.n_shingles", percent))
        .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b"))
        .distinct()
    )


def _run_rows(sets: DataFrame) -> DataFrame:
    """``doc_id, run``: one row for each run of each set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                hashes = np.frombuffer(batch.column("hashes")[at].as_buffer(), dtype="<i8")
                ids = np.full(len(hashes), batch.column("doc_id")[at].as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes)], names=["doc_id", "run"])

    return sets.select("doc_id", "hashes").mapInArrow(rows, "doc_id long, run long")


def _rarest_runs(open_docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``run, rest`` with the columns of ``open_docs``: enough of each document's rarest runs.

    All documents put their runs in one order, rarest first. ``rest`` counts
    this run and those after it that other documents hold too: a pair whose
    first shared run this is shares no more than that. Two sets of the required
    similarity share at least ``percent`` of the runs of either, so runs with
    less to come are left out. A passage that thousands of otherwise different
    documents repeat comes last and brings none of them together.

    Of runs that the same documents hold, only the first can be the first
    shared one, so one run stands for a passage.
    """
    every = cut_lineage(_run_rows(sets.join(open_docs.select("doc_id"), "doc_id", "left_semi")))
    holder = F.xxhash64("doc_id")
    holders = [F.sum(F.shiftright(holder, 32)).alias("high"), F.sum(holder.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    common = every.groupBy("run").agg(F.count("*").alias("holders"), *holders).where("holders > 1")
    first = common.groupBy("holders", "high", "low").agg(F.min("run").alias("run"), F.count("*").alias("alike"))
    last_first = Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("high"), F.desc("low"))
    return (
        every.join(first, "run")
        .withColumn("rest", F.sum("alike").over(last_first))
        .join(open_docs, "doc_id")
        .where(100 * F.col("rest") >= percent * F.col("n_shingles"))
        .select(*open_docs.columns, "run", "rest")
    )


def _crossing_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components, of documents whose bands hold several components.

    They are matched on their rarest runs, if enough runs follow for the
    required similarity. Each run's largest component only stands on one side
    of the join, so its members never meet each other.
    """
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_docs = cut_lineage(members.join(mixed, "band", "left_semi").select("doc_id", "component", "n_shingles").distinct())
    keys = cut_lineage(_rarest_runs(open_docs, sets, percent))
    sizes = keys.groupBy("run", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("run").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("k"))
    smaller = keys.join(largest.where("k > 1"), "run").where("component != largest")
    other = keys.select(
        "run",
        F.col("doc_id").alias("b"),
        F.col("component").alias("other"),
        F.col("n_shingles").alias("n"),
        F.col("rest").alias("other_rest"),
    )
    crossing = (F.col("other") == F.col("largest")) | (F.col("component") > F.col("other"))
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n_shingles") + F.col("n"))
    return (
        smaller.join(other, "run")
        .where(crossing & enough)
        .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b"))
        .distinct()
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that a chain of links reaches;
    ``kept`` marks that document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(sketch_documents(docs, shingle_words))
    keys = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(keys)
        .agg(F.min(F.struct("doc_id", "signature")).alias("least"))
        .select(*keys, "least.*")
    )
    bands = cut_lineage(band_keys(classes))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(bands.join(shared.select("band"), "band", "left_semi"))
    ids = members.select("doc_id").distinct()
    sets = cut_lineage(full_sets(docs.join(ids, "doc_id", "left_semi"), shingle_words))
    signatures = classes.select("doc_id", "n_shingles", "signature").join(ids, "doc_id", "left_semi")

    labels, turn, before = None, 0, float("inf")
    while True:
        placed = cut_lineage(_placed(members, labels))
        sizes = placed.groupBy("band", "component").agg(F.count("*").cast("double").alias("n"))
        per_band = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
        total, crossing = per_band.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("same")) / 2)).first()
        if not crossing:
            break
        # Another turn pays only where many pairs are open and the last one joined a tenth of them.
        last = turn > 0 and (crossing <= total or crossing > 0.9 * before)
        before = crossing
        if last:
            pairs = _crossing_pairs(placed, sets, percent)
        elif turn:
            pairs = _hub_pairs(cut_lineage(_placed(band_keys(signatures, WIDE_BAND_VALUES, turn), labels)), turn, percent)
        else:
            pairs = _hub_pairs(placed, turn, percent)
        found = cut_lineage(_linked(_likely(pairs, signatures, percent, miss), sets, percent))
        if not found.isEmpty():
            known = [] if labels is None else [labels.select(F.col("node").alias("a"), F.col("component").alias("b"))]
            labels = connected_components(reduce(DataFrame.union, known, found))
        if last:
            break
        turn += 1

    classes = _placed(classes, labels)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", *keys)
        .join(classes.select(*keys, "component"), keys, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``, on runs of four words."""
    return near_duplicate_components(load_table(spark, table_dir, "documents"), shingle_words=4)
