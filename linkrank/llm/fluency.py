"""Scores documents with a stupid-backoff language model counted on the same corpus.

A word's score is the relative count of the longest n-gram that ends with it
and occurs at least ``least_count`` times in the corpus; every shortening
costs a factor of ``backoff``. A document's score is the sum of the logarithms.

N-grams travel as hashes in blocks, not as single rows. Texts are held in
batches of word codes. Each batch sends its distinct n-grams with their counts
to the partitions of the count table, dealt by hash; each partition adds up
what it gets and answers every block with the totals; joined with its answers,
a batch scores its documents. A frequent n-gram is one entry per batch, so no
partition grows with it.

Defined results: a null or empty text has no words and a null mean; repeated
documents count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import SPACE_WORDS, hash_words, runs, text_slices
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

ORDER = 3
BACKOFF = 0.4
LEAST_COUNT = 2
_BATCH_BYTES = 16 << 20
_PART_WORDS = 1_000_000
_HASH_BITS = 48

TEXTS = "batch string, doc_ids array<long>, n_words array<long>, vocabulary binary, codes binary"
BLOCKS = "part long, batch string, size int, hashes binary, counts binary"
TOTALS = "batch string, size int, part long, totals binary"
SCORES = "doc_id long, n_words long, log_score double"


def _pack(values: np.ndarray, width: int) -> bytes:
    """Integers as ``width`` bytes each, all first bytes first, and compressed."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, width: int) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<u8")


def text_batches(docs: DataFrame) -> DataFrame:
    """All texts as batches: each word is a code into its batch's list of word hashes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text", _BATCH_BYTES):
                words, first = hash_words(part.column("text"), SPACE_WORDS)
                vocabulary, codes = np.unique(words, return_inverse=True)
                row = [f"{task}-{made}", part.column("doc_id").to_pylist(), np.diff(first).tolist(), vocabulary.tobytes(), _pack(codes, 4)]
                yield pa.RecordBatch.from_pylist([dict(zip(("batch", "doc_ids", "n_words", "vocabulary", "codes"), row))])
                made += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(encode, TEXTS)


def _grams(row: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of ``size`` words and the positions of their last words."""
    words = np.frombuffer(row["vocabulary"], "<u8")[_unpack(row["codes"], 4).astype(np.int64)]
    count = np.array(row["n_words"], dtype=np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    last = np.flatnonzero(place >= size - 1)
    return runs(words, size)[last - size + 1] >> np.uint64(64 - _HASH_BITS), last


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def ngram_blocks(texts: DataFrame, order: int, parts: int) -> DataFrame:
    """Each batch's distinct n-grams with their counts, dealt over ``parts`` ranges of hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for size in range(1, order + 1):
                    hashes, counts = _distinct(_grams(row, size)[0])
                    bounds = [(k << _HASH_BITS) // parts for k in range(1, parts)]
                    edges = [0, *np.searchsorted(hashes, np.array(bounds, dtype=np.uint64)), len(hashes)]
                    yield pa.RecordBatch.from_pylist(
                        [
                            {"part": k, "batch": row["batch"], "size": size, "hashes": _pack(hashes[a:b], 6), "counts": _pack(counts[a:b], 4)}
                            for k, (a, b) in enumerate(zip(edges, edges[1:]))
                            if b > a
                        ],
                        pa.schema([("part", pa.int64()), ("batch", pa.string()), ("size", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]),
                    )

    return texts.mapInArrow(ask, BLOCKS)


def _add_up(blocks: pa.Table) -> pa.Table:
    """Answers each block of one partition with the corpus totals of its n-grams."""
    answers = []
    for size in sorted(set(blocks.column("size").to_pylist())):
        rows = blocks.filter(pc.equal(blocks.column("size"), size)).to_pylist()
        hashes = [_unpack(row["hashes"], 6) for row in rows]
        every = np.unique(np.concatenate(hashes))
        places = [np.searchsorted(every, h) for h in hashes]
        totals = np.zeros(len(every), dtype=np.int64)
        for row, place in zip(rows, places):
            totals[place] += _unpack(row["counts"], 4).astype(np.int64)
        answers += [
            {"batch": row["batch"], "size": size, "part": row["part"], "totals": _pack(totals[place], 5)}
            for row, place in zip(rows, places)
        ]
    return pa.Table.from_pylist(
        answers, pa.schema([("batch", pa.string()), ("size", pa.int32()), ("part", pa.int64()), ("totals", pa.binary())])
    )


def _log_scores(row: dict, totals: Callable[[int], np.ndarray], words: int, order: int, backoff: float, least: int) -> np.ndarray:
    """Running sum of the words' logarithmic scores, from 0 before the first."""
    shorter, log = None, None
    for size in range(1, order + 1):
        hashes, last = _grams(row, size)
        found = np.zeros(sum(row["n_words"]), dtype=np.float64)
        if len(hashes):
            found[last] = totals(size)[np.searchsorted(_distinct(hashes)[0], hashes)]
        del hashes
        if size == 1:
            log = np.log(found / max(words, 1))
        else:
            seen = np.flatnonzero(found >= least)
            log += np.log(backoff)
            log[seen] = np.log(found[seen] / shorter[seen - 1])
            first = np.ones(len(found), dtype=bool)
            first[last] = False
            log[first] -= np.log(backoff)
        shorter = found
    return np.concatenate(([0.0], np.cumsum(log)))


def score_documents(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every ``doc_id, text`` row."""
    texts = cut_lineage(text_batches(docs))
    words = texts.agg(F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = words // _PART_WORDS + 1
    answers = ngram_blocks(texts, order, parts).groupBy("part").applyInArrow(_add_up, TOTALS)

    def score(batch: pa.Table, answered: pa.Table) -> pa.Table:
        (row,) = batch.to_pylist()

        def totals(size: int) -> np.ndarray:
            own = answered.filter(pc.equal(answered.column("size"), size)).sort_by("part")
            return np.concatenate([_unpack(t.as_py(), 5) for t in own.column("totals")])

        sums = _log_scores(row, totals, words, order, backoff, least_count)
        ends = np.cumsum(row["n_words"])
        logs = sums[ends] - sums[ends - np.array(row["n_words"])]
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": pa.array(row["n_words"], pa.int64()), "log_score": logs})

    scored = texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, SCORES)
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.withColumn("mean_log_score", mean)


def fluency_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trigram scores of all ``documents`` under the counts of all of them."""
    return score_documents(load_table(spark, table_dir, "documents"))
