"""Finds and removes benchmark passages in documents through FM-indexes.

A window is ``window`` consecutive words of a benchmark item; an item with
fewer words is one window as a whole. Each worker indexes its share of the
corpus slice by slice and searches all windows in the index. A word that no
item holds cannot be part of a window, so a slice's index covers the stretches
of benchmark words that are long enough for the shortest window.

The benchmark is a stated query set: its items reach the workers in blocks of
bounded size, and every block is searched in all documents.

Defined results: a null or empty text has no words; an item without words has
no window; items that share an item_id count as one, a missing item_id is the
empty string; repeated documents are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.phrase_index import PhraseIndex
from linkrank.llm.words import LETTER_WORDS, hash_words, runs, spread, text_slices
from linkrank.sources.tables import load_table

WINDOW = 10
_BLOCK_CHARS = 4_000_000
_SLICE_BYTES = 8 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Windows:
    """The distinct windows of some benchmark items, as codes of their words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = sorted({item for item, _ in items})
        number = {item: k for k, item in enumerate(self.items)}
        owner = np.array([number[item] for item, _ in items], dtype=np.int64)
        words, first = hash_words(pa.array([text for _, text in items], pa.string()), LETTER_WORDS)
        self.vocabulary = np.unique(words)
        codes, count = np.searchsorted(self.vocabulary, words) + 1, np.diff(first)
        self.phrases: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for size in np.unique(np.minimum(count[count > 0], window)):
            some = np.flatnonzero(count >= window if size == window else count == size)
            starts = spread(first[some], count[some] - size + 1)
            item = np.repeat(owner[some], count[some] - size + 1)
            _, one, same = np.unique(runs(words, int(size))[starts], return_index=True, return_inverse=True)
            pairs = np.unique(np.stack((same, item)), axis=1)
            edges = np.searchsorted(pairs[0], np.arange(len(one) + 1))
            self.phrases.append((codes[starts[one][:, None] + np.arange(size)], edges, pairs[1]))
        self.shortest = min((p.shape[1] for p, _, _ in self.phrases), default=0)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's first word, whether each word is hit, and ``(text, item)`` pairs as two rows."""
        words, first = hash_words(texts, LETTER_WORDS)
        hit, pairs = np.zeros(len(words) + 1, dtype=np.int64), [np.zeros((2, 0), np.int64)]
        if self.shortest and len(words):
            place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == words
            edge = np.zeros(len(words) + 1, dtype=bool)
            edge[first] = True
            begins = np.flatnonzero(known & (edge[:-1] | ~np.concatenate(([False], known[:-1]))))
            ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate((known[1:], [False])))) + 1
            long = ends - begins >= self.shortest
            begins, length = begins[long], (ends - begins)[long]
            if len(begins):
                codes = np.where(
                    spread(np.zeros_like(length), length + 1) == np.repeat(length, length + 1),
                    0,
                    place[np.minimum(spread(begins, length + 1), len(place) - 1)] + 1,
                )
                source = spread(begins, length + 1)
                index = PhraseIndex(codes)
                for phrases, edges, items in self.phrases:
                    phrase, at = index.find(phrases)
                    np.add.at(hit, source[at], 1)
                    np.add.at(hit, source[at] + phrases.shape[1], -1)
                    text = np.searchsorted(first, source[at], side="right") - 1
                    found = np.unique(np.stack((text, phrase)), axis=1)
                    count = edges[found[1] + 1] - edges[found[1]]
                    pairs.append(np.stack((np.repeat(found[0], count), items[spread(edges[found[1]], count)])))
        return first, np.cumsum(hit)[:-1] > 0, np.concatenate(pairs, axis=1)


@lru_cache(maxsize=4)
def _windows(block: Broadcast, window: int) -> Windows:
    return Windows(block.value, window)


def benchmark_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """The items of ``benchmark(item_id, text)`` as shared blocks of bounded size."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    context, blocks, block, size = benchmark.sparkSession.sparkContext, [], [], 0
    for item, text in rows.where("text is not null").toLocalIterator():
        if size + len(text) > _BLOCK_CHARS and block:
            blocks.append(context.broadcast(block))
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    return [*blocks, context.broadcast(block)] if block else blocks


def _scan(blocks: list[Broadcast], window: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, list[set[str]]]]:
    def scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        hit, items = None, [set() for _ in range(len(texts))]
        for block in blocks:
            windows = _windows(block, window)
            first, now, pairs = windows.search(texts)
            hit = now if hit is None else hit | now
            for text, item in pairs.T:
                items[text].add(windows.items[item])
        if hit is None:
            words, first = hash_words(texts, LETTER_WORDS)
            hit = np.zeros(len(words), dtype=bool)
        return first, hit, items

    return scan


def _spans(hit: np.ndarray) -> np.ndarray:
    """First and one past last word of each stretch of hit words."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)


FOUND = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each ``doc_id, text`` row its words, hit words, item_ids and merged spans of hit words."""
    scan = _scan(benchmark_blocks(benchmark), window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                first, hit, items = scan(part.column("text"))
                hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[first])
                spans = [_spans(hit[a:b]).tolist() if n else [] for a, b, n in zip(first, first[1:], hits)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(first)),
                        pa.array(hits),
                        pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    ],
                    names=FOUND.names,
                )

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(find, FOUND)


def _cut(text: str, spans: np.ndarray) -> str:
    words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
    for begin, end in spans:
        kept.append(text[at : words[begin][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other columns stay.

    A cut can bring the ends of another passage together, so changed texts are
    searched again until nothing is found.
    """
    scan = _scan(benchmark_blocks(benchmark), window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                column = part.schema.get_field_index("text")
                texts, changed = part.column(column), np.arange(part.num_rows)
                result = None
                while len(changed):
                    some = texts if result is None else pa.array([result[k] for k in changed], pa.string())
                    first, hit, _ = scan(some)
                    hits = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(hit)))[first]))
                    if len(hits) and result is None:
                        result = texts.to_pylist()
                    for k in hits:
                        result[changed[k]] = _cut(result[changed[k]], _spans(hit[first[k] : first[k + 1]]))
                    changed = changed[hits]
                if result is not None:
                    part = part.set_column(column, part.schema.field(column), pa.array(result, part.schema.types[column]))
                yield part

    return docs.mapInArrow(remove, docs.schema)


def benchmark_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each of ``documents`` holds passages of ``benchmark``, and of which items."""
    found = find_passages(load_table(spark, table_dir, "documents"), load_table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
