"""Packs tokenised documents into fixed-length training sequences (harmonic packing).

Every document is cut into pieces whose lengths are reciprocal shares of the
capacity C: C, C/2, C/3 and so on, rounded down. Pieces of the share C/k form
one class, and a sequence of that class takes exactly k of them. A piece's
sequence and offset therefore follow from its number within its class alone:
workers number their own pieces, and one small table of counts per worker and
class turns those into places. Nothing but that table is brought together.

Defined results: a null or empty text still has its end token; repeated rows
are packed as often as they occur; an empty table gives no rows. Each class's
last sequence may be part full; those rests, at most one per class, share
sequences by first fit, so their number does not grow with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from linkrank.llm.words import spread, text_bytes, text_slices
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

CAPACITY = 2048
END_TOKEN = 1
_SLICE_BYTES = 2 << 20
# A worker remembers the ids of words that take about this much memory.
_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 200
# Counts per worker and class are broadcast up to this many rows.
_MOST_BROADCAST_COUNTS = 1_000_000


@lru_cache
def share_sizes(capacity: int) -> list[int]:
    """The distinct piece lengths: ``capacity`` divided by 1, 2, 3, ..., rounded down."""
    return sorted({capacity // k for k in range(1, capacity + 1)}, reverse=True)


@lru_cache
def _cuts(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each rest shorter than ``capacity`` its pieces, largest share first, as one flat list."""
    sizes, flat, first = share_sizes(capacity), [], [0]
    for rest in range(capacity):
        for size in sizes:
            while size <= rest:
                flat.append(size)
                rest -= size
        first.append(len(flat))
    return np.array(flat, dtype=np.int64), np.array(first, dtype=np.int64)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Serves tokenizers that drop white space, ignore case and never merge
    across the border of a letter and other ASCII characters. Texts that hold
    the opening of a special token are split at white space alone.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(description)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        letters = np.zeros(256, dtype=bool)
        letters[[c for c in range(128) if chr(c).isalpha()]] = True
        other = np.zeros(256, dtype=bool)
        other[[c for c in range(33, 127) if not chr(c).isalpha() and c != ord("'")]] = True
        self.letters, self.other = letters, other
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def _words(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        letter, other = self.letters[data], self.other[data]
        border = np.flatnonzero((letter[:-1] & other[1:]) | (other[:-1] & letter[1:])) + 1
        lower = self.lower[data]
        special = pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)
        if special.any():
            border = border[~special[np.searchsorted(offsets, border, side="right") - 1]]
            for text in np.flatnonzero(special):
                lower[offsets[text] : offsets[text + 1]] = data[offsets[text] : offsets[text + 1]]
        spaced = np.insert(lower, border, ord(" "))
        starts = offsets + np.searchsorted(border, offsets)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(spaced)]
        column = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        return pc.ascii_split_whitespace(column)

    def _encode(self, words: list[str]) -> list[bytes]:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
                self.known_bytes += len(word) + len(self.known[word]) + _ENTRY_BYTES
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row with ``end`` after each text, and where each text starts (and the last ends)."""
        split = self._words(texts)
        words = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = self._encode(words.dictionary.to_pylist()) + [np.array([end], dtype="<u4").tobytes()]
        ids = np.frombuffer(b"".join(coded), dtype="<u4")
        size = np.array([len(c) // 4 for c in coded])
        codes = np.insert(words.indices.to_numpy(), offsets[1:], len(coded) - 1)
        counts = size[codes]
        flat = ids[spread((np.cumsum(size) - size)[codes], counts)]
        ends = np.concatenate(([0], np.cumsum(counts)))[offsets + np.arange(len(offsets))]
        return flat, ends


@lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start and length of the pieces that texts of these lengths are cut into."""
    flat, first = _cuts(capacity)
    whole, rest = np.divmod(lengths, capacity)
    tail = first[rest + 1] - first[rest]
    text = np.repeat(np.arange(len(lengths)), whole + tail)
    length = np.full(len(text), capacity, dtype=np.int64)
    length[spread(np.cumsum(whole + tail) - tail, tail)] = flat[spread(first[rest], tail)]
    before = np.cumsum(length) - length
    return text, before - np.repeat(np.cumsum(lengths) - lengths, whole + tail), length


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("worker", T.IntegerType()),
        T.StructField("nth", T.LongType()),
    ]
)


def token_pieces(docs: DataFrame, description: str, capacity: int = CAPACITY, end: int = END_TOKEN) -> DataFrame:
    """Tokenises ``doc_id, text`` and cuts each document at the reciprocal shares.

    ``description`` is the tokenizer's JSON description, a vocabulary of fixed
    size. ``ids`` holds little-endian 32-bit ids; ``nth`` numbers a worker's
    pieces of one length from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, worker = _tokenizer(shared.value), TaskContext.get().partitionId()
        made = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                ids, starts = tokenizer.encode(part.column("text"), end)
                text, start, length = cut_pieces(np.diff(starts), capacity)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(length), dtype=np.int64)
                nth[order] = spread(made[np.flatnonzero(counts)], counts[counts > 0])
                made += counts
                edges = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
                blob = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(text)),
                        pa.array(start),
                        pa.array(length),
                        blob,
                        pa.array(np.diff(starts)[text]),
                        pa.array(np.full(len(text), worker, dtype=np.int32)),
                        pa.array(nth),
                    ],
                    names=PIECES.names,
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, PIECES)


def first_fit(rests: dict[int, int], capacity: int) -> dict[int, tuple[int, int]]:
    """Bin and offset of each class's part-full last sequence; ``rests`` has their tokens."""
    free: list[int] = []
    places = {}
    for size, tokens in sorted(rests.items(), key=lambda x: (-x[1], x[0])):
        room = next((i for i, left in enumerate(free) if left >= tokens), len(free))
        if room == len(free):
            free.append(capacity)
        places[size] = (room, capacity - free[room])
        free[room] -= tokens
    return places


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a written table of pieces.

    The driver reads one count per piece length (at most twice the square
    root of the capacity), never anything per document or worker.
    """
    spark = pieces.sparkSession
    counts = cut_lineage(pieces.groupBy("length", "worker").agg(F.count("*").alias("made")))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "worker", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= _MOST_BROADCAST_COUNTS:
        before = F.broadcast(before)
    totals = {r["length"]: r["made"] for r in counts.groupBy("length").agg(F.sum("made").alias("made")).collect()}
    rests = {size: made % (capacity // size) * size for size, made in totals.items() if made % (capacity // size)}
    shared, sequence, classes = first_fit(rests, capacity), 0, []
    for size in sorted(totals, reverse=True):
        full = totals[size] // (capacity // size)
        classes.append((size, capacity // size, sequence, full, *shared.get(size, (0, 0))))
        sequence += full
    names = "length long, per_sequence long, first_sequence long, full long, rest_room long, rest_offset long"
    place = F.col("before") + F.col("nth")
    slot = place % F.col("per_sequence") * F.col("length")
    in_full = F.expr("(before + nth) div per_sequence < full")
    return (
        pieces.join(before, ["length", "worker"])
        .join(F.broadcast(spark.createDataFrame(classes, names)), "length")
        .withColumn(
            "sequence_id",
            F.when(in_full, F.col("first_sequence") + F.expr("(before + nth) div per_sequence")).otherwise(
                F.lit(sequence) + F.col("rest_room")
            ),
        )
        .withColumn("offset", F.when(in_full, slot).otherwise(slot + F.col("rest_offset")))
        .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, description: str, capacity: int = CAPACITY, end: int = END_TOKEN) -> DataFrame:
    """Packs ``doc_id, text`` rows: one row per piece with its ids, sequence and offset."""
    return place_pieces(cut_lineage(token_pieces(docs, description, capacity, end)), capacity)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens; ids are reported by their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = pack_documents(load_table(spark, table_dir, "documents"), file.read())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
