"""Removes passages that an earlier document already holds, by seeding and extending.

A passage of ``WINDOW`` words repeats if its word sequence also starts in a
document with a smaller ``doc_id``. Of every window's shorter word runs the one
with the least hash is its seed, so equal windows have equal seeds and most text
has few. Documents meet on their seeds. A seed that only one document holds ends
there; a shared one extends to both sides through the windows around it, which
tell how far each match reaches. Overlapping windows join into the longest
repeated passages, and those words are cut.

Many copies of a passage are settled where they are read: each block of text
sends on only its first document that holds a window, so a passage in a third of
all documents gives one row per block and never a group of its own size.

Defined results: a null text has no words; a text without repeats keeps all its
words. Rows that share a ``doc_id`` are one document and never cut each other.
Rows without a ``doc_id`` come before and after none: they neither lose words nor
cost others any. An empty table gives no rows. Only ``doc_id`` and ``text`` are
read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.words import SPACE_WORDS, hash_words, mix, runs, text_slices
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

WINDOW = 13
SEED = 5

_BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 2 << 20
# Windows are told apart by their seed's 64 bits and these bytes of their own hash.
_KEY_BYTES = 6


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and the text and first word of every window."""
    words, first = hash_words(texts, SPACE_WORDS, fold=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    starts = np.flatnonzero(owner[: max(0, len(words) - size + 1)] == owner[size - 1 :])
    return words, first, owner[starts], starts


def _keys(hashes: np.ndarray) -> np.ndarray:
    """The kept bytes of window hashes, one row each."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]


def _listed(cuts: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """The keys of ``hashes``, joined between the given cuts."""
    edges = np.append(cuts, len(hashes)) * _KEY_BYTES
    data = pa.py_buffer(_keys(hashes).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(edges.astype(np.int32)), data])


def seeded_windows(docs: DataFrame, size: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``seed, doc_id, known, windows``: the windows around each seed, once for each block of text.

    ``known`` rows hold windows that an earlier document of the same block has too.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _BLOCK_BYTES):
                part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
                ids = part.column("doc_id").to_numpy()
                words, _, text, starts = _windows(part.column("text"), size)
                if not len(starts):
                    continue
                hashes, short = runs(words, size)[starts], runs(words, seed)
                steps = size - seed + 1
                least = np.minimum.reduce([short[k : len(short) - steps + 1 + k] for k in range(steps)])[starts]
                order = np.argsort(hashes, kind="stable")
                doc, same = ids[text[order]], np.append(False, hashes[order][1:] == hashes[order][:-1])
                again = same & np.append(False, doc[1:] == doc[:-1])
                for known, chosen in ((False, ~same), (True, same & ~again)):
                    # The first of equal windows is that of the smallest doc_id; its own repeats say nothing new.
                    if known:
                        opener = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                        chosen &= doc > doc[opener]
                    at = np.sort(order[chosen])
                    if not len(at):
                        continue
                    owner = ids[text[at]]
                    key = mix(owner.astype(np.uint64)) if known else least[at]
                    cuts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key[cuts].view(np.int64)),
                            pa.array(owner[cuts]),
                            pa.array(np.full(len(cuts), known)),
                            _listed(cuts, hashes[at]),
                        ],
                        names=["seed", "doc_id", "known", "windows"],
                    )

    whole = docs.where("doc_id is not null and text is not null")
    return whole.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, "seed long, doc_id long, known boolean, windows binary"
    )


def repeated_windows(docs: DataFrame, size: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``doc_id, windows``: keys of each document's windows that also start in a smaller ``doc_id``."""
    meeting = Window.partitionBy("seed")
    shared = (
        seeded_windows(docs, size, seed)
        .withColumns({"least": F.min("doc_id").over(meeting), "most": F.max("doc_id").over(meeting)})
        .where("known or least < most")
    )
    last = F.expr(f"cast(length(windows) div {_KEY_BYTES} as int) - 1")
    each = F.transform(F.sequence(F.lit(0), last), lambda k: F.substring("windows", k * _KEY_BYTES + 1, F.lit(_KEY_BYTES)))
    extended = shared.select("seed", "doc_id", "known", F.explode(each).alias("window"))
    first = F.min("doc_id").over(Window.partitionBy("seed", "window"))
    found = extended.withColumn("first", first).where("known or first < doc_id")
    return found.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))


def remove_repeats(docs: DataFrame, size: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row; kept words are joined by one space."""
    found = cut_lineage(repeated_windows(docs, size, seed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                words, first, text, starts = _windows(part.column("text"), size)
                keys, edges = _keys(runs(words, size)[starts]).tobytes(), np.searchsorted(text, np.arange(part.num_rows + 1))
                texts, removed = [], np.zeros(part.num_rows, dtype=np.int64)
                for k, (body, repeated) in enumerate(zip(part.column("text"), part.column("windows"))):
                    kept = (body.as_buffer().to_pybytes() if body.is_valid else b"").split()
                    if repeated.is_valid:
                        known = set(repeated.as_py())
                        within = range(edges[k], edges[k + 1])
                        hit = [keys[at * _KEY_BYTES : (at + 1) * _KEY_BYTES] in known for at in within]
                        change = np.zeros(len(kept) + 1, dtype=np.int64)
                        at = np.flatnonzero(hit)
                        change[at] += 1
                        np.add.at(change, at + size, -1)
                        stay = np.cumsum(change[:-1]) == 0
                        removed[k] = len(kept) - stay.sum()
                        kept = compress(kept, stay)
                    texts.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(first)), pa.array(removed)],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of all ``documents``; the kept text is reported by its checksum."""
    kept = remove_repeats(load_table(spark, table_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
