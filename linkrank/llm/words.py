"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Two kinds of words are used: ``SPACE_WORDS`` are separated by ASCII white
space, ``LETTER_WORDS`` by every ASCII character that is no letter or digit.
Letters A-Z count as a-z in both. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE_WORDS = bytes([32, *range(9, 14)])
LETTER_WORDS = bytes(c for c in range(128) if not chr(c).isalnum())

_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@lru_cache
def _tables(separators: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    value = np.arange(1, 257, dtype=np.uint64)
    if fold:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return value, inside


@lru_cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(_SLICE + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array, separators: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the index of each text's first word.

    The second array has one more element than there are texts, the number
    of words. A word's hash is a polynomial of its bytes, read off running
    sums over slices of the buffer, so memory does not grow with one long text.
    """
    data, offsets = text_bytes(texts)
    value, inside = _tables(separators, fold)
    powers, inverses = _powers()
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    at_start, at_end, factors, places = [], [], [], []
    base, scale, unscale, before = 0, 1, 1, False
    for at in range(0, len(data), _SLICE):
        part = data[at : at + _SLICE]
        word, cut = inside[part], edge[at : at + len(part)]
        previous = np.concatenate(([before], word[:-1]))
        first = np.flatnonzero(word & (cut | ~previous))
        last = np.flatnonzero(previous & (cut | ~word))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(value[part] * powers[: len(part)], out=sums[1:])
        sums = sums * np.uint64(scale) + np.uint64(base)
        at_start.append(sums[first])
        at_end.append(sums[last])
        factors.append(inverses[first] * np.uint64(unscale))
        places.append(first + at)
        base, before = int(sums[-1]), bool(word[-1])
        scale = scale * int(powers[len(part)]) & _MASK
        unscale = unscale * int(inverses[len(part)]) & _MASK
    if before:
        at_end.append(np.array([base], dtype=np.uint64))
    if not places:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = (np.concatenate(at_end) - np.concatenate(at_start)) * np.concatenate(factors)
    return mix(hashes), np.searchsorted(np.concatenate(places), offsets)


def word_beginnings(texts: pa.Array, separators: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the first ``size`` bytes of every word, and whether the word is longer than that."""
    data, offsets = text_bytes(texts)
    value, inside = _tables(separators)
    word = np.append(inside[data], False)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first = np.flatnonzero(word & (edge | ~np.concatenate(([False], word[:-1]))))
    key, within = np.zeros(len(first), dtype=np.uint64), np.ones(len(first), dtype=bool)
    for k in range(size):
        at = np.minimum(first + k, len(data))
        within &= word[at] & (~edge[at] if k else True)
        key = key * np.uint64(257) + np.where(within, value[data[np.minimum(at, len(data) - 1)]], 0)
    after = np.minimum(first + size, len(data))
    return mix(key * np.uint64(64) + np.uint64(size)), within & word[after] & ~edge[after]


def count_words(texts: pa.Array, separators: bytes) -> np.ndarray:
    """The number of words of each text."""
    return np.diff(hash_words(texts, separators)[1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by the position of the first."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` (``count[i]`` numbers) for every i, in a row."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of at most ``most_bytes`` text, or one longer row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
