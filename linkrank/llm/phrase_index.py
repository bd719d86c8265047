"""A searchable index of word sequences: an FM-index over a wavelet matrix.

Sequences are given as word codes from 1 on. Each gets an end mark that
compares lower than every word and differs from all other end marks, so a
match never spans two sequences.
"""

from __future__ import annotations

import numpy as np

from linkrank.llm.words import spread

_SAMPLE = 16


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    marks = codes == 0
    rank = np.where(marks, np.cumsum(marks) - 1, codes.astype(np.int64) + marks.sum())
    length, last = 1, len(codes) - 1
    while True:
        following = rank[np.minimum(np.arange(len(codes)) + length, last)]
        keys = rank * (int(rank.max()) + 1) + np.where(marks, 0, following)
        order = np.argsort(keys)
        keys = keys[order]
        differs = np.concatenate(([False], keys[1:] != keys[:-1]))
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(differs)
        if differs[1:].all():
            return order
        length *= 2


class _Bits:
    """A bit column that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class PhraseIndex:
    """Finds every occurrence of phrases in ``codes``, sequences that each end with 0."""

    def __init__(self, codes: np.ndarray):
        order = sort_suffixes(codes)
        before = codes[order - 1]
        counts = np.bincount(codes)
        self.size, self.first = len(codes), np.concatenate((np.cumsum(counts) - counts, [len(codes)]))
        sampled = (before == 0) | (order % _SAMPLE == 0)
        self.sampled, self.samples = _Bits(sampled), order[sampled]
        self.levels: list[tuple[int, _Bits, int]] = []
        for level in reversed(range(int(codes.max()).bit_length())):
            ones = (before >> level & 1).astype(bool)
            self.levels.append((level, _Bits(ones), int(len(ones) - ones.sum())))
            before = np.concatenate((before[~ones], before[ones]))
        every = np.arange(len(counts))
        self.start = self._descend(every, np.zeros_like(every))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(code >> level & 1, zeros + ones, at - ones)
        return at

    def _narrow(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.first[code] + self._descend(code, at) - self.start[code]

    def _step_back(self, at: np.ndarray) -> np.ndarray:
        """From each suffix's place in the order to that of the suffix one word longer."""
        code, place = np.zeros_like(at), at
        for level, bits, zeros in self.levels:
            one, ones = bits.get(place), bits.ones(place)
            code |= one.astype(at.dtype) << level
            place = np.where(one, zeros + ones, place - ones)
        return self.first[code] + place - self.start[code]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of ``phrases`` and position in ``codes`` of every occurrence (phrases of one length)."""
        known = np.flatnonzero((phrases < len(self.start)).all(axis=1))
        low, high = np.zeros(len(known), np.int64), np.full(len(known), self.size)
        for word in reversed(range(phrases.shape[1])):
            code = phrases[known, word]
            low, high = self._narrow(code, low), self._narrow(code, high)
            left = low < high
            known, low, high = known[left], low[left], high[left]
        return self._locate(known, low, high)

    def _locate(self, phrase: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, steps = spread(low, high - low), 0
        position, open_rows = np.empty(len(place), np.int64), np.arange(len(place))
        while len(open_rows):
            here = self.sampled.get(place)
            position[open_rows[here]] = self.samples[self.sampled.ones(place[here])] + steps
            open_rows, place = open_rows[~here], self._step_back(place[~here])
            steps += 1
        return np.repeat(phrase, high - low), position
