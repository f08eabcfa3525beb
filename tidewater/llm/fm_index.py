"""An FM-index over a shard of words: finds all places of many phrases at once.

The shard's words are numbers. Its suffixes are sorted once; phrases are then matched from their
last word to their first, each step narrowing a range of suffixes by two rank queries on a
wavelet matrix. Places are read from a sample of suffix positions. All steps run on whole arrays.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length. The last symbol must be unique."""
    rank, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(symbols) + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        reach *= 2
        if new[-1] == len(symbols) - 1:
            return order


class WaveletMatrix:
    """Symbols as one bit array for each binary digit, for rank queries in as many steps as there are digits."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            ones = np.concatenate([[0], np.cumsum(bits)])
            self.levels.append((digit, ones, len(bits) - ones[-1]))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end position."""
        begins = np.zeros_like(ends)
        for digit, ones, zeros in self.levels:
            high = ((symbols >> digit) & 1).astype(bool)
            begins = np.where(high, zeros + ones[begins], begins - ones[begins])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - begins


class FmIndex:
    """Phrase search over word numbers from 1 up; 0 separates texts and matches nothing."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols + 1, 0)  # the end is the one smallest symbol
        order = suffix_order(text)
        self.before = text[order - 1]
        self.wavelet = WaveletMatrix(self.before, max(1, int(text.max()).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % self.SAMPLE == 0, order, -1)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.wavelet.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (phrase, position). `phrases` holds word numbers, aligned to the right."""
        known = len(self.smaller) - 1
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.before))
        for step in range(1, phrases.shape[1] + 1):
            going = lengths[live] >= step
            word = phrases[live, -step] + 1
            possible = ~going | (word < known)
            live, low, high, going, word = (x[possible] for x in (live, low, high, going, word))
            low[going], high[going] = self._step(word[going], low[going]), self._step(word[going], high[going])
            found = low < high
            live, low, high = live[found], low[found], high[found]
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(live, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, left, walked = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(left):
            at = self.sampled[rows]
            places[left[at >= 0]] = at[at >= 0] + walked
            left, rows = left[at < 0], rows[at < 0]
            rows = self._step(self.before[rows], rows)
            walked += 1
        return places
