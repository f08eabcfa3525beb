"""Tokenize texts by chunks that no token crosses, so that a chunk that occurs often is tokenized once.

A chunk ends before each space that follows a printed character. Vocabularies that keep spaces at
the beginning of words have no token across such a place.
"""

from __future__ import annotations

import re
from itertools import chain, count

import numpy as np

#: Distinct chunks that a task remembers; beyond that it starts anew.
REMEMBERED = 400_000

#: All characters that count as white space in Unicode.
_WHITE = "\t\n\v\f\r \x85\xa0                　"
_WIDE_GAPS = [w + " " for w in _WHITE]
_CUT = re.compile(f"(?<=[^{_WHITE}])(?= [{_WHITE}]*[^{_WHITE}])")


def chunks_of(text: str) -> list[str]:
    """The text in chunks; white space at its end stays with the last one."""
    if text.endswith(" ") or any(gap in text for gap in _WIDE_GAPS):
        return _CUT.split(text)
    first, *others = text.split(" ")  # the same chunks, found faster
    chunks = [" " + word for word in others]
    return [first, *chunks] if first else chunks


def each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every run."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class ChunkNumbers:
    """Numbers the distinct chunks of texts from 0."""

    def __init__(self):
        self.known: dict[str, int] = {}

    @property
    def full(self) -> bool:
        return len(self.known) > REMEMBERED

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The numbers of all chunks in a row, how many each text has, and the new ones in order of their numbers."""
        chunks = [chunks_of(t) for t in texts]
        new = list(set().union(*chunks) - self.known.keys())
        self.known.update(zip(new, count(len(self.known))))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), dtype=np.int64)
        return numbers, np.array([len(c) for c in chunks], dtype=np.int64), new
