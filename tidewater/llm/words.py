"""Words of whole text batches as numpy arrays: positions, hashes, and hashes of word windows.

A batch is an Arrow string column. All texts of a slice are handled at once: one lookup table
tells word bytes from separators, and prefix sums give the hash of every word and of every
window of consecutive words, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the temporary arrays (a longer single text is taken whole).
SLICE_BYTES = 500_000

_WORD_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        self.fold = np.arange(256)
        if fold_case:
            self.fold[65:91] += 32
        codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        self.codes = codes[self.fold]


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything between ASCII white space, unchanged.
SPACED = WordRule(_SPACES, fold_case=False)
#: The same in lower case.
SPACED_LOWER = WordRule(_SPACES, fold_case=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, in lower case.
ALPHANUMERIC_LOWER = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, `size` of them at least."""
    if base not in _known_powers or len(_known_powers[base][0]) < size:
        both = []
        for b in (base, pow(base, -1, 2**64)):
            factors = np.full(1 << max(16, size.bit_length()), b, dtype=np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        _known_powers[base] = both[0], both[1]
    return _known_powers[base]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every span, independent of where the span lies."""
    powers, inverses = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class Words:
    """The words of several texts: byte spans in `data`, and `first[i]:first[i + 1]` as the words of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rule: WordRule):
        self.data, self.offsets, self.rule = data, offsets, rule
        inside = rule.is_word[data]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # first bytes of texts that have any
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        lasts = edges[1:] - 1
        stops[lasts] = inside[lasts]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; whole words hash as in `hashes`."""
        return _span_hashes(self.rule.codes[self.data], starts, ends, _WORD_BASE)

    def windows(self, length: int) -> np.ndarray:
        """Indexes of the words that begin a window of `length` words within their text."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the `length` words from each start; different seeds give independent hashes."""
    return _span_hashes(mix(hashes + np.uint64(seed)), starts, starts + length, _WINDOW_BASE)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole texts: (first row, end row, bytes, offsets).

    Null texts have no bytes.
    """
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, content = column.buffers()
    at = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if ends else np.zeros(1)
    at = at.astype(np.int64)
    content = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + slice_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, content[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end
