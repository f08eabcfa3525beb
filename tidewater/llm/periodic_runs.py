"""Find stretches of text that repeat themselves, and cut them down to one period.

A *run* is a stretch of words with a smallest period that fits into it twice at least and that no
neighbouring word extends. Runs are found by a dictionary of basic factors: all sequences of 1, 2,
4, 8, ... words get names, so that equal ones share a name.

A run with a period of L to 2 L words repeats its first L words one period later. Occurrences of one
name that overlap by half or more form an arithmetic progression; its step is a period too. If neither
of the two places begins its progression, the stretch can be extended to the left and so begins
earlier. Hence only places paired with the first one of a near progression are compared. Those that
the word before them does not extend are extended to the right by halving steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.repeats import cut_bytes, string_column
from tidewater.llm.words import SPACED, Words, mix, text_slices

#: Words of the shortest run that is looked for.
LEAST_WORDS = 12
#: Words of the shortest sequences that are compared. Runs of less than twice as many are not found.
_FIRST = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _names(before: np.ndarray, half: int) -> np.ndarray:
    """Names of sequences of 2 * `half` words from the names of their halves."""
    return mix(before[: max(0, len(before) - half)] * _ODD + mix(before[half:]))


def _recurring(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose name occurs at several of them, sorted by name and place, and a number for each name."""
    order = np.argsort(names[places])
    same = np.diff(names[places[order]]) == 0
    kept = np.append(same, False) | np.append(False, same)
    group = np.cumsum(np.append(True, ~same)[: len(order)])[kept]
    packed = np.sort(group * len(names) + places[order[kept]])
    return packed % max(1, len(names)), packed // max(1, len(names))


def _proposals(at: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that may begin the first and the second period of a run; `size` words recur at both."""
    gap = np.where(np.diff(group) == 0, np.diff(at), 4 * size)
    first = np.flatnonzero(np.append(True, gap > size // 2))  # of each progression
    progression = np.cumsum(np.append(True, gap > size // 2)) - 1
    steps = first[np.append(np.diff(first), len(at) - first[-1]) > 1]
    pairs = [(steps, steps + 1)]
    everywhere = np.arange(len(at))
    for away in (1, 2, 3):  # progressions that begin within twice the size
        later = np.flatnonzero(progression + away < len(first))
        pairs.append((later, first[progression[later] + away]))
        earlier = np.flatnonzero(progression >= away)
        pairs.append((first[progression[earlier] - away], everywhere[earlier]))
    left, right = (np.concatenate(side) for side in zip(*pairs, strict=True))
    near = (group[left] == group[right]) & (at[right] - at[left] < 2 * size)
    return at[left[near]], at[right[near]]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, sorted by start and period.

    `words` are 64-bit names of the words of several texts, `first[i]:first[i + 1]` those of text i.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    end = np.repeat(first[1:], sizes)
    levels = [mix(words + text * _ODD)]  # texts share no name, so nothing is found across them
    while 1 << len(levels) <= _FIRST:
        levels.append(_names(levels[-1], 1 << (len(levels) - 1)))
    size, found = _FIRST, []
    places = np.flatnonzero(np.arange(len(words)) + size <= end)
    while len(places):
        places, group = _recurring(levels[-1], places)
        if not len(places):
            break
        left, right = _proposals(places, group, size)
        begins = (left == first[text[left].astype(np.int64)]) | (levels[0][left - 1] != levels[0][right - 1])
        found.append(np.stack([left[begins], right[begins]]))
        levels.append(_names(levels[-1], size))
        size *= 2
        recurs = np.zeros(len(words) + size, dtype=bool)
        recurs[places] = True
        places = np.sort(places[recurs[places] & recurs[places + size // 2] & (places + size <= end[places])])
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    left, right = np.unique(np.concatenate(found, axis=1), axis=1)
    reach = right.copy()  # the word up to which both sides agree
    for level in range(len(levels) - 1, -1, -1):  # nothing recurs at the last level, so each length is taken once at most
        live = np.flatnonzero(reach + (1 << level) <= end[left])
        live = live[levels[level][reach[live]] == levels[level][(reach - right + left)[live]]]
        reach[live] += 1 << level
    period, length = right - left, reach - left
    long_enough = (length >= 2 * period) & (length >= least)
    start, length, period = left[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    order = np.lexsort((period[smallest], start[smallest]))
    return tuple(a[smallest][order] for a in (start, length, period))


def _run_rows(least: int, text_at: int, names: list[str], kind: pa.DataType):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, runs, sizes = [], [np.zeros((3, 0), dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
            for _, _, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, SPACED)
                start, length, period = find_runs(words.hashes(), words.first, least)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                pieces.append(cut_bytes(data, words, np.cumsum(edges)[:-1] > 0))
                text = np.searchsorted(words.first, start, side="right") - 1
                runs.append(np.stack([start - words.first[text], length, period]))
                sizes.append(np.bincount(text, minlength=len(offsets) - 1))
            parts = [pa.array(part) for part in np.concatenate(runs, axis=1)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.StructArray.from_arrays(parts, fields=list(kind.value_type)))
            columns = [batch.column(i) for i in range(len(names) - 1)]
            columns[text_at] = string_column(pieces, batch.column(text_at))
            yield pa.record_batch([*columns, lists], names=names)

    return rows


def collapse_periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, text_column: str = "text") -> DataFrame:
    """`docs` with every run cut down to its first period, and `periodic_runs` (replacing a column of this name).

    Words are what stands between ASCII white space, and case counts. `periodic_runs` lists start (number of
    the first word), length and period of all runs of `least_words` words (8 at least) or more, by start and
    period, as they are in the input. Null and empty texts have none; texts without runs stay as they are. A
    task holds about twenty numbers for each word of a text, and one for each time its longest repeat can be halved.
    """
    if least_words < 2 * _FIRST:
        raise ValueError(f"runs of fewer than {2 * _FIRST} words are not found")
    docs = docs.drop("periodic_runs")
    names = [*(f"c{i}" for i in range(len(docs.columns))), "periodic_runs"]
    run = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])
    schema = StructType([StructField(n, k) for n, k in zip(names, [*(f.dataType for f in docs.schema), ArrayType(run)], strict=True)])
    kind = pa.list_(pa.struct([pa.field(f.name, pa.int64()) for f in run]))
    rows = _run_rows(least_words, docs.columns.index(text_column), names, kind)
    return docs.toDF(*names[:-1]).transform(map_batches, rows, schema).toDF(*docs.columns, "periodic_runs")
