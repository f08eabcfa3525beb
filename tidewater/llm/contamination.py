"""Find passages of benchmark items in documents, and cut them.

A window is ten consecutive words of an item (an item of fewer words is one window). Documents are
indexed shard by shard with an FM-index, in which all windows are searched at once; the
documents are read once and never shuffled. Only runs of words that the benchmark uses enter the
index, and only runs at least as long as the shortest window: no other word can be hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.columns import keeping_columns
from tidewater.llm.fm_index import FmIndex
from tidewater.llm.repeats import ListColumn, cut_bytes, string_column
from tidewater.llm.words import ALPHANUMERIC_LOWER, Words, text_slices

WINDOW_WORDS = 10
#: Bytes of benchmark text that tasks hold at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16_000_000


@dataclass
class Phrases:
    """Distinct windows as rows of word numbers (from 1, aligned right), and the items each belongs to."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray


def phrases_of(items: list[tuple[str, str]], window: int) -> Phrases:
    """The windows of (item id, text) pairs."""
    texts = pa.array([text for _, text in items], pa.large_string())
    found = []
    for row, _, data, offsets in text_slices(texts):
        words = Words(data, offsets, ALPHANUMERIC_LOWER)
        hashes = words.hashes()
        for i, (start, end) in enumerate(zip(words.first, words.first[1:], strict=False)):
            length = min(window, end - start)
            found += [(row + i, hashes[at : at + length]) for at in range(start, end - length + 1) if length]
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(h for _, h in found)]))
    matrix = np.zeros((len(found), window + 1), dtype=np.int64)
    for i, (_, hashes) in enumerate(found):
        matrix[i, window - len(hashes) : window] = np.searchsorted(vocabulary, hashes) + 1
        matrix[i, window] = len(hashes)
    distinct, which = np.unique(matrix, axis=0, return_inverse=True)
    pairs = np.unique(np.array([which.ravel(), [i for i, _ in found]], dtype=np.int64), axis=1)
    ends = np.searchsorted(pairs[0], np.arange(len(distinct) + 1))
    names = np.array([name for name, _ in items], dtype=object)
    return Phrases(vocabulary, distinct[:, :window], distinct[:, window], ends, names[pairs[1]])


def _numbered(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Word numbers from 1; 0 for words that are not in the vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence within one text."""
    if not len(phrases.vocabulary):
        return phrases.lengths, phrases.lengths
    numbers = _numbered(words.hashes(), phrases.vocabulary)
    apart = numbers == 0
    apart[words.first[:-1][words.counts > 0]] |= True  # a run ends where the next text begins
    run = np.cumsum(apart)
    long_enough = np.bincount(run, weights=numbers > 0)[run] >= phrases.lengths.min()
    kept = np.flatnonzero((numbers > 0) & long_enough)
    if not len(kept):
        return kept, kept
    gap = np.flatnonzero(np.diff(run[kept]) != 0) + 1
    symbols, place = np.insert(numbers[kept], gap, 0), np.insert(kept, gap, -1)
    phrase, at = FmIndex(symbols).search(phrases.windows, phrases.lengths)
    return phrase, place[at]


def _hit_rows(phrases: Phrases, text_at: int, names: list[str]):
    width = len(names) - 3

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = ListColumn(batch.column(width + 1))
            totals, spans, items = [], [], []
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, ALPHANUMERIC_LOWER)
                phrase, start = _occurrences(words, phrases)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + phrases.lengths[phrase], -1)
                base, values = earlier.on(words, row, end)
                np.add.at(edges, base[0::2] + values[0::2], 1)
                np.add.at(edges, base[1::2] + values[1::2], -1)
                hit = np.cumsum(edges)[:-1] > 0
                first = np.repeat(words.first[:-1], words.counts)
                begins = hit & (np.append(False, hit[:-1]) == 0)
                begins[words.first[:-1][words.counts > 0]] |= hit[words.first[:-1][words.counts > 0]]
                follows = np.append(begins[1:], True) | ~np.append(hit[1:], False)
                ends = hit & follows
                bounds = np.stack([(np.arange(len(hit)) - first)[begins], (np.arange(len(hit)) - first + 1)[ends]], axis=1).ravel()
                owner = np.searchsorted(words.first, np.flatnonzero(begins), side="right") - 1
                spans += np.split(bounds, 2 * np.cumsum(np.bincount(owner, minlength=end - row))[:-1])
                totals.append(words.counts)
                found = [set() for _ in range(end - row)]
                pairs = np.unique(np.stack([np.searchsorted(words.first, start, side="right") - 1, phrase]), axis=1)
                for doc, p in pairs.T.tolist():
                    found[doc].update(i for i in phrases.items[phrases.item_ends[p] : phrases.item_ends[p + 1]] if i is not None)
                items += found
            before = batch.column(width + 2).to_pylist()
            items = [sorted({*new, *(old or ())}) for new, old in zip(items, before, strict=True)]
            yield pa.record_batch(
                [
                    *(batch.column(i) for i in range(width)),
                    pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *totals])),
                    pa.array(spans, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=names,
            )

    return rows


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[tuple[list[tuple[str, str]], bool]]:
    """The items with a text, collected block by block, and whether a block is the last."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for block in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()], block == count - 1


def _cut_rows(text_at: int, names: list[str]):
    """Cuts the passages that `_hit_rows` has marked."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, pieces = ListColumn(batch.column(len(names) - 2)), []
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, ALPHANUMERIC_LOWER)
                base, values = spans.on(words, row, end)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, base[0::2] + values[0::2], 1)
                np.add.at(edges, base[1::2] + values[1::2], -1)
                pieces.append(cut_bytes(data, words, np.cumsum(edges)[:-1] > 0))
            columns = [batch.column(i) for i in range(len(names))]
            columns[text_at] = string_column(pieces, batch.column(text_at))
            yield pa.record_batch(columns, names=names)

    return rows


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    cut: bool = False,
) -> DataFrame:
    """`docs` with `n_words`, `hit_spans` and `hit_items` (replacing columns of these names).

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case. `hit_spans` lists
    alternately the first word of a hit passage and the word after it; passages that overlap or
    touch are one. `hit_items` are the ids, as sorted strings, of items with a window in the document.

    Both tables call their text `text_column`. Null and empty texts have no words and no hits. Items
    without words are left out, those without an id are found but not listed; several texts may share an id.

    With `cut`, the texts lose the passages and what separates them from the next word.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    names = [*(f"c{i}" for i in range(len(docs.columns))), "n_words", "hit_spans", "hit_items"]
    kinds = [*(f.dataType for f in docs.schema), LongType(), ArrayType(IntegerType()), ArrayType(StringType())]
    schema = StructType([StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    text_at = docs.columns.index(text_column)
    empty = [F.lit(None).cast(k).alias(n) for n, k in zip(names[-3:], kinds[-3:], strict=True)]
    result = docs.toDF(*names[:-3]).select("*", *empty)
    for items, last in _blocks(benchmark, id_column, text_column, block_bytes):
        search = _hit_rows(phrases_of(items, window), text_at, names)
        if cut and last:
            cutter = _cut_rows(text_at, names)
            result = result.transform(map_batches, lambda batches, search=search: cutter(search(batches)), schema)
        else:
            result = result.transform(map_batches, search, schema)
    return result.toDF(*docs.columns, *names[-3:])


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """`docs` without the words of benchmark passages; columns unchanged.

    Texts without a hit stay as they are. Options and odd rows as in `find_benchmark_passages`.
    """
    return keeping_columns(docs, (text_column,), lambda rows: find_benchmark_passages(rows, benchmark, text_column=text_column, cut=True, **options))
