"""Cut passages that already occurred earlier in the corpus, whole runs of windows first.

A window of `window` words is repeated when the same words also start earlier: in a document with
a smaller id, or earlier in the same one. Comparing every window of a corpus would shuffle more
bytes than the corpus has, so neighbouring windows are compared together first:

1. *Seeds* of a quarter of the window. Each window stands behind the smallest-hashed seed in it;
   neighbouring windows mostly share theirs and form a *span*, so there is one row for about seven
   words. Equal windows choose equal seeds wherever they stand.
2. *Spans*. The first occurrence of every distinct span is found by aggregation. All windows of
   the later ones are repeated. A seed with one distinct span is settled here.
3. *Windows*, only for seeds that occur within different spans: the edges of shared passages. The
   first occurrence of each is again found by aggregation.

Documents are told which of their spans and windows came first, never which ones are repeated, so
a passage that a third of all documents share adds one row, and no join or task meets its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.words import SPACED, Words, text_slices, window_hashes

WINDOW_WORDS = 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, by minima of 1, 2, 4, ... neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _spans(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest seed: first window, windows, seed hash."""
    starts = words.windows(window)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    seed = max(1, window // 4)
    seeds = window_hashes(hashes, np.arange(len(hashes) - seed + 1), seed)
    low = np.uint64(2**32 - 1)
    ranked = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)  # of equal seeds the leftmost is smallest
    chosen = (_sliding_minimum(ranked, window - seed + 1)[starts] & low).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return starts[begins], np.diff(begins, append=len(starts)), seeds[chosen[begins]]


def _owners(words: Words, positions: np.ndarray) -> np.ndarray:
    """The text that each word position lies in."""
    return np.searchsorted(words.first, positions, side="right") - 1


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every run."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _span_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, SPACED)
                hashes = words.hashes()
                starts, counts, seeds = _spans(words, hashes, window)
                spans = window_hashes(hashes, starts, counts + window - 1)
                owner = _owners(words, starts)
                document, start = ids[row + owner], starts - words.first[owner]
                order = np.lexsort((start, document, spans, seeds))
                new = np.ones(len(order), dtype=bool)  # of equal spans in this slice only the earliest is sent
                new[1:] = (np.diff(spans[order]) != 0) | (np.diff(seeds[order]) != 0)
                kept = order[new]
                yield pa.record_batch(
                    [seeds[kept].view(np.int64), spans[kept].view(np.int64), document[kept], start[kept].astype(np.int32)],
                    names=["seed", "span", "document", "start"],
                )

    return rows


class ListColumn:
    """Lists of word positions per document, as marks on the words of a slice."""

    def __init__(self, column: pa.ListArray):
        self.lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
        self.ends = np.concatenate([[0], np.cumsum(self.lengths)])
        self.values = column.flatten().to_numpy().astype(np.int64)

    def on(self, words: Words, row: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Word positions in the slice, and the values they came from."""
        values = self.values[self.ends[row] : self.ends[end]]
        return np.repeat(words.first[:-1], self.lengths[row:end]), values


def _open_windows(words: Words, starts: np.ndarray, counts: np.ndarray, spans: ListColumn, row: int, end: int):
    """Which spans came first, and the windows of those whose seed also has other spans."""
    base, values = spans.on(words, row, end)
    first, shared = np.zeros((2, len(words.starts) + 1), dtype=bool)
    first[base + values // 2] = True
    shared[(base + values // 2)[values % 2 == 1]] = True
    unsettled = shared[starts]
    return first[starts], _each(starts[unsettled], counts[unsettled])


def _window_rows(window: int, id_at: int, text_at: int, spans_at: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = ListColumn(batch.column(spans_at))
            shared = np.concatenate([[0], np.cumsum(marks.values % 2)])[marks.ends]
            batch = batch.filter(pa.array(np.diff(shared) > 0))
            marks = ListColumn(batch.column(spans_at))
            ids = batch.column(id_at).to_numpy()
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, SPACED)
                hashes = words.hashes()
                starts, counts, _ = _spans(words, hashes, window)
                _, windows = _open_windows(words, starts, counts, marks, row, end)
                owner = _owners(words, windows)
                yield pa.record_batch(
                    [
                        window_hashes(hashes, windows, window, seed=1).view(np.int64),
                        window_hashes(hashes, windows, window, seed=2).view(np.int64),
                        ids[row + owner],
                        (windows - words.first[owner]).astype(np.int32),
                    ],
                    names=["one", "two", "document", "start"],
                )

    return rows


def cut_bytes(data: np.ndarray, words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes without the removed words and the separators behind them, and new offsets."""
    if not removed.any():
        return data, words.offsets
    ends = np.append(words.starts[1:], len(data))
    last = words.first[1:][words.counts > 0] - 1
    ends[last] = words.offsets[1:][words.counts > 0]
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.starts[removed]] += 1
    edges[ends[removed]] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[words.offsets]


def string_column(pieces: list[tuple[np.ndarray, np.ndarray]], like: pa.Array) -> pa.Array:
    """Texts of several slices as one column that is null where `like` is."""
    arrays = [
        pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        for data, offsets in pieces
    ]
    column = pa.concat_arrays(arrays).cast(like.type) if arrays else like
    return pc.if_else(pc.is_valid(like), column, pa.scalar(None, like.type))


def _cut_rows(window: int, id_at: int, text_at: int, names: list[str]):
    """Reads the input's columns, then the first spans and the first windows of each document."""
    width = len(names) - 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, windows = ListColumn(batch.column(width)), ListColumn(batch.column(width + 1))
            named = pc.is_valid(batch.column(id_at)).to_numpy(zero_copy_only=False)
            pieces, totals, gone = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                words = Words(data, offsets, SPACED)
                starts, counts, _ = _spans(words, words.hashes(), window)
                came_first, open_windows = _open_windows(words, starts, counts, spans, row, end)
                base, values = windows.on(words, row, end)
                settled = np.zeros(len(words.starts) + 1, dtype=bool)
                settled[base + values] = True
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, starts[~came_first], 1)
                np.add.at(edges, (starts + counts + window - 1)[~came_first], -1)
                repeated = open_windows[~settled[open_windows]]
                np.add.at(edges, repeated, 1)
                np.add.at(edges, repeated + window, -1)
                removed = (np.cumsum(edges[:-1]) > 0) & np.repeat(named[row:end], words.counts)
                pieces.append(cut_bytes(data, words, removed))
                totals.append(words.counts)
                gone.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first]))
            columns = [batch.column(i) for i in range(width)]
            columns[text_at] = string_column(pieces, batch.column(text_at))
            yield pa.record_batch([*columns, pa.array(np.concatenate(totals)), pa.array(np.concatenate(gone))], names=names)

    return rows


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`docs` with every word cut that a window covers whose words already started earlier.

    Words are what stands between ASCII white space, and case counts. Windows are judged on the
    input, so a passage keeps exactly its first occurrence. Adds `n_words` and `n_removed`
    (replacing columns of these names); other columns, and texts without repeats, are unchanged.

    The id must be a whole number. Null and empty texts have no words; texts shorter than the
    window lose nothing. Rows without an id are kept as they are and compared with nothing. Exact
    repeats of a row (same id and text) count as one document and are all kept.
    """
    docs = docs.drop("n_words", "n_removed")
    names = [f"c{i}" for i in range(len(docs.columns))]  # no name of the input can clash with ours
    id_at, text_at = docs.columns.index(id_column), docs.columns.index(text_column)
    rows, ident = docs.toDF(*names), F.col(names[id_at]).cast("bigint")
    earliest = F.min(F.struct("document", "start")).alias("at")
    same_seed = Window.partitionBy("seed").orderBy("span")
    shared = F.lag("span").over(same_seed).isNotNull() | F.lead("span").over(same_seed).isNotNull()
    spans = (
        rows.select(ident.alias("document"), names[text_at])
        .where("document is not null")
        .transform(map_batches, _span_rows(window), "seed bigint, span bigint, document bigint, start int")
        .repartition("seed")  # serves the aggregation and the window function
        .groupBy("seed", "span")
        .agg(earliest)
        .select("at.document", (F.col("at.start") * 2 + shared.cast("int")).alias("place"))
        .groupBy("document")
        .agg(F.collect_list("place").alias("spans"))
        .checkpoint()
    )
    known = rows.join(spans, ident == spans.document, "left").select(*names, "spans")
    windows = (
        known.transform(map_batches, _window_rows(window, id_at, text_at, len(names)), "one bigint, two bigint, document bigint, start int")
        .groupBy("one", "two")
        .agg(earliest)
        .groupBy(F.col("at.document").alias("document"))
        .agg(F.collect_list("at.start").alias("windows"))
    )
    fields = [StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=True)]
    fields += [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return (
        known.join(windows, ident == windows.document, "left")
        .select(*names, "spans", "windows")
        .transform(map_batches, _cut_rows(window, id_at, text_at, [f.name for f in fields]), StructType(fields))
        .toDF(*docs.columns, "n_words", "n_removed")
    )
