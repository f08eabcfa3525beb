"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, and an exact check.

A document is the set of its distinct five-word shingles. Two are linked when their sets' overlap
is at least a given share of their union, and linked documents form groups.

1. *Signatures.* 64 minimum hashes of 16 bits. Two documents at the least similarity differ in more
   than `max_distance` of them with a probability under one in a million.
2. *Multi-index join.* The signature is cut into so many chunks that, within `max_distance`, some chunk
   has one error at most (pigeonhole). Each chunk is indexed once for every place of that error, left
   out, so all pairs within the distance share a key.
3. *Clusters.* Documents that share a key and lie within the distance are chained. A search
   through each key's documents returns a tree of links, one for each document, not all its pairs.
4. *Links.* The full shingle sets of each cluster are compared, again by a search that returns one link
   for each document reached, which keeps every group whole.

Documents with equal sets count once from step 2 on. Groups that outgrow a task's memory are cut
into blocks, and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.batches import map_batches
from tidewater.llm.components import connected_components
from tidewater.llm.words import SPACED_LOWER, Words, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
SIGNATURE_HASHES = 64
#: Chance that a pair at the least similarity lies beyond the signature distance.
MISS_CHANCE = 1e-6
#: Documents of one key, and shingles of one cluster, that a block holds.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 4_000, 2_000_000


def max_distance(percent: int) -> int:
    """Signature distance that pairs with `percent` similarity exceed with at most MISS_CHANCE."""
    same, n = percent / 100, SIGNATURE_HASHES
    beyond, distance = 0.0, n
    while distance > 0:
        beyond += comb(n, distance) * (1 - same) ** distance * same ** (n - distance)
        if beyond > MISS_CHANCE:
            break
        distance -= 1
    return distance


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and how many each text has.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = Words(data, offsets, SPACED_LOWER)
    counts = np.where(words.counts >= SHINGLE_WORDS, words.counts - SHINGLE_WORDS + 1, np.minimum(words.counts, 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(owner)) + (words.first[:-1] - np.cumsum(counts) + counts)[owner]
    found = window_hashes(words.hashes(), starts, np.minimum(words.counts, SHINGLE_WORDS)[owner])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(counts))


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(64)
    draw = rng.integers(0, 2**32, (2, SIGNATURE_HASHES), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def signatures(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The 16-bit minimum hashes of every set (zeros for empty ones)."""
    result = np.zeros((len(counts), SIGNATURE_HASHES), dtype=np.uint16)
    full = np.flatnonzero(counts)
    begins = (np.cumsum(counts) - counts)[full]
    halves = (found >> np.uint64(32)).astype(np.uint32)
    for i, (factor, flip) in enumerate(zip(*_permutations(), strict=True)):
        values = (halves ^ flip) * factor
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        if len(full):
            result[full, i] = np.minimum.reduceat(values, begins) & np.uint32(0xFFFF)
    return result


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            found, counts = shingles(data, offsets)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            ends = np.concatenate([[0], np.cumsum(counts)])
            one, two = (np.diff(s[ends]).view(np.int64) for s in sums)
            signature = signatures(found, counts)
            yield pa.record_batch(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(counts.astype(np.int64)),
                    pa.array(one),
                    pa.array(two),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                ],
                names=["document", "n_shingles", "one", "two", "signature"],
            )


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE_HASHES)


def _key_rows(distance: int):
    chunks = distance // 2 + 1  # more errors than chunks, but not twice as many: some chunk has one at most
    cuts = np.linspace(0, SIGNATURE_HASHES, chunks + 1).astype(int)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _signature_matrix(batch.column(1)).astype(np.uint64)
            for start, end in zip(cuts, cuts[1:], strict=False):
                parts = [mix(matrix[:, i] + np.uint64((i + 1) << 20)) for i in range(start, end)]
                whole = np.sum(parts, axis=0, dtype=np.uint64)
                for i, part in enumerate(parts):
                    key = mix(whole - part + np.uint64(start + i))
                    yield pa.record_batch([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "document"])

    return rows


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that none cuts a group (rows equal in the first `keys` columns). Yields the bounds of the groups, too."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        begins = _begins(table, keys)
        if len(begins) > 1:
            yield table.slice(0, begins[-1]).combine_chunks(), begins
        rest = table.slice(begins[-1]) if len(begins) else None
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.array([0, rest.num_rows])


def _begins(table: pa.Table, keys: int) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, dtype=np.int64)
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for i in range(keys):
        values = table.column(i).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item of each item's group: items are in one group if steps between near ones lead from one to the other.

    `near(i, others)` tells which others are near item i. Items already reached are not compared again.
    """
    first, left = np.arange(count), np.arange(count)
    while len(left):
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            hit = near(queue.pop(), left)
            first[left[hit]] = root
            queue += left[hit].tolist()
            left = left[~hit]
    return first


def _link_batch(documents: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    linked = first != np.arange(len(first))
    return pa.record_batch([documents[linked], documents[first[linked]]], names=["a", "b"])


def _close_rows(distance: int):
    """Of each key's documents (key, cell, document, signature), links that chain those within the distance."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, 2):
            documents, matrix = table.column(2).to_numpy(), _signature_matrix(table.column(3))
            sizes = np.diff(begins)
            first = np.arange(table.num_rows)
            pairs = begins[:-1][sizes == 2]
            close = (matrix[pairs] != matrix[pairs + 1]).sum(axis=1) <= distance
            first[pairs[close] + 1] = pairs[close]
            for start, size in zip(begins[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                part = matrix[start : start + size]
                first[start : start + size] = start + reach(size, lambda i, left, m=part: (m[left] != m[i]).sum(axis=1) <= distance)
            yield _link_batch(documents, first)

    return rows


class _Overlaps:
    """Which sets overlap a given one enough. Keeps the sets still to be reached in one array."""

    def __init__(self, found: np.ndarray, counts: np.ndarray, percent: int):
        self.ids = np.unique(found, return_inverse=True)[1] if len(found) else found.astype(np.int64)
        self.counts, self.percent = counts, percent
        self.begins = np.cumsum(counts) - counts
        self.mark = np.zeros(len(self.ids) + 1, dtype=bool)
        self.kept, self.flat = None, None

    def __call__(self, i: int, left: np.ndarray) -> np.ndarray:
        if self.kept is None or len(left) < len(self.kept) // 2:
            counts = self.counts[left]
            at = np.arange(counts.sum()) + np.repeat(self.begins[left] - np.cumsum(counts) + counts, counts)
            self.kept, self.flat, self.flat_begins = left, self.ids[at], np.cumsum(counts) - counts
        own = self.ids[self.begins[i] : self.begins[i] + self.counts[i]]
        self.mark[own] = True
        shared = np.add.reduceat(self.mark[self.flat], self.flat_begins, dtype=np.int64)[np.searchsorted(self.kept, left)]
        self.mark[own] = False
        return 100 * shared >= self.percent * (self.counts[i] + self.counts[left] - shared)


def _link_rows(percent: int):
    """Of each cluster's documents (cluster, cell, document, text), links that keep its linked groups whole."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, 2):
            for start, end in zip(begins, begins[1:], strict=False):
                part = table.slice(start, end - start).combine_chunks()
                pieces = [shingles(data, offsets) for _, _, data, offsets in text_slices(part.column(3).chunk(0))]
                found, counts = (np.concatenate(x) for x in zip(*pieces, strict=True))
                yield _link_batch(part.column(2).to_numpy(), reach(len(counts), _Overlaps(found, counts, percent)))

    return rows


def _cells(blocks: Column, document: Column) -> Column:
    """The cells of a document when all pairs of its group's blocks are dealt to cells (one block: one cell)."""
    own = F.pmod(F.xxhash64(document), blocks)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: id, `n_shingles` (distinct), and `component_id`, the smallest id of its group.

    Documents are linked when 100 * intersection >= `percent` * union of their shingle sets, judged on
    whole texts in lower case (A-Z). Null texts and texts without words are linked with nothing,
    and so are rows without an id, whose component is null. Repeated rows stay repeated. The id must
    be a whole number.
    """
    distance = max_distance(percent)
    texts = docs.select(F.col(id_column).cast("bigint").alias("document"), F.col(text_column).alias("text"))
    sets = texts.transform(map_batches, _set_rows, "document bigint, n_shingles bigint, one bigint, two bigint, signature binary").checkpoint()
    distinct = (
        sets.where("document is not null and n_shingles > 0")
        .groupBy("one", "two")
        .agg(F.min(F.struct("document", "signature", "n_shingles")).alias("first"))
        .select("one", "two", "first.*")
        .checkpoint()
    )
    keys = distinct.select("document", "signature").transform(map_batches, _key_rows(distance), "key bigint, document bigint")
    shared = keys.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1").checkpoint()  # so that the join can split frequent keys
    blocks = F.ceil(F.col("copies") / BLOCK_DOCUMENTS)
    close = (
        keys.join(shared, "key")
        .join(distinct.select("document", "signature"), "document")
        .select("key", F.explode(_cells(blocks, F.col("document"))).alias("cell"), "document", "signature")
        .repartition("key", "cell")
        .sortWithinPartitions("key", "cell", "document")
        .transform(map_batches, _close_rows(distance), "a bigint, b bigint")
    )
    clusters = connected_components(close)
    sizes = clusters.join(distinct.select(F.col("document").alias("node"), "n_shingles"), "node")
    sizes = sizes.groupBy("component").agg(F.sum("n_shingles").alias("shingles")).checkpoint()
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES)
    links = (
        texts.join(clusters.join(sizes, "component").withColumnRenamed("node", "document"), "document")
        .dropDuplicates(["document", "component"])
        .select("component", F.explode(_cells(blocks, F.col("document"))).alias("cell"), "document", "text")
        .repartition("component", "cell")
        .sortWithinPartitions("component", "cell", "document")
        .transform(map_batches, _link_rows(percent), "a bigint, b bigint")
    )
    groups = connected_components(links)
    component = F.when(F.col("document").isNotNull(), F.coalesce("component", "node", "document"))
    return (
        sets.join(distinct.select("one", "two", F.col("document").alias("node")), ["one", "two"], "left")
        .join(groups, "node", "left")
        .select(F.col("document").alias(id_column), "n_shingles", component.alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` without those that have a near duplicate of smaller id in their group; columns unchanged.

    Rows without an id, and texts without words, stay.
    """
    groups = near_duplicate_groups(docs, percent, id_column, text_column)
    others = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(others, id_column, "left_anti").select(*docs.columns)
