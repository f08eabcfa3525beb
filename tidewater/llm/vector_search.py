"""Exact top-k search by inner product with two trees, one over the queries and one over the data.

Vectors are dealt to balls around pivots, the upper level of both trees. No vector of a data ball can
score more with a query of a query ball than their centres and radii allow; ball pairs that stay
below the worst k-th score known for the query ball are never shuffled. The other pairs go to tasks in
blocks, and each task builds the lower levels of both trees and prunes node pairs in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors looked at on the driver to choose pivots and first bounds, and pivots at most.
SAMPLE_VECTORS, PIVOTS = 2_000, 32
#: Vectors of a ball that one task gets of each kind.
DATA_BLOCK, QUERY_BLOCK = 20_000, 5_000
LEAF = 256


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, zeros behind shorter ones."""
    lengths = np.diff(np.asarray(column.offsets))
    result = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    result[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return result


def _pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each next pivot is the vector farthest from those chosen, as in the top of a cover tree."""
    chosen, distance = [0], np.full(len(vectors), np.inf)
    while len(chosen) < count:
        distance = np.minimum(distance, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
        if distance.max() == 0:
            break
        chosen.append(int(distance.argmax()))
    return vectors[chosen]


def _bound(center, radius, other_center, other_radius):
    """The largest inner product between two balls, with room for rounding."""
    norm, other_norm = np.linalg.norm(center), np.linalg.norm(other_center)
    top = center @ other_center + radius * other_norm + other_radius * norm + radius * other_radius
    return top + 1e-9 * (1 + (norm + radius) * (other_norm + other_radius))


class _Node:
    """A ball around its members' mean, split between two far members down to leaves."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray):
        own = vectors[members]
        self.members, self.center, self.children = members, own.mean(axis=0), []
        away = np.linalg.norm(own - self.center, axis=1)
        self.radius = float(away.max())
        if len(members) > LEAF and self.radius > 0:
            one = own[away.argmax()]
            two = own[np.linalg.norm(own - one, axis=1).argmax()]
            nearer = np.linalg.norm(own - one, axis=1) < np.linalg.norm(own - two, axis=1)
            if nearer.any() and not nearer.all():
                self.children = [_Node(vectors, members[nearer]), _Node(vectors, members[~nearer])]


class _Best:
    """The k best (score, id) of every query so far, smaller ids first among equal scores."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.scores, self.ids = np.full((queries, k), -np.inf), np.full((queries, k), np.iinfo(np.int64).max)
        self.floor = floor  # a k-th score known from elsewhere

    def worst(self, members: np.ndarray) -> float:
        return float(np.maximum(self.scores[members, -1], self.floor[members]).min())

    def add(self, members: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = (scores >= np.maximum(self.scores[members, -1], self.floor[members])[:, None]).any(axis=0)
        if useful.any():
            scores = np.concatenate([self.scores[members], scores[:, useful]], axis=1)
            ids = np.concatenate([self.ids[members], np.broadcast_to(ids[useful], (len(members), useful.sum()))], axis=1)
            order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
            self.scores[members], self.ids[members] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """Walk both trees together, best pairs first, leaving out pairs that cannot reach the worst k-th score."""
    best = _Best(len(queries), k, floor)
    todo = [(_Node(queries, np.arange(len(queries))), _Node(data, np.arange(len(data))))]
    while todo:
        query, other = todo.pop()
        if _bound(query.center, query.radius, other.center, other.radius) < best.worst(query.members):
            continue
        if query.children or other.children:
            pairs = [(q, o) for q in query.children or [query] for o in other.children or [other]]
            todo += sorted(pairs, key=lambda p: p[0].center @ p[1].center)
        else:
            for part in np.array_split(other.members, len(other.members) // (4 * LEAF) + 1):
                scores = queries[query.members] @ data[part].T
                scores[query_ids[query.members][:, None] == ids[part]] = -np.inf
                best.add(query.members, scores, ids[part])
    return best


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): each query's `k` best other rows by inner product, smaller ids first among equal scores.

    `is_query` is a condition on the rows of `vectors`; all rows are candidates but the query itself. Rows
    with a null id or vector, or null or non-finite components, take no part. Shorter vectors count as
    followed by zeros. Scores are exact while whole numbers stay below 2**53.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    near, near_ids = _matrix(sample["vector"].combine_chunks(), width), sample["id"].to_numpy()
    pivots = _pivots(near, PIVOTS)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids, asks = _matrix(batch.column(1), width), batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            away = np.stack([np.linalg.norm(own - p, axis=1) for p in pivots], axis=1)
            floor = np.full(len(own), -np.inf)
            if asks.any() and len(near) > k:
                scores = own[asks] @ near.T
                scores[ids[asks][:, None] == near_ids] = -np.inf
                floor[asks] = np.partition(scores, -k, axis=1)[:, -k]
            columns = [*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1)), pa.array(floor)]
            yield pa.record_batch(columns, names=["id", "vector", "asks", "ball", "away", "floor"])

    balls = rows.mapInArrow(dealt, "id bigint, vector array<double>, asks boolean, ball bigint, away double, floor double").checkpoint()
    stats = balls.groupBy("ball", "asks").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.min("floor").alias("floor")).collect()
    asking = [s for s in stats if s.asks]
    radius, size = {}, {}
    for s in stats:
        radius[s.ball], size[s.ball] = max(s.radius, radius.get(s.ball, 0.0)), s.n + size.get(s.ball, 0)
    pairs = [
        (q.ball, b, int(q.n // QUERY_BLOCK + 1), int(size[b] // DATA_BLOCK + 1))
        for q in asking
        for b in size
        if _bound(pivots[q.ball], q.radius, pivots[b], radius[b]) >= q.floor
    ]
    if not pairs:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    pairs = F.broadcast(vectors.sparkSession.createDataFrame(pairs, "asking bigint, other bigint, query_blocks bigint, data_blocks bigint"))
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    cell = ["asking", "other", "query_block", "data_block"]
    asked = balls.where("asks").join(pairs, F.col("ball") == F.col("asking")).withColumn("query_block", block("query_blocks"))
    asked = asked.withColumn("data_block", every("data_blocks")).select(*cell, "id", "vector", "floor")
    given = balls.join(pairs, F.col("ball") == F.col("other")).withColumn("data_block", block("data_blocks"))
    given = given.withColumn("query_block", every("query_blocks")).select(*cell, "id", "vector")
    given = given.toDF(*given.columns)  # columns of its own: both sides come from one table

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not queries.num_rows or not data.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, sides = queries["id"].to_numpy(), [_matrix(t["vector"].combine_chunks(), width) for t in (queries, data)]
        best = search_block(sides[0], query_ids, queries["floor"].to_numpy(), sides[1], data["id"].to_numpy(), k)
        real = best.scores > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "id": best.ids[real], "score": best.scores[real]})

    found = asked.groupBy(*cell).cogroup(given.groupBy(*cell)).applyInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
