"""Top-k search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_search
from tidewater.llm.vector_search import top_k_inner_product


@pytest.mark.parametrize("blocks", [None, (300, 20)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(vector_search, "DATA_BLOCK", blocks[0])
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[1])
        monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", 100)
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 30, (8, 6))
    data = np.floor(centers[rng.integers(0, 8, 3000)] + rng.normal(0, 2, (3000, 6)))
    data[::3] = data[0]  # a third of all rows are equal, and ties are many
    ids = rng.permutation(3000)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, data, strict=True)]
    odd = [(5000, None), (5020, [1.0, None]), (5040, [float("nan")]), (5060, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>").repartition(5)
    got = {}
    for r in top_k_inner_product(df, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    for at in np.flatnonzero(ids % 20 == 0):
        scores = data @ data[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:20]
        assert sorted(got[ids[at]]) == [(n + 1, ids[i], scores[i]) for n, i in enumerate(order)]


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [0.0, 1.0])], "vec_id int, vector array<double>")
    got = top_k_inner_product(df, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.id, r.score) for r in got] == [(1, 3.0), (3, 2.0), (2, 0.0)]
    assert top_k_inner_product(df.where("false"), F.lit(True), 5).collect() == []
