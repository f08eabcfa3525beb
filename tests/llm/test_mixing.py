"""Mixing: targets against the rule applied step by step, and copies against the targets."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_sources, plan_mix


def step_by_step(sizes):
    """Share by weight; stop sources at three times their size and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return {s: float(3 * sizes[s]) if s in full else share[s] for s in names}
        full |= over


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_copies(spark, seed):
    rng = random.Random(seed)
    sources = ["a", "B", "é", "zz", "", None, "tiny", "empty"]
    scale = {s: rng.choice([1, 5, 60]) for s in sources}
    rows = []
    for doc in range(4000):
        source = rng.choice(sources) if rng.random() < 0.6 else "a"
        words = 0 if source == "empty" else min(400, int(rng.paretovariate(1.2) * scale[source])) if source != "tiny" else 1
        rows.append((doc, source, None if source == "empty" else "w " * words))
    sizes = {s: sum(len((t or "").split()) for _, o, t in rows if o == s) for s in sources}
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = plan_mix(df).collect()
    expected = step_by_step(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source]), r
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= min(3, int(rate) + 1)
    for s in sources:
        taken = sum(r["size"] * r.copies for r in got if r.source == s)
        assert abs(taken - expected[s]) <= max((r["size"] for r in got if r.source == s), default=0), s
    again = {r.doc_id: r.copies for r in plan_mix(df.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert {r.doc_id: r["count"] for r in mix_sources(df).groupBy("doc_id").count().collect()} == {d: c for d, c in again.items() if c}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a", "x y", 1), (1, None, None, 2), (1, None, None, 2)], "doc_id int, source string, text string, target int")
    out = plan_mix(df)
    assert out.columns == ["doc_id", "source", "text", "size", "source_size", "target", "copies"]
    assert out.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == 2
    assert mix_sources(df).columns == df.columns
    assert plan_mix(df.where("false")).collect() == []
