"""Near-duplicate groups against all pairs, and components against a union-find."""

import random
import re

import pytest

from tidewater.llm import near_duplicates
from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import keep_one_of_each_group, max_distance, near_duplicate_groups


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1060)] + [(7, 7), (900, 900)]
    expected = union_find({n for link in links for n in link}, links)
    df = spark.createDataFrame([*links, (None, 3), (4, None)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(df).collect()} == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_corpus(seed):
    """Random texts, each with edited copies, some of them chained so that ends differ more."""
    rng = random.Random(seed)
    rows = []
    for _ in range(25):
        words = [rng.choice(["Das", "été", "x", *map(str, range(300))]) for _ in range(rng.choice([1, 3, 5, 30, 120, 400]))]
        for _ in range(rng.randint(1, 9)):
            if rng.random() < 0.7:
                words = list(words)
                for _ in range(rng.randint(0, max(1, len(words) // 50))):
                    words[rng.randrange(len(words))] = rng.choice(["new", "Other", "edit"])
            text = " ".join(words)
            rows.append((rng.randrange(10**9), text.upper() if rng.random() < 0.1 else text))
    return rows


@pytest.mark.parametrize(("seed", "percent", "blocks"), [(1, 85, None), (2, 80, None), (3, 85, (3, 500))])
def test_equals_all_pairs(spark, monkeypatch, seed, percent, blocks):
    if blocks:  # several blocks for each key and cluster
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", blocks[0])
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", blocks[1])
    rows = made_up_corpus(seed)
    sets = {doc: shingles(text) for doc, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = union_find(sets, links)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), expected[d]) for d in sets}


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a"), (5, text, "a"), (None, text, "b"), (2, text.upper(), None), (3, None, "c"), (4, " \n", "c"), (6, "", "d"), (7, "hi", "e"), (8, "hi", "e")]
    df = spark.createDataFrame(rows, "id int, t string, component string")
    got = near_duplicate_groups(df, id_column="id", text_column="t").collect()
    assert sorted(map(str, got)) == sorted(
        map(lambda r: f"Row(id={r[0]}, n_shingles={r[1]}, component_id={r[2]})", [(5, 3, 2), (5, 3, 2), (None, 3, None), (2, 3, 2), (3, 0, 3), (4, 0, 4), (6, 0, 6), (7, 1, 7), (8, 1, 7)])
    )
    kept = keep_one_of_each_group(df, id_column="id", text_column="t")
    assert kept.columns == df.columns
    assert sorted(str(r.id) for r in kept.collect()) == ["2", "3", "4", "6", "7", "None"]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_distance_grows_as_similarity_falls():
    assert 0 < max_distance(95) < max_distance(85) < max_distance(80) < 64
