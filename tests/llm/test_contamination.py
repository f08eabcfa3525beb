"""Benchmark passages against a direct search, and the index against str.find."""

import random
import re

import numpy as np
import pytest

from tidewater.llm.contamination import cut_benchmark_passages, find_benchmark_passages
from tidewater.llm.fm_index import FmIndex


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1) if size else ():
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 400):
        symbols = rng.integers(0, 4, size)
        phrases = np.array([[0, 0, 1], [0, 1, 2], [1, 2, 3], [3, 3, 3], [0, 0, 9]])
        lengths = np.array([1, 2, 3, 3, 1])
        got = sorted(zip(*(x.tolist() for x in FmIndex(symbols).search(phrases, lengths)), strict=True))
        want = [(p, i) for p, n in enumerate(lengths) for i in range(size - n + 1) if list(symbols[i : i + n]) == list(phrases[p, 3 - n :])]
        assert got == sorted(want)


@pytest.mark.parametrize(("seed", "block_bytes"), [(1, 10**7), (2, 400)])
def test_equals_direct_search(spark, seed, block_bytes):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Das", "été", "x-y", "the", "a", *map(str, range(30))])
    items = [(i % 17, " ".join(word() for _ in range(rng.choice([2, 4, 9, 10, 11, 40])))) for i in range(20)] + [(50, None), (51, "?!"), (None, "a b c")]
    docs = [(900, None), (901, ""), (902, "...")]
    for doc in range(80):
        text = " ".join(word() for _ in range(rng.randint(0, 80)))
        for _ in range(rng.randint(0, 3)):
            part = (rng.choice(items[:20])[1]).split(" ")
            text += rng.choice([", ", " ", "\n"]) + " ".join(part[rng.randint(0, 3) :]).upper()
        docs.append((doc, text))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    df = spark.createDataFrame([(d, t, d) for d, t in docs], "doc_id bigint, text string, item bigint").repartition(3)
    real = [i for i in items if i[0] is not None]
    got = {r.doc_id: r for r in find_benchmark_passages(df, benchmark, block_bytes=block_bytes).collect()}
    for doc, text in docs:
        spans = got[doc].hit_spans
        hit = [i for a, b in zip(spans[::2], spans[1::2], strict=True) for i in range(a, b)]
        assert (got[doc].n_words, hit, got[doc].hit_items) == brute_force(text, real), doc
    cut = {r.doc_id: r.text for r in cut_benchmark_passages(df, benchmark, block_bytes=block_bytes).collect()}
    for doc, text in docs:
        gone = set(brute_force(text, real)[1])
        assert words(cut[doc]) == [w for i, w in enumerate(words(text)) if i not in gone]
        assert gone or cut[doc] == text


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    row = find_benchmark_passages(docs, none).first()
    assert (row.n_words, row.hit_spans, row.hit_items) == (2, [], [])
    assert find_benchmark_passages(docs.where("false"), none).collect() == []


def test_items_without_an_id_mark_their_passages(spark):
    """Made-up texts."""
    docs = spark.createDataFrame([(1, "x a b c y")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c"), ("7", "b c y")], "item_id string, text string")
    [found] = find_benchmark_passages(docs, items.where("item_id is null")).collect()
    assert (found.hit_spans, found.hit_items) == ([1, 4], [])
    [found] = find_benchmark_passages(docs, items).collect()
    assert (found.hit_spans, found.hit_items) == ([1, 5], ["7"])
