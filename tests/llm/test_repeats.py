"""Repeated passages against a direct search over all windows."""

import hashlib
import random
import re

import pytest

from tidewater.llm.repeats import remove_repeated_passages

SPACE = r"[^\x20\x09-\x0D]+"


def brute_force(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(SPACE, text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


def made_up_corpus(seed):
    """Random words with shared passages, copies, edited copies and periodic lines."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "the", "Été", "x9", "日本", *map(str, range(60))])
    passages = [[word() for _ in range(rng.randint(10, 60))] for _ in range(6)]
    rows = []
    for doc in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.2 and rows:
            words = re.findall(SPACE, rng.choice(rows)[1] or "")
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = "edited"
        if rng.random() < 0.1:
            words = ["la", "li"] * rng.randint(5, 40)
        rows.append((doc, rng.choice([" ", "\n", " \t "]).join(words)))
    rng.shuffle(rows)
    return rows + [(1000, None), (1001, ""), (1002, " \n ")]


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 20), (3, 5), (4, 1)])
def test_equals_direct_search(spark, seed, window):
    rows = made_up_corpus(seed)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    expected = brute_force(rows, window)
    texts = dict(rows)
    for r in remove_repeated_passages(df, window).collect():
        total, gone, kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, re.findall(SPACE, r.text or "")) == (total, gone, kept), r.doc_id
        if not gone:
            assert r.text == texts[r.doc_id]


def test_other_columns_and_rows_without_id(spark):
    same = " ".join(map(str, range(30)))
    rows = [(7, same, 1, "x"), (None, same, None, "y"), (3, same, 2, None), (7, same, 1, "x")]
    df = spark.createDataFrame(rows, "id int, body string, seed int, Document string")
    out = remove_repeated_passages(df, id_column="id", text_column="body")
    assert out.columns == [*df.columns, "n_words", "n_removed"]
    got = sorted(((r.id or 0, r.body, r.seed, r.Document, r.n_removed) for r in out.collect()), key=str)
    assert got == sorted([(0, same, None, "y", 0), (3, same, 2, None, 0), (7, "", 1, "x", 30), (7, "", 1, "x", 30)], key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_very_long_text(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest() for i in range(150_000)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[1000:1050]))], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(df).collect()} == {1: 0, 2: 50}
