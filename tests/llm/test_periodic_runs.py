import random

import pytest

from tidewater.llm.jobs import longest_runs
from tidewater.llm.periodic_runs import collapse_periodic_runs


def _runs(words, least=12):
    """Every run, found by comparing all words of all distances."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in best.items())


def _repeating_text(rng):
    words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.choice([0, 1, 11, 12, 40, 120]))]
    for _ in range(3):
        if len(words) > 4:
            start = rng.randrange(len(words))
            period = rng.randrange(1, max(2, (len(words) - start) // 2 + 1))
            for i in range(start + period, min(len(words), start + period * rng.randrange(2, 7))):
                words[i] = words[i - period]
    return words


def test_runs_of_many_texts_match_a_direct_search(spark):
    rng = random.Random(3)
    texts = [_repeating_text(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    for i, words in enumerate(texts):
        runs = sorted(_runs(words), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in found[i].periodic_runs] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert found[i].text.split() == [w for at, w in enumerate(words) if at not in dropped]


def test_odd_rows_keep_their_columns(spark):
    long = "a b c " * 60_000
    rows = [(1, None, "x"), (None, "", "y"), (2, " \n ", None), (3, "one " * 12 + "two", "z"), (3, "one " * 12 + "two", "z"), (4, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = [tuple(r) for r in collapse_periodic_runs(docs).collect()]
    assert found == [
        (1, None, "x", []), (None, "", "y", []), (2, " \n ", None, []), (3, "one two", "z", [(0, 12, 1)]), (3, "one two", "z", [(0, 12, 1)]),
        (4, "a b c ", "z", [(0, 180_000, 3)]),
    ]
    assert collapse_periodic_runs(docs.where("doc_id = 9")).count() == 0
    with pytest.raises(ValueError):
        collapse_periodic_runs(docs, least_words=5)


def test_longest_run_is_reported(spark):
    text = "x " + "a b " * 7 + "c " * 14 + "d"
    [row] = longest_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 14, 2, 7000)
    [row] = longest_runs(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert row.runs_sha256 == row.collapsed_sha256  # both of nothing
