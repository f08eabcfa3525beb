"""Scores by their accuracy on documents whose labels the models never saw."""

from pyspark.sql import functions as F

from tidewater.llm import jobs
from tidewater.llm.lexicon import LexiconMatcher, Term
from tidewater.llm.quality import fit_quality, score_quality
from tidewater.llm.toxicity import fit_toxicity, learn_lexicon, score_toxicity
from tidewater.llm.words import ALPHANUMERIC_LOWER, Words, text_slices

import numpy as np
import pyarrow as pa


def _held_out(spark, scored, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    return scored.where("held_out").join(labels, "doc_id").select("truth", "predicted").collect()


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = _held_out(spark, jobs.toxicity_scores(spark, str(data_root / "sf0.1")), data_root / "sf0.1", "toxic")
    caught = [r.predicted for r in rows if r.truth == 1]
    assert sum(caught) >= 0.9 * len(caught)
    assert sum(r.predicted for r in rows if r.truth == 0) <= 0.01 * len(rows)


def test_quality_on_held_out_documents(spark, data_root):
    rows = _held_out(spark, jobs.quality_scores(spark, str(data_root / "sf0.1")), data_root / "sf0.1", "quality")
    assert sum(r.predicted == r.truth for r in rows) >= 0.97 * len(rows)


def test_lexicon_allows_one_edit():
    matcher = LexiconMatcher([Term("villain", 1.0), Term("oaf", 1.0), Term("knav", 1.0, open=True)])
    text = "Villain vilain villlain vxllain illain villai villains vllan oaf oafs knavery knav kna Knavé"
    for _, _, data, offsets in text_slices(pa.array([text])):
        hit, term, edits = matcher.match(Words(data, offsets, ALPHANUMERIC_LOWER))
    assert dict(zip(hit.tolist(), zip(term.tolist(), edits.tolist(), strict=True), strict=True)) == {
        0: (0, 0), 1: (0, 1), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (0, 1), 6: (0, 1), 8: (1, 0), 10: (2, 0), 11: (2, 0), 13: (2, 0)
    }


def test_lexicon_edits_in_beginnings_and_ordinary_words():
    matcher = LexiconMatcher([Term("swindl", 1.0, open=True), Term("oafish", 1.0), Term("oaf", 1.0)])

    def words(text):
        _, _, data, offsets = next(text_slices(pa.array([text])))
        return Words(data, offsets, ALPHANUMERIC_LOWER)

    matcher.ordinary = matcher.misspelled(words("spindle oafis"), np.array([True, False]))
    found = matcher.match(words("swindler swimdled swndler swindeler windling spindles oafis oak"))
    assert list(zip(*(f.tolist() for f in found), strict=True)) == [(0, 0, 0), (1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1), (6, 1, 1)]


def test_misspelled_terms_alone_are_toxic(spark):
    """Made-up texts: the labelled abuse is spelled right; "villein" and "spindle" are ordinary words one edit from it."""
    endings = ["er", "ed", "es", "ing"]
    rows = [(i, f"what a villain, truly case{i}" if i < 60 else f"they swindl{endings[i % 4]} town{i}", 1) for i in range(120)]
    rows += [(200 + i, f"the villein of town{i} has a spindle, truly what a case{i} they say", 0) for i in range(120)]
    new = ["a vilain", "such villainn there", "he swimdled all", "swndlers", "a villein", "one spindle", "fine weather"]
    df = spark.createDataFrame(rows + [(500 + i, text, None) for i, text in enumerate(new)], "doc_id int, text string, toxic int")
    scored = score_toxicity(df.where("doc_id >= 500"), fit_toxicity(df, df.select("doc_id", "toxic")))
    assert [r.toxicity >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True] * 4 + [False] * 3


def test_quoted_terms_count_apart(spark):
    """Made-up texts: abuse, and texts of the same words that quote it."""
    rows = [(i, f"you are a villain {i} and more words{i}", 1) for i in range(60)]
    rows += [(100 + i, f'you are a "villain" {i} and more words{i}', 0) for i in range(60)]
    rows += [(200 + i, f"fine weather{i} today in town{i}", 0) for i in range(60)]
    df = spark.createDataFrame(rows + [(500, None, None), (501, "", None)], "doc_id int, text string, toxic int")
    model = fit_toxicity(df, df.select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(df, model).collect()}
    assert len(scores) == 182 and scores[500] == scores[501] == min(scores.values())
    assert min(scores[i] for i in range(60)) >= 0.5 > max(scores[i] for i in range(100, 160))


def _learned(spark, toxic, clean):
    rows = [(i, int(i < len(toxic)), text) for i, text in enumerate(toxic + clean)]
    return {t.text for t in learn_lexicon(spark.createDataFrame(rows, "number bigint, toxic bigint, text string"))}


def test_terms_that_some_clean_texts_have(spark):
    """Made-up texts: an insult in 30 % of the toxic and 2 % of the clean ones."""
    toxic = [f"town{i} {'villain' if i % 10 < 3 else 'weather'} today" for i in range(500)]
    clean = [f"road{i} {'villain' if i % 50 == 0 else 'weather'} today" for i in range(500)]
    assert "villain" in _learned(spark, toxic, clean)


def test_all_telling_terms_are_learned(spark):
    """Made-up texts: 300 insults, a fifth of them in each toxic text."""
    toxic = [" ".join(f"{j}insult" for j in range(100, 400) if (i + j) % 5 == 0) for i in range(200)]
    assert len(_learned(spark, toxic, [f"fine weather{i}" for i in range(200)])) == 300


def test_long_texts_are_learned_whole(spark):
    """Made-up texts of 30,000 bytes and more, with the abuse at their end."""
    padding = " ".join(f"word{i}" for i in range(4000))
    rows = [(i, f"{i} {padding[i * 7:]} what a villain", 1) for i in range(60)] + [(100 + i, f"{i}x {padding[i * 5:]} what a day", 0) for i in range(60)]
    rows = [(i, text.replace("word", f"w{i}ord"), label) for i, text, label in rows]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    scored = score_toxicity(df, fit_toxicity(df, df.select("doc_id", "toxic"))).collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)


def test_without_examples(spark):
    df = spark.createDataFrame([(1, "a b", 3)], "doc_id int, text string, quality int")
    none = spark.createDataFrame([], "doc_id int, label int")
    assert score_quality(df, fit_quality(df, none)).first().quality == 0.5
    assert score_toxicity(df, fit_toxicity(df, none)).first().toxicity < 0.5
    assert score_toxicity(df.where("false"), fit_toxicity(df.where("false"), none)).collect() == []
