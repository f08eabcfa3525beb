"""Score documents for toxicity with a learned lexicon that also catches misspellings.

Terms are learned from labelled documents: words, and beginnings of words that take many endings.
What stands in quotations does not count for this, so a term that clean texts quote is learned as well.
Each term found in a text, spelled right or with one edit, adds its weight to one of two sums: in
plain text or in a quotation. Logistic regressions find the weights of terms and sums, so a text that
quotes abuse is not judged like one that abuses. A misspelled term weighs as much as the term itself,
unless clean texts show that it is a word of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.lexicon import LexiconMatcher, Term
from tidewater.llm.near_duplicates import shingles, signatures
from tidewater.llm.samples import document_sample
from tidewater.llm.words import ALPHANUMERIC_LOWER, Words, text_slices

#: Labelled documents of each class to learn from at most, whatever their length.
SAMPLE_DOCUMENTS = 3_000
#: Letters of the beginnings of words that can be terms.
BEGINNINGS = range(4, 9)
#: Chance that any term at all is learned from texts that do not differ, as a logarithm.
LOG_CHANCE = -3.0
#: Kinds of hits (plain, quoted) and how much they count where texts do not tell.
KINDS, KIND_PRIOR = 2, np.array([1.0, 0.25])
#: How strongly weights are held near what is assumed beforehand.
RIDGE = 1e-2
#: A quotation's marks stand within so many bytes of the term.
QUOTE_BYTES = 300


@dataclass
class ToxicityModel:
    matcher: LexiconMatcher
    weights: np.ndarray
    bias: float


def _unlike(found: np.ndarray) -> np.ndarray:
    """Leaves out edited copies of earlier texts, whose every rare word would look telling; takes a signature for each text."""
    kept, seen = [], set()
    for signature in found:
        keys = {(i, signature[i : i + 2].tobytes()) for i in range(0, 32, 2)}
        kept.append(not keys & seen)
        seen |= keys
    return np.array(kept, dtype=bool)


def _terms_in(raw: bytes) -> set[tuple[str, bool]]:
    """Distinct words outside quotations, and the first letters of longer ones."""
    words = Words(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]), ALPHANUMERIC_LOWER)
    plain = np.flatnonzero(~_quoted(words, np.arange(len(words.starts))))
    own = {raw[a:b].decode(errors="ignore").lower() for a, b in zip(words.starts[plain].tolist(), words.ends[plain].tolist(), strict=True)}
    return {(w, False) for w in own} | {(w[:n], True) for w in own for n in BEGINNINGS if len(w) > n}


def _each_slice(sample: DataFrame, work: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list], schema: str) -> DataFrame:
    """Columns that `work(numbers, labels, bytes, offsets)` returns for slices of the sample (`number`, `toxic`, `text`)."""
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, toxic = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, end, data, offsets in text_slices(batch.column(2)):
                yield pa.record_batch([pa.array(column) for column in work(numbers[row:end], toxic[row:end], data, offsets)], names=names)

    return sample.select("number", "toxic", "text").transform(map_batches, rows, schema)


def _signature_columns(numbers: np.ndarray, toxic: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list:
    return [numbers, toxic, [signature.tobytes() for signature in signatures(*shingles(data, offsets))]]


def _term_columns(numbers: np.ndarray, toxic: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list:
    """How many toxic and clean texts have each term."""
    counts = (Counter(), Counter())
    for label, start, end in zip(toxic.tolist(), offsets.tolist(), offsets[1:].tolist(), strict=False):
        counts[label].update(_terms_in(data[start:end].tobytes()))
    terms = list(counts[0].keys() | counts[1].keys())
    return [[t for t, _ in terms], [o for _, o in terms], [counts[1][t] for t in terms], [counts[0][t] for t in terms]]


def _surprise(bad: np.ndarray, good: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Log-likelihood ratio of terms that `bad` of the toxic and `good` of the clean texts have, against equal shares."""

    def fit(n: np.ndarray, of: int) -> np.ndarray:
        return n * np.log(np.maximum(n, 1) / of) + (of - n) * np.log(np.maximum(of - n, 1) / of)

    return fit(bad, toxic) + fit(good, clean) - fit(bad + good, toxic + clean)


def learn_lexicon(sample: DataFrame) -> list[Term]:
    """Terms that more toxic than clean texts of the sample have, by more than chance gives one of so many terms.

    Their weights are the logarithms of how much likelier they are in toxic texts. Terms are counted and judged
    where the texts are; only telling ones come back.
    """
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    counts = _each_slice(sample, _term_columns, "term string, open boolean, bad bigint, good bigint").groupBy("term", "open").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.where("bad >= 3").checkpoint()
    least = np.log(max(1, counts.count())) - LOG_CHANCE

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad, good = batch.column(2).to_numpy().astype(float), batch.column(3).to_numpy().astype(float)
            weight = np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1))
            surprise = _surprise(bad, good, toxic, clean)
            telling = pa.array((weight > 0) & (surprise > least))
            yield pa.record_batch([c.filter(telling) for c in (batch.column(0), batch.column(1), pa.array(weight), pa.array(surprise))], names=["term", "open", "weight", "surprise"])

    terms = counts.transform(map_batches, judged, "term string, open boolean, weight double, surprise double").collect()
    found, stems, begun = [], set(), set()  # of terms that begin alike, the most telling one
    for text, is_open, weight, _ in sorted(terms, key=lambda r: (-r.surprise, -len(r.term), r.term, r.open)):
        beginnings = {text[:k] for k in BEGINNINGS if k <= len(text)}
        if beginnings & stems or (is_open and text in begun):
            continue
        begun |= beginnings
        if is_open:
            stems.add(text)
        found.append(Term(text, weight, is_open))
    return found


def _quoted(words: Words, hits: np.ndarray) -> np.ndarray:
    """Whether each hit word stands between quotation marks."""
    data = words.data
    before = np.concatenate([[0], data[:-1]])
    mark = (data == 0x22) | ((before == 0xC2) & ((data == 0xAB) | (data == 0xBB))) | ((before == 0x80) & ((data == 0x9C) | (data == 0x9D) | (data == 0x9E)))
    marks = np.concatenate([[-QUOTE_BYTES - 1], np.flatnonzero(mark), [len(data) + QUOTE_BYTES + 1]])
    at = words.starts[hits]
    text = np.searchsorted(words.offsets, at, side="right") - 1
    nth = np.searchsorted(marks, at)
    opened = (nth - np.searchsorted(marks, words.offsets[text])) % 2 == 1
    near = (at - marks[nth - 1] <= QUOTE_BYTES) & (marks[nth] - at <= QUOTE_BYTES)
    return opened & near & (marks[nth] < words.offsets[text + 1])


def _hits(matcher: LexiconMatcher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text: text, term, kind (plain or quoted), and the logarithm of their number."""
    words = Words(data, offsets, ALPHANUMERIC_LOWER)
    hits, terms, _ = matcher.match(words)
    text = np.searchsorted(words.first, hits, side="right") - 1
    kind = _quoted(words, hits)
    found, count = np.unique((text * len(matcher.weights) + terms) * KINDS + kind, return_counts=True)
    text_term, kind = np.divmod(found, KINDS)
    return *np.divmod(text_term, len(matcher.weights)), kind, np.log1p(count)


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, prior: np.ndarray, steps: int = 500) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sparse features with weights of zero or more, held near `prior`; classes weigh the same.

    The bias stays below -1: a text without any term is never called toxic.
    """
    weights, bias, size = prior.copy(), -1.0, len(prior)
    share = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
    reach = share * (1 + np.bincount(rows, values, len(target))) / 4  # bounds the curvature, so that no step goes too far
    curve = np.bincount(columns, values * reach[rows], size) + RIDGE
    for _ in range(steps):
        sums = bias + np.bincount(rows, values * weights[columns], len(target))
        error = share * (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - target)
        weights = np.maximum(0, weights - (np.bincount(columns, values * error[rows], size) + RIDGE * (weights - prior)) / curve)
        bias = min(-1.0, bias - error.sum() / max(reach.sum(), RIDGE))
    return weights, bias


def _fit(sample: DataFrame, numbers: np.ndarray, target: np.ndarray) -> ToxicityModel:
    """Weigh the terms by their plain hits first, then the kinds of hits. `numbers` are those of the sample's texts, ascending."""
    matcher = LexiconMatcher(learn_lexicon(sample))

    def spellings(_, toxic: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list:
        words = Words(data, offsets, ALPHANUMERIC_LOWER)
        clean = np.repeat(toxic == 0, words.counts)
        return [np.unique(matcher.misspelled(words, clean & ~_quoted(words, np.arange(len(words.starts))))).view(np.int64)]

    def hits(numbers: np.ndarray, _, data: np.ndarray, offsets: np.ndarray) -> list:
        text, *others = _hits(matcher, data, offsets)
        return [numbers[text], *others]

    ordinary = _each_slice(sample, spellings, "spelling bigint").distinct().toArrow()["spelling"].to_numpy()
    matcher.ordinary = np.unique(ordinary.view(np.uint64))
    found = _each_slice(sample, hits, "number bigint, term bigint, kind bigint, value double").toArrow()
    number, term, kind, values = (found[name].to_numpy() for name in found.column_names)
    text, plain = np.searchsorted(numbers, number), kind == 0
    matcher.weights, _ = _logistic(text[plain], term[plain], values[plain], target, matcher.weights / 2)
    return ToxicityModel(matcher, *_logistic(text, kind, values * matcher.weights[term], target, KIND_PRIOR))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from `labels` (id, 1 for toxic or 0), by the whole texts of up to `sample` documents of each class.

    Null labels and null texts are left out. Without examples of both classes the lexicon is empty and
    every text gets the same low score. Texts stay on the executors, so their length does not matter.
    """
    ident, mark = labels.columns
    chosen = [
        document_sample(labels.where(F.col(mark) == value).select(ident), docs, sample, id_column).select(F.lit(value).cast("bigint").alias("toxic"), F.col(text_column).alias("text"))
        for value in (1, 0)
    ]
    texts = chosen[0].union(chosen[1]).where("text is not null").distinct()
    texts = texts.orderBy(F.desc("toxic"), "text").select(F.monotonically_increasing_id().alias("number"), "*").checkpoint()
    found = sorted(_each_slice(texts, _signature_columns, "number bigint, toxic bigint, signature binary").collect())
    kept = _unlike(np.array([np.frombuffer(r.signature, dtype=np.uint16) for r in found]))
    numbers, target = (np.array([r[i] for r in found], dtype=np.int64)[kept] for i in (0, 1))
    unlike = texts.sparkSession.createDataFrame([(n,) for n in numbers.tolist()], "number bigint")
    return _fit(texts.join(F.broadcast(unlike), "number").select("number", "toxic", "text"), numbers, target.astype(float))


def _sums(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the weights of its terms and the bias; above zero it is toxic."""
    text, term, kind, values = _hits(model.matcher, data, offsets)
    return model.bias + np.bincount(text, values * model.matcher.weights[term] * model.weights[kind], len(offsets) - 1)


def _score_rows(model: ToxicityModel, text_at: int, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [_sums(model, data, offsets) for _, _, data, offsets in text_slices(batch.column(text_at))]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *sums]), -30, 30)))
            columns = [batch.column(i) for i in range(len(names) - 1)]
            yield pa.record_batch([*columns, pa.array(score)], names=names)

    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """`docs` with `toxicity` from 0 to 1 (replacing a column of this name). Null and empty texts get the lowest score."""
    docs = docs.drop("toxicity")
    names = [*(f"c{i}" for i in range(len(docs.columns))), "toxicity"]
    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=False)] + [StructField("toxicity", DoubleType())])
    rows = docs.toDF(*names[:-1]).transform(map_batches, _score_rows(model, docs.columns.index(text_column), names), schema)
    return rows.toDF(*docs.columns, "toxicity")
