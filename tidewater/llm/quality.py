"""Score documents for quality, learning from good examples and unlabelled web text.

Trusted positives and unlabelled documents are enough (positive-unlabelled learning): the unlabelled
ones hold a known share of positives, so their risk as negatives, less that share of the
positives' risk, is the risk on true negatives. It is kept from falling below zero, where a model
would only be fitting noise. The model is a small neural network on figures of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.samples import document_sample
from tidewater.llm.words import SPACED_LOWER, Words, text_slices

#: Documents of each kind, positive and unlabelled, to learn from at most.
SAMPLE_DOCUMENTS = 6_000

#: Bytes whose share of a text is a figure.
_GROUPS = [
    bytes(range(65, 91)),
    bytes(range(97, 123)),
    bytes(range(48, 58)),
    b"!",
    b"|",
    b"#$%&*^~<>{}[]\\=_@+",
    b".,;:?'\"()-",
    b"\n",
    b" \t",
    bytes(range(128, 256)),
]


def text_figures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: shares of byte groups, length, word length, and how much the words repeat. No words: all zero."""
    size = np.maximum(1, np.diff(offsets))
    figures = []
    for group in _GROUPS:
        member = np.zeros(256, dtype=np.int8)
        member[list(group)] = 1
        figures.append(np.diff(np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])[offsets]) / size)
    words = Words(data, offsets, SPACED_LOWER)
    counts = np.maximum(1, words.counts)
    text = np.repeat(np.arange(len(size)), words.counts)
    hashes = words.hashes()
    total = lambda values: np.bincount(text, weights=values, minlength=len(size))
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes))
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
    distinct = np.bincount(text[order], weights=new, minlength=len(size))
    figures += [
        np.log1p(words.counts) / 10,
        total(words.ends - words.starts) / counts / 10,
        total(words.rule.is_word[data][words.starts] & (data[words.starts] < 48)) / counts,
        total(again) / counts,
        distinct / counts,
        distinct / np.sqrt(counts) / 20,
    ]
    return np.stack(figures, axis=1) * (words.counts > 0)[:, None]


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def logits(self, figures: np.ndarray) -> np.ndarray:
        inputs = np.clip((figures - self.center) / self.scale, -8, 8)
        hidden, shift, out, bias = self.layers
        return np.tanh(inputs @ hidden + shift) @ out + bias

    def score(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(figures), -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss, where `prior` is the share of positives among the unlabelled."""
    rng = np.random.default_rng(1)
    both = np.concatenate([positive, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, [])
    width = 16
    model.layers = [rng.normal(0, 0.3, (both.shape[1], width)), np.zeros(width), rng.normal(0, 0.3, width), np.zeros(1)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in model.layers]
    inputs = np.clip((both - model.center) / model.scale, -8, 8)
    known = np.arange(len(both)) < len(positive)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(model.logits(both), -30, 30)))
        loss_as_negative = -np.log(1 - score + 1e-12)
        negative_risk = loss_as_negative[~known].mean() - prior * loss_as_negative[known].mean()
        as_positive = np.where(known, prior * (score - 1) / len(positive), 0)
        as_negative = np.where(known, -prior * score / len(positive), score / len(unlabelled))
        slope = as_positive + as_negative if negative_risk >= 0 else -as_negative
        hidden = np.tanh(inputs @ model.layers[0] + model.layers[1])
        back = np.outer(slope, model.layers[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * model.layers[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * model.layers[2], np.array([slope.sum()])]
        for layer, (mean, square), grad in zip(model.layers, moments, slopes, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            layer -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _figure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            yield pa.record_batch([pa.array(list(text_figures(data, offsets)), pa.list_(pa.float64()))], names=["figures"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE_DOCUMENTS, prior: float | None = None
) -> QualityModel | None:
    """Learn from documents that `labels` (id, 1 for good or 0) calls good, and as many unlabelled ones.

    `prior` is the share of good documents in `docs`; by default it is estimated from the labels, less
    three standard errors: too high a share would reward scoring good documents low, while one that
    is a little low only lowers their scores a little. Gives None without any good example.
    """
    ident, mark = labels.columns
    if prior is None:
        share, count = labels.agg(F.coalesce(F.avg(mark), F.lit(0.0)), F.count(mark)).first()
        prior = max(0.05, share - 3 * (share * (1 - share) / max(1, min(count, sample))) ** 0.5)

    def figures(ids: DataFrame) -> np.ndarray:
        texts = document_sample(ids, docs, sample, id_column).select(text_column)
        return np.array(sorted(r[0] for r in texts.transform(map_batches, _figure_rows, "figures array<double>").collect()))

    positive, unlabelled = figures(labels.where(F.col(mark) == 1).select(ident)), figures(docs.select(id_column))
    return fit_positive_unlabelled(positive, unlabelled, min(prior, 0.99)) if len(positive) else None


def _score_rows(model: QualityModel | None, text_at: int, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_slices(batch.column(text_at)):
                words = text_figures(data, offsets)
                scores.append(np.where(words.any(axis=1), model.score(words), 0.0) if model else np.full(len(words), 0.5))
            yield pa.record_batch([*(batch.column(i) for i in range(len(names) - 1)), pa.array(np.concatenate(scores))], names=names)

    return rows


def score_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text") -> DataFrame:
    """`docs` with `quality` from 0 to 1 (replacing a column of this name).

    Null texts and texts without words get 0; without a model every text gets 0.5.
    """
    docs = docs.drop("quality")
    names = [*(f"c{i}" for i in range(len(docs.columns))), "quality"]
    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=False)] + [StructField("quality", DoubleType())])
    rows = docs.toDF(*names[:-1]).transform(map_batches, _score_rows(model, docs.columns.index(text_column), names), schema)
    return rows.toDF(*docs.columns, "quality")
