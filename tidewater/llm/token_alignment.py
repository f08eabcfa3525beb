"""Align the tokens of two vocabularies over the same texts, and count which of them go together.

The tokens of a text are rows of an incidence matrix whose columns are its bytes. The product of one
vocabulary's matrix with the transposed matrix of the other holds every pair of overlapping tokens
and the bytes they share. Bytes where tokens of both end cut the text into groups. A product of the
matrices of tokens and groups holds all pairs that share a group; as it grows with the square of a
group, only the number of its entries is taken, from the sizes of the groups.

No token of either vocabulary crosses from one word into the next, so every distinct word is aligned once
by a task, all new ones of a batch in one product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.byte_level import ByteLevelTokenizer
from tidewater.llm.chunks import ChunkNumbers, each
from tidewater.llm.words import text_slices
from tidewater.session import new_workspace

#: Pairs whose counts all tasks hold (16 bytes each): the most frequent ones. The others are joined.
FREQUENT_PAIRS = 1_000_000
#: What is counted in each text.
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_shared"]


@dataclass
class Incidence:
    """A sparse matrix of ones: `columns[ends[i]:ends[i + 1]]` are those of row i, ascending."""

    ends: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_ranges(cls, ends: np.ndarray) -> Incidence:
        """Rows that divide the columns among themselves, in order."""
        return cls(ends, np.arange(ends[-1]))

    def transposed(self, columns: int) -> Incidence:
        row = np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))
        counts = np.bincount(self.columns, minlength=columns)
        return Incidence(np.append(0, np.cumsum(counts)), row[np.argsort(self.columns, kind="stable")])

    def product(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of all that is not zero in self times `other`.

        Each row is the sum of those rows of `other` that its columns name.
        """
        begin, sizes = other.ends[self.columns], np.diff(other.ends)[self.columns]
        row = np.repeat(np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends)), sizes)
        column = other.columns[each(begin, sizes)]
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
        new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(column) != 0))[: len(row)])
        return row[new], column[new], np.diff(new, append=len(row))


@dataclass
class Alignment:
    """Tokens of both vocabularies over the same bytes."""

    overlaps: tuple[np.ndarray, np.ndarray]  # pairs of tokens that share bytes
    links: tuple[np.ndarray, np.ndarray]  # those of them that end together
    group_ends: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align tokens by the bytes where they end; both begin with 0 and end alike."""
    a, b, _ = Incidence.of_ranges(a_ends).product(Incidence.of_ranges(b_ends).transposed(b_ends[-1]))
    together = a_ends[a + 1] == b_ends[b + 1]
    return Alignment((a, b), (a[together], b[together]), a_ends[a[together] + 1])


class _Bytes:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token ends (from 0)."""
        sizes = self.sizes[ids]
        return self.data[each(self.begin[ids], sizes)], np.append(0, np.cumsum(sizes))


def _piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All items in a row, and where each list ends (from 0)."""
    ends = np.append(0, np.cumsum([len(i) for i in lists], dtype=np.int64))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=ends[-1]), ends


class _AlignedChunks:
    """What the tokens of both vocabularies are for each distinct chunk of text, by chunk number."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a_model = ByteLevelTokenizer(byte_definition, plain=True)
        self.b_model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = _Bytes([self.a_model.tokens.get(i, b"") for i in range(max(self.a_model.tokens) + 1)])
        self.b_bytes = _Bytes(_piece_tokens(self.b_model))
        self.numerals = [str(i) for i in range(max(len(self.a_bytes.sizes), len(self.b_bytes.sizes)))]
        self._forget()

    def _forget(self) -> None:
        self.chunks = ChunkNumbers()
        self.groups: list[str] = []
        #: Per chunk: the measures of `align_tokens` in order, and 1 if the bytes differ.
        self.totals = np.zeros((0, len(MEASURES) + 1), dtype=np.int64)
        #: Ids of the tokens that are linked, chunk after chunk, and where each chunk's end.
        self.linked, self.linked_ends = np.zeros((2, 0), dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, chunks: list[str]) -> None:
        a_ids, a_first = _flat([self.a_model.ids(c) for c in chunks])
        b_ids, b_first = _flat(self.b_model.encode([c[1:] for c in chunks], num_threads=1))  # puts the space in front itself
        (a_data, a_ends), (b_data, b_ends) = self.a_bytes.of(a_ids), self.b_bytes.of(b_ids)
        same = [
            a_data[a0:a1].tobytes() == b_data[b0:b1].tobytes() == chunk.encode()
            for chunk, a0, a1, b0, b1 in zip(chunks, *(e.tolist() for f in (a_ends[a_first], b_ends[b_first]) for e in (f[:-1], f[1:])), strict=True)
        ]
        a_ids, b_ids = a_ids[np.repeat(same, np.diff(a_first))], b_ids[np.repeat(same, np.diff(b_first))]
        a_first, b_first = (np.append(0, np.cumsum(np.diff(first) * same)) for first in (a_first, b_first))
        found = align(*(np.append(0, np.cumsum(sizes[ids])) for sizes, ids in ((self.a_bytes.sizes, a_ids), (self.b_bytes.sizes, b_ids))))
        a, b = found.links
        per_chunk = np.searchsorted(a, a_first)  # links of a chunk follow each other, as do its groups
        overlaps, shared = np.searchsorted(found.overlaps[0], a_first), np.append(0, np.cumsum(np.diff(a, prepend=-1) * np.diff(b, prepend=-1)))[per_chunk]
        counts = [*map(np.diff, (a_first, b_first, per_chunk, per_chunk, overlaps, shared)), ~np.array(same)]
        self.totals = np.concatenate([self.totals, np.stack(counts, axis=1)])
        self.linked = np.concatenate([self.linked, np.stack([a_ids[a], b_ids[b]]).astype(np.int32)], axis=1)
        self.linked_ends = np.concatenate([self.linked_ends, self.linked_ends[-1] + per_chunk[1:]])
        self.groups += self._spelled(a_ids.tolist(), b_ids.tolist(), a.tolist(), b.tolist(), per_chunk.tolist())

    def _spelled(self, a_ids: list[int], b_ids: list[int], a_last: list[int], b_last: list[int], per_chunk: list[int]) -> list[str]:
        a, b = (list(map(self.numerals.__getitem__, ids)) for ids in (a_ids, b_ids))
        groups, a0, b0 = [], 0, 0
        for a1, b1 in zip(a_last, b_last, strict=True):
            first = a[a1] if a0 == a1 else ",".join(a[a0 : a1 + 1])
            groups.append(f"{first}|{b[b1]}" if b0 == b1 else f"{first}|{','.join(b[b0 : b1 + 1])}")
            a0, b0 = a1 + 1, b1 + 1
        return [groups[i] if j == i + 1 else ";".join(groups[i:j]) for i, j in zip(per_chunk, per_chunk[1:], strict=False)]

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts, and where each text's end (from 0).

        Null and empty texts have none, nor have those whose bytes the tokens do not give back.
        """
        if self.chunks.full:
            self._forget()
        numbers, counts, new = self.chunks.of([" " + t if t else "" for t in texts])
        if new:
            self._learn(new)
        differing = np.append(0, np.cumsum(self.totals[numbers, -1]))[np.append(0, np.cumsum(counts))]
        whole = np.diff(differing) == 0
        return numbers[np.repeat(whole, counts)], np.append(0, np.cumsum(counts * whole))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` between each end and the next."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), dtype=np.int64), np.cumsum(values, axis=0)])[ends], axis=0)


def _document_rows(models, digest: bool, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _AlignedChunks(*models.value)
        for batch in batches:
            for row, end, _, _ in text_slices(batch.column(1)):
                numbers, ends = aligned.of(batch.column(1).slice(row, end - row).to_pylist())
                spelled = list(map(aligned.groups.__getitem__, numbers.tolist()))
                groups = [";".join(spelled[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                begin, sizes = aligned.linked_ends[numbers], aligned.totals[numbers, 3]
                linked, lists = aligned.linked[:, each(begin, sizes)], pa.array(np.append(0, np.cumsum(sizes))[ends].astype(np.int32))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, end - row),
                        *(pa.array(column) for column in _sums(aligned.totals[numbers, :-1], ends).T.copy()),
                        pa.array(groups, pa.string()),
                        *(pa.ListArray.from_arrays(lists, pa.array(ids)) for ids in linked),
                    ],
                    names=names,
                )

    return rows


def _pairs(batch: pa.RecordBatch, at: int) -> np.ndarray:
    """The linked pairs of two list columns as single numbers."""
    return batch.column(at).flatten().to_numpy().astype(np.int64) << 32 | batch.column(at + 1).flatten().to_numpy()


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, links = np.unique(_pairs(batch, 0), return_counts=True)
        yield pa.record_batch([pairs, links.astype(np.int64)], names=["pair", "links"])


def count_linked_tokens(aligned: DataFrame) -> DataFrame:
    """How often tokens are linked in all documents: `pair`, `links`, and `best` (1 if no other pair of the same second token is linked more often, else 0)."""
    counts = aligned.select("a_linked", "b_linked").transform(map_batches, _count_rows, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("second")
    counts = counts.select("pair", "links", second).checkpoint()
    most = counts.groupBy("second").agg(F.max("links").alias("most"))  # a row for each id of a vocabulary
    return counts.join(most, "second").select("pair", "links", (F.col("links") == F.col("most")).cast("bigint").alias("best"))


def _split_by_count(counts: DataFrame, most: int) -> tuple[np.ndarray, DataFrame]:
    """The most frequent pairs, `most` at most, as sorted columns (pair, links, best); and the other pairs as a table."""
    magnitude = F.length(F.bin("links"))
    sizes = {r[0]: r[1] for r in counts.groupBy(magnitude).count().collect()}  # 64 rows at most
    least, total = 64, 0
    while least > 0 and total + sizes.get(least, 0) <= most:
        total += sizes.get(least, 0)
        least -= 1
    frequent = counts.where(magnitude > least).toArrow()
    table = np.stack([frequent[name].to_numpy() for name in ("pair", "links", "best")])
    return table[:, np.argsort(table[0])], counts.where(magnitude <= least)


def _total_rows(frequent, names: list[str]):
    """Adds up the counts of each document's links, and lists those whose pair is not in the table."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = frequent.value
        for batch in batches:
            pairs, ends = _pairs(batch, 1), np.append(0, np.cumsum(batch.column(1).value_lengths().to_numpy()))
            distinct, which = np.unique(pairs, return_inverse=True)
            at = np.searchsorted(known, distinct)
            missing = np.append(known, -1)[at] != distinct
            sums = _sums(np.stack([np.where(missing, 0, np.append(counts, 0)[at]) for counts in (best, links)], axis=1)[which], ends)
            missing = missing[which]
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(missing))[ends].astype(np.int32)), pa.array(pairs[missing]))
            yield pa.record_batch([batch.column(0), *(pa.array(s) for s in sums.T.copy()), others], names=names)

    return rows


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str,
    piece_model: str,
    digest: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Per document, how the tokens of a byte-level vocabulary (JSON) and of a piece model go together.

    Both read the text behind a space. Tokens that end at the same byte are linked. Returns the id and

    * `n_a`, `n_b`, `n_groups`: tokens and groups;
    * `n_links`, `n_overlaps`, `n_shared`: pairs of tokens that are linked, overlap, and share a group;
    * `n_best`: links whose pair of tokens is linked more often in all of `docs` than any other of that
      second token (or as often);
    * `count_sum`: how often the pairs are linked in all of `docs`, summed over the links;
    * `groups`: ids of both vocabularies by group, as in `12,7|3;5|8,9`; with `digest` the SHA-256 of that.

    Null and empty texts, and those whose bytes one vocabulary's tokens do not give back, have zeros and an
    empty string. Rows that share an id, or have none, are documents of their own. Other columns are left out.

    Texts are tokenized once; the linked ids are kept in a table under the shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "token-alignment")
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    names = ["document", *MEASURES, "groups", "a_linked", "b_linked"]
    kinds = [docs.schema[id_column].dataType, *[LongType()] * len(MEASURES), StringType(), *[ArrayType(IntegerType())] * 2]
    schema = StructType([StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    texts = docs.select(F.col(id_column).alias("document"), F.col(text_column).alias("text"))
    texts.transform(map_batches, _document_rows(models, digest, names), schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)

    table, rare = _split_by_count(count_linked_tokens(aligned).checkpoint(), frequent_pairs)
    totals = aligned.select("row", "a_linked", "b_linked").transform(
        map_batches, _total_rows(spark.sparkContext.broadcast(table), ["row", "n_best", "count_sum", "others"]), "row bigint, n_best bigint, count_sum bigint, others array<bigint>"
    )
    others = totals.select("row", F.explode("others").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(rare, "pair")
    totals = totals.select("row", "n_best", "count_sum").union(others.select("row", F.col("times") * F.col("best"), F.col("times") * F.col("links")))
    totals = totals.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = [*MEASURES, "n_best", "count_sum", "groups"]
    return aligned.join(totals, "row").select("document", *measures).toDF(id_column, *measures)
