"""Count tokens of a byte-pair vocabulary with arrays instead of a tokenizer's loop per word.

Texts are cut into pre-tokens; each new distinct one is tokenized once for a batch. A batch of
pre-tokens is one array of symbols with the word each belongs to. Every round looks up the rank of
all neighbouring pairs, finds each word's lowest rank and merges all its pairs of that rank at once;
words without a known pair are done, and what is left of them are their tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.batches import map_batches
from tidewater.llm.words import text_slices

#: Distinct pre-tokens whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Lower-case letters where the vocabulary's differ from Python's: sigma has one form, and two letters are newer than Python's tables.
_LOWER = {0x03A3: 0x03C3, 0xA7CB: 0x0264, 0xA7DC: 0x019B}
_NO_RANK = np.iinfo(np.int64).max
#: Text between ASCII white space: no token spans it, as the vocabulary drops white space.
_CHUNKS = re.compile("[^ \t\n\r\v\f]+")


class PairMerger:
    """The vocabulary's merges as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], dtype=np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, pairs[order, 2]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + word_end] for c in letters])

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word (none of them empty)."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        counts = np.zeros(len(words), dtype=np.int64)
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            ranks = np.append(ranks, _NO_RANK)
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(begins, append=len(owner)))
            done = lowest == _NO_RANK
            np.add.at(counts, owner[done], 1)
            merge = np.flatnonzero((ranks == lowest) & ~done)
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)  # of overlapping pairs (a a a) every other one merges
            merge = merge[(merge - np.repeat(merge[run], np.diff(run, append=len(merge)))) % 2 == 0]
            symbols[merge] = self.made[at[merge]]
            kept = ~done
            kept[merge + 1] = False
            symbols, owner = symbols[kept], owner[kept]
        return counts


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a tokenizer file (JSON) defines them.

    Made for byte-pair vocabularies with word ends that lower the case and drop white space. Special
    tokens written out in a text count as one token each.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("a byte-pair vocabulary with word ends, in lower case, is needed")
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.merger = PairMerger(model["vocab"], merges, model["end_of_word_suffix"])
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.known: dict[str, int] = {}

    def _learn(self, chunks: list[str]) -> None:
        words, owner = [], []
        counts = np.zeros(len(chunks), dtype=np.int64)
        for i, chunk in enumerate(chunks):
            counts[i] = len(self.special.findall(chunk)) if "<" in chunk else 0
            for part in self.special.split(chunk) if counts[i] else (chunk,):
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).translate(_LOWER)
                found = self.pieces.findall(part.lower())
                words += [w.encode() for w in found]
                owner += [i] * len(found)
        if words:
            np.add.at(counts, owner, self.merger.count(words))
        self.known.update(zip(chunks, counts.tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; none for null."""
        chunks = [_CHUNKS.findall(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*chunks) - self.known.keys()
        if new:
            self._learn(list(new))
        return [sum(map(self.known.__getitem__, c)) for c in chunks]


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """`docs` with `n_tokens` of each whole text (replacing a column of this name); null and empty texts have none.

    The file is read where this is called and sent to the tasks.
    """
    docs = docs.drop("n_tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [*(f"c{i}" for i in range(len(docs.columns))), "n_tokens"]
    text_at = docs.columns.index(text_column)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            texts, counts = batch.column(text_at), []
            for row, end, _, _ in text_slices(texts):
                counts += counter.count(texts.slice(row, end - row).to_pylist())
            yield pa.record_batch([*(batch.column(i) for i in range(len(names) - 1)), pa.array(counts, pa.int64())], names=names)

    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=False)] + [StructField("n_tokens", LongType())])
    return docs.toDF(*names[:-1]).transform(map_batches, rows, schema).toDF(*docs.columns, "n_tokens")
