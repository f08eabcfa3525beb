import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.chunks import chunks_of
from tidewater.llm.packing import best_fit_decreasing, least_sequences, pack_pieces, packed_sequences, token_pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")

TEXTS = [
    None, "", " ", "a", "one two  three \n four\t\tfive ", "it's <|endoftext|>  <|endoftext|> x", "日本語　です 👩‍👧 é",
    "word " * 700, "many words of a text that is cut " * 300, "x" * 3000, "a\x00b\x1c c\x85 d\r\n\r\n  e", "repeated", "repeated",
]


@needs_vocabulary
def test_sequences_hold_the_tokens_of_whole_texts(spark):
    rows = [(i if i else None, t, i, 5) for i, t in enumerate(TEXTS)] + [(12, "repeated", 0, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, offset long")
    packed = pack_pieces(token_pieces(docs, FILE, length=64), capacity=64).checkpoint()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(packed).collect()}
    pieces, tokenizer = packed.collect(), Tokenizer.from_file(FILE)
    assert sum(map(len, sequences.values())) == sum(r.length for r in pieces)
    assert max(map(len, sequences.values())) <= 64
    for r in pieces:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    whole = {}
    for r in sorted(pieces, key=lambda r: r.piece):
        assert r.length == 64 or r.piece == 0
        if r.doc_id != 12:
            assert r.start == len(whole.setdefault(r.doc_id, []))
            whole[r.doc_id] += r.ids
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows if i != 12}
    assert whole == expected
    assert sum(r.doc_id == 12 for r in pieces) == 2


def test_groups_exchange_what_leaves_gaps(spark):
    sizes = np.random.default_rng(5).integers(1, 70, 4000).tolist()
    pieces = spark.createDataFrame([(s, "x") for s in sizes], "length long, offset string")
    packed = pack_pieces(pieces, capacity=100, group_pieces=500).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(r.length for r in packed) == sorted(sizes) and max(ends.values()) <= 100
    assert len(ends) <= 1.005 * least_sequences(np.array(sizes), 100) + 1


def test_odd_lengths(spark):
    rows = [(None,), (0,), (150,), (100,), (40,)]
    packed = pack_pieces(spark.createDataFrame(rows, "length long"), capacity=100)
    assert packed.count() == 5 and packed.where("length > 1").select("sequence_id").distinct().count() == 3
    assert pack_pieces(spark.createDataFrame([], "length long")).count() == 0


def _fewest(sizes, capacity, rooms=()):
    """Sequences needed, by trying every place for every piece."""
    if not sizes:
        return len(rooms)
    first, *others = sizes
    options = [_fewest(others, capacity, (*rooms, capacity - first))]
    options += [_fewest(others, capacity, (*rooms[:i], room - first, *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= first]
    return min(options)


def test_bound_is_never_above_the_best_packing():
    random = np.random.default_rng(2)
    for _ in range(60):
        sizes = random.integers(1, 13, 7)
        best, (_, _, rooms) = _fewest(sizes.tolist(), 12), best_fit_decreasing(sizes, 12)
        assert least_sequences(sizes, 12) <= best <= len(rooms)
    assert least_sequences(np.full(9, 60), 100) == 9  # their sum needs 6 only


@needs_vocabulary
def test_very_long_runs_of_white_space(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b")], "doc_id long, text string")
    pieces, found = token_pieces(docs, FILE).drop("ids"), Tokenizer.from_file(FILE).encode("a" + " " * 1_500_000 + "b")
    assert pieces.agg({"length": "sum"}).first()[0] == len(found.ids) + 1


def test_chunks_give_back_the_text():
    for text in TEXTS:
        assert "".join(chunks_of(text or "")) == (text or "")
