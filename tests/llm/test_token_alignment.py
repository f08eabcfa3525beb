import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm.token_alignment import Incidence, align, align_tokens
from tidewater.llm.token_counts import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "a ", "\n", "one two  three \n four", "the unbelievable words, the unbelievable text", "<s> it's <|endoftext|>  </s>",
    "日本語 テキスト　です 👩‍👧 é é", "▁ stands for a space", "a\x00b\x1c c\x85 d\r\n\r\n  e", "x" * 4000 + " \t", "the end", "the end",
]


def _offsets(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def _expected(texts):
    """The report, token by token."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    value = {c: i for i, c in enumerate(byte_letters())}
    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(value[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != b"".join(b_bytes):
            found.append(([], [], [], []))
            continue
        a_ends, b_ends, groups, links, x, y = _offsets(a_bytes), _offsets(b_bytes), [], [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            links.append((a[i - 1], b[j - 1]))
            x, y = i, j
        counts.update(links)
        found.append((a, b, groups, links))
    shared = [sum(len(g.split("|")[0].split(",")) * len(g.split("|")[1].split(",")) for g in groups) for _, _, groups, _ in found]
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (len(a), len(b), len(groups), len(links), n_shared, sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for (a, b, groups, links), n_shared in zip(found, shared, strict=True)
    ]


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR holds no vocabularies")
@pytest.mark.parametrize("frequent_pairs", [1_000_000, 8, 0])
def test_report_matches_a_token_by_token_search(spark, frequent_pairs):
    rows = [(i if i else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    expected = _expected(TEXTS)
    for digest in (False, True):
        found = {r.doc_id: r for r in align_tokens(docs, *FILES, digest=digest, frequent_pairs=frequent_pairs).collect()}
        assert len(found) == len(rows)
        for (i, _, _), (*numbers, groups) in zip(rows, expected, strict=True):
            r = found[i]
            assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_shared, r.n_best, r.count_sum] == numbers
            assert r.groups == (hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups)
    assert align_tokens(docs.where("doc_id = 99"), *FILES).count() == 0


def test_products_match_dense_matrices():
    random = np.random.default_rng(4)
    for _ in range(20):
        a, b = random.random((6, 9)) < 0.3, random.random((5, 9)) < 0.3
        a_sparse, b_sparse = (Incidence(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in (a, b))
        row, column, value = a_sparse.product(b_sparse.transposed(9))
        dense = np.zeros((6, 5), dtype=int)
        dense[row, column] = value
        assert (dense == a.astype(int) @ b.T.astype(int)).all() and (value > 0).all()


def test_tokens_that_end_together_are_linked():
    found = align(np.array([0, 3, 5, 9]), np.array([0, 2, 5, 6, 9]))
    assert [tuple(p) for p in zip(*found.overlaps)] == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]
    assert [tuple(p) for p in zip(*found.links)] == [(1, 1), (2, 3)]
    assert found.group_ends.tolist() == [5, 9]
