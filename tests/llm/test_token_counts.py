"""Token counts against the tokenizer library itself."""

import os
import random

import pytest

from tidewater.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")

#: Made up to hold what tokenizers treat differently.
ODD = [
    "\ua7cb \ua7dc",
    None, "", " \n\t", "Hello, World's 1234 don't!!!", "aaaaaaa aaaa aaaaaaaaaaaa", "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>!", "<|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ ΣΣ Σ", "İstanbul ǅ ŉ", "été å", "日本語のテキスト、です。", "🙂🙃👩‍👩‍👧", "x y z\u0085w\u001cq​", "½ ² Ⅻ ١٢٣", "it's we'LL 'tis '''s", "﻿abc", "a" * 3000, "!?" * 500, "한글 ไทย हिन्दी",
]


def library_counts(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(FILE)
    return [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_equals_library_on_odd_texts():
    rng = random.Random(1)
    letters = "abcdefghij  \n'<|>ÉéßΣσ0123!?.,-日́ "
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    got = TokenCounter(open(FILE, encoding="utf-8").read()).count(texts)
    assert got == library_counts(texts)


def test_equals_library_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "doc_id")
    got = count_tokens(docs, FILE).select("text", "n_tokens").collect()
    assert [r.n_tokens for r in got] == library_counts([r.text for r in got])


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([("a b", 7, 1)], "text string, n_tokens int, c0 int")
    out = count_tokens(df, FILE)
    assert out.columns == ["text", "c0", "n_tokens"] and out.first().n_tokens == 2
    assert count_tokens(df.where("false"), FILE).collect() == []
