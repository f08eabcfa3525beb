"""Tokenize whole texts by byte-level vocabularies that a tokenizer file (JSON) defines."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tidewater.llm.token_counts import byte_letters

#: How such vocabularies cut a text before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts take the slower library: the faster one cannot pass very long runs of white space.
FAST_CHARACTERS = 200_000


class ByteLevelTokenizer:
    """Token ids as the tokenizers library gives them, in a fraction of its time.

    Special tokens written out in a text count as such, or with `plain` as ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False):
        spec, value = json.loads(definition), {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.tokens = {i: token for token, i in ranks.items()}
        self.allowed = set() if plain else set(special)
        self.fast = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.definition, self.plain, self.patient = definition, plain, None

    def ids(self, text: str) -> np.ndarray | list[int]:
        if len(text) <= FAST_CHARACTERS and self.plain:
            return self.fast.encode_ordinary(text)
        if len(text) <= FAST_CHARACTERS:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        if self.patient is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.patient = Tokenizer.from_str(self.definition)
            self.patient.encode_special_tokens = self.plain
        return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
