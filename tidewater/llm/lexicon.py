"""Match the words of texts with a lexicon, one misspelled letter allowed.

The lexicon is a trie. A Levenshtein automaton of one edit is run along it once, ahead of time, and the
combined states become one table. All words of a batch then walk the table together, a letter
a step; most leave it after two or three.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidewater.llm.words import Words

#: Shorter terms are too close to ordinary words to be matched with an edit.
LEAST_FUZZY_LETTERS = 5


@dataclass(frozen=True)
class Term:
    """A lower-case word, or with `open` the beginning of words."""

    text: str
    weight: float
    open: bool = False

    @property
    def fuzzy(self) -> bool:
        return len(self.text) >= LEAST_FUZZY_LETTERS


class _Node:
    def __init__(self):
        self.children: dict[int, _Node] = {}
        self.fuzzy = False  # some term below may be misspelled
        self.term = self.open_term = -1


class LexiconMatcher:
    """Finds lexicon terms in words. Letters beyond ASCII are told apart by the first byte of their UTF-8 form only."""

    def __init__(self, terms: list[Term]):
        self.weights = np.array([t.weight for t in terms] or [0.0])
        self.fuzzy = [t.fuzzy for t in terms]
        #: Bytes of a word that tell whether it is a misspelling: all, or little more than the beginning.
        self.reach = np.array([len(t.text.encode()) + 1 if t.open else 2**31 for t in terms] or [0])
        #: Sorted hashes of words that are no misspellings but words of their own.
        self.ordinary = np.zeros(0, dtype=np.uint64)
        root = _Node()
        for i, term in enumerate(terms):
            node = root
            node.fuzzy |= term.fuzzy
            for byte in term.text.encode():
                if byte & 0xC0 != 0x80:
                    node = node.children.setdefault(byte, _Node())
                    node.fuzzy |= term.fuzzy
            if term.open:
                node.open_term = i
            else:
                node.term = i
        used = sorted({b for t in terms for b in t.text.encode() if b & 0xC0 != 0x80})
        self.classes = np.zeros(256, dtype=np.int64)  # 0: a letter that no term has
        self.classes[used] = np.arange(1, len(used) + 1)
        self.classes[65:91] = self.classes[97:123]
        self.classes[0x80:0xC0] = len(used) + 1  # the rest of a letter
        self._compile(root, [None, *used])

    def _compile(self, root: _Node, letters: list[int | None]) -> None:
        start = self._missing({(root, 0)})
        states, table, todo = {frozenset(): 0, start: 1}, [], [frozenset(), start]
        for state in todo:  # grows
            row = []
            for letter in letters:
                after = self._missing(self._after(state, letter))
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            table.append([*row, states[state]])
        self.table = np.array(table)
        self.found = np.array([self._accepted(s) for s in todo])

    @staticmethod
    def _missing(state: set) -> frozenset:
        """Add the places reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in node.children.values() if child.fuzzy})

    def _allowed(self, term: int, edits: int) -> bool:
        return term >= 0 and (not edits or self.fuzzy[term])

    def _after(self, state: frozenset, letter: int | None) -> set:
        after = set()
        for node, edits in state:
            if self._allowed(node.open_term, edits):
                if not edits:
                    return {(node, 0)}  # the rest of the word changes nothing
                after.add((node, 1))
            if letter in node.children and (not edits or node.children[letter].fuzzy):
                after.add((node.children[letter], edits))
            if not edits and node.fuzzy:
                after.add((node, 1))
                after |= {(child, 1) for child in node.children.values() if child.fuzzy}
        return after

    def _accepted(self, state: frozenset) -> tuple[int, int]:
        ends = [(edits, term) for node, edits in state for term in (node.term, node.open_term) if self._allowed(term, edits)]
        edits, term = min(ends, default=(0, -1))
        return term, edits

    def _spelling(self, words: Words, hit: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Hashes of the words `hit`, as far as their terms reach."""
        starts = words.starts[hit]
        return words.span_hashes(starts, np.minimum(words.ends[hit], starts + self.reach[term]))

    def misspelled(self, words: Words, wanted: np.ndarray) -> np.ndarray:
        """Hashes of those of the `wanted` words (a flag for each) that pass for misspelled terms; added to `ordinary`, they no longer do."""
        hit, term, edits = self.match(words)
        near = (edits > 0) & wanted[hit]
        return self._spelling(words, hit[near], term[near])

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the words that match: their index, the term, and the number of edits (0 or 1)."""
        classes, state = self.classes[words.data], np.ones(len(words.starts), dtype=np.int64)
        live, at = np.arange(len(state)), words.starts.copy()
        while len(live):
            state[live] = self.table[state[live], classes[at]]
            at += 1
            going = (at < words.ends[live]) & (state[live] > 0)
            live, at = live[going], at[going]
        term, edits = self.found[state].T
        hit = np.flatnonzero(term >= 0)
        near = hit[edits[hit] > 0]
        if len(near) and len(self.ordinary):
            term[near[np.isin(self._spelling(words, near, term[near]), self.ordinary)]] = -1
            hit = hit[term[hit] >= 0]
        return hit, term[hit], edits[hit]
