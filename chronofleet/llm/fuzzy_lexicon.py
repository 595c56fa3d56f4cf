"""Fuzzy matching of possibly misspelled words against a lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronofleet.llm.arrays import from_blobs, lengths_to_offsets

NO_TERM = -1

_DEAD, _START, _UNEXPLORED = 0, 1, -1
_MAX_CELLS = 4_000_000


def get_max_edits(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``slack`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    slack: int = 0
    term: int = NO_TERM


class FuzzyLexicon:
    """The intersection of Levenshtein automata with a trie of terms.

    A state holds the trie nodes reachable from the input read so far, each with its minimum number
    of insertions, deletions and substitutions. States are built lazily and cached in a transition
    table. All words advance through the table together, one character per step.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        # Characters that do not appear in any term all map to symbol 0.
        symbols = {
            char: i for i, char in enumerate(sorted(set("".join(terms))), start=1)
        }
        self._symbol_of = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
        self._symbol_of[[ord(char) for char in symbols]] = list(symbols.values())
        self._width = len(symbols) + 1
        self._root = _TrieNode()
        for term_id, term in enumerate(terms):
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(symbols[char], _TrieNode()))
            path[-1].term = term_id
            for node in path:
                node.slack = max(node.slack, get_max_edits(term))
        self._forget_states()

    def __reduce__(self) -> tuple:
        return FuzzyLexicon, (self._terms,)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (or ``NO_TERM``) and its edit distance.

        Ties go to the term that comes first in the lexicon.
        """
        if self._moves.size > _MAX_CELLS:
            self._forget_states()
        code_points = np.frombuffer(
            from_blobs(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        positions, ends = offsets[:-1].copy(), offsets[1:]
        states = np.full(len(words), _START)
        active = np.flatnonzero(positions < ends)
        while len(active):
            symbols = self._symbol_of.take(code_points[positions[active]], mode="clip")
            cells = states[active] * self._width + symbols
            for cell in set(cells[self._moves[cells] == _UNEXPLORED].tolist()):
                next_state = self._advance(*divmod(cell, self._width))
                self._moves[cell] = next_state
            states[active] = self._moves[cells]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < ends[active])
            ]
        edits, term_ids = np.array(self._outcomes)[states].T
        return term_ids, edits

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._outcomes: list[tuple[int, int]] = []
        self._moves = np.full(self._width, _UNEXPLORED, np.int32)
        self._state_of([])
        self._state_of([(self._root, 0)])

    def _advance(self, state: int, symbol: int) -> int:
        frontier = []
        for node, edits in self._states[state]:
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != symbol))
                for label, child in node.children.items()
            ]
        return self._state_of(frontier)

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the state for these nodes and any reached by skipping term characters."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.slack + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, node.term) for node, edits in state if node.term != NO_TERM
            ]
            matches = [
                (n, term_id)
                for n, term_id in candidates
                if n <= get_max_edits(self._terms[term_id])
            ]
            self._outcomes.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) * self._width > len(self._moves):
                self._moves = np.append(
                    self._moves, np.full_like(self._moves, _UNEXPLORED)
                )
        return self._numbers[state]
