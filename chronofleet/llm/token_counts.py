"""Count tokens without materializing token sequences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chronofleet.llm.arrays import lengths_to_offsets, reduce_rows
from chronofleet.llm.pieces import PieceGains, PieceModel
from chronofleet.llm.workers import MEBIBYTE, with_arrow_columns

_MAX_TEXT_LENGTH = 1 << 31
_PRUNE_INTERVAL = 64
_COUNTS_SCHEMA = pa.schema([("n_tokens", pa.int64())])


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer produces for the full text.

    An Aho-Corasick automaton finds the pieces in each distinct word of a batch, and a Viterbi
    pass tracks only the best score and its token count. Tie-breaking matches the tokenizer:
    unigram models prefer the longer last piece, and BPE models the leftmost merge. No shuffle is
    needed, and runtime is linear even if the text is a single word.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates and rows
    with nulls in other columns. An existing ``n_tokens`` column is overwritten.
    """
    counter = _TokenCounter(model, model.gains(_MAX_TEXT_LENGTH))
    return with_arrow_columns(
        docs, counter.count_texts, _COUNTS_SCHEMA, portion=40 * MEBIBYTE
    )


@dataclass(frozen=True)
class _TokenCounter:
    model: PieceModel
    gains: PieceGains

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton that maps each piece to its length, gain and number of token ids."""
        automaton = ahocorasick.Automaton()
        for piece, gain in self.gains.of_piece.items():
            automaton.add_word(piece, (len(piece), gain, 1))
        return automaton

    def count_texts(self, texts: pa.Array) -> dict:
        words, word_ids, word_counts = self.model.split(texts)
        order = pc.sort_indices(words).to_numpy()
        token_counts = np.empty(len(words), np.int32)
        token_counts[order] = self._count_sorted(words.take(order).to_pylist())
        return {
            "n_tokens": reduce_rows(
                token_counts[word_ids], lengths_to_offsets(word_counts), dtype=np.int32
            )
        }

    def _count_sorted(self, words: list[str]) -> list[int]:
        """Return the token count of each word in a sorted list.

        Each Viterbi cell holds the score and token count of the best path to its position. It
        depends only on the preceding characters, so consecutive words reuse the cells of their
        common prefix. Matches are ordered by end position, longest first.
        """
        iter_matches = self._covering("".join(words)).iter
        is_bpe, step = self.model.is_bpe, self.gains.step
        initial_cell = ([] if is_bpe else 0.0, 0)
        counts, cells, prev_word = [], [initial_cell], ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del cells[prefix_length + 1 :]
            for end, (length, gain, n_ids) in iter_matches(word):
                if end < prefix_length:
                    continue
                is_new_cell = end + 1 == len(cells)
                if is_new_cell and is_bpe and end and not end % _PRUNE_INTERVAL:
                    _prune_shared_merges(cells, self.model.longest)
                start = end + 1 - length
                score, count = cells[start]
                if not is_bpe:
                    score += gain
                elif gain:
                    score = score + [merge - start * step for merge in gain]
                    score.sort(reverse=True)
                if is_new_cell:
                    cells.append((score, count + n_ids))
                elif score > cells[-1][0]:
                    cells[-1] = score, count + n_ids
            counts.append(cells[-1][1])
            cells, prev_word = (
                (cells, word) if len(word) <= _PRUNE_INTERVAL else ([initial_cell], "")
            )
        return counts

    def _covering(self, text: str) -> ahocorasick.Automaton:
        """Add the out-of-vocabulary characters of ``text`` to the automaton and return it."""
        for char in set(text):
            if char not in self._automaton:
                n_ids = len(char.encode()) if self.model.byte_ids else 1
                self._automaton.add_word(char, (1, self.gains.unknown, n_ids))
        self._automaton.make_automaton()
        return self._automaton


def _prune_shared_merges(cells: list, lookback: int) -> None:
    """Drop merges shared by the last ``lookback`` cells to keep scores short in long words.

    Merges common to all active paths cannot affect their ranking.
    """
    active = cells[-lookback:]
    shared = set.intersection(*[set(score) for score, _ in active])
    cells[-lookback:] = [
        ([m for m in score if m not in shared], count) for score, count in active
    ]
    expired = slice(-lookback - _PRUNE_INTERVAL, -lookback)
    cells[expired] = [None] * len(cells[expired])
