"""An FM-index over a sequence of word IDs, with vectorized batch search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

from __future__ import annotations

import numpy as np

from chronofleet.llm.arrays import mark_run_starts


class _RankBitVector:
    """A bit vector with constant-time rank queries (number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits = (
            self._words[positions >> 6] & (1 << (positions & 63).view(np.uint64)) - 1
        )
        return self._before[positions >> 6] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions along ``bits`` to the next wavelet level, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array.

    The tree is laid out level by level as a wavelet matrix, least significant bit first. Its
    last level is therefore sorted by symbol, and one descent gives a symbol's rank plus the count
    of all smaller symbols, which is one step of backward search.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        """Build the index. ``symbols`` must be positive; zero is the end sentinel."""
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        self._size = len(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._levels = []
        bwt = symbols.take(suffixes - 1)
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each query slice of ``symbols``.

        Symbols must be positive and must not exceed the largest symbol in the index.
        """
        row_ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for num_matched in range(int(lengths.max(initial=0))):
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > num_matched)
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            bounds = row_ranges[:, active]
            for level, bits in enumerate(self._levels):
                bounds = bits.descend(bounds, query_symbols >> level & 1)
            row_ranges[:, active] = bounds
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            positions[active] += 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be the only zero.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in an int64. Ties are
    then broken by the rank of the remaining suffix, doubling the compared length on each pass.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = sorted_suffixes = suffixes[rows].take(order)
        is_run_start = mark_run_starts(keys.take(order))
        ranks[sorted_suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows = rows.compress(is_tied)
        tied_suffixes = sorted_suffixes.compress(is_tied)
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
