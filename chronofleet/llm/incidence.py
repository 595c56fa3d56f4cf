"""Blocks of the document-by-shingle incidence matrix, and their products."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from chronofleet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from chronofleet.llm.text import WHITESPACE_SEPARATORS, TokenizedTexts, hash_ngrams

_COLUMNS_PER_SLAB = 1024
# A dense matrix product processes about this many cells in the time of one scatter-add.
_DENSE_SPEEDUP = 512


@dataclass(frozen=True)
class IncidenceMatrix:
    """Each document's distinct shingles, stored as 64-bit hashes in ascending order."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> IncidenceMatrix:
        """Build from shingles of ``shingle_size`` words; a shorter text with any words has one."""
        words = TokenizedTexts.of(texts, WHITESPACE_SEPARATORS)
        *_, ngrams = hash_ngrams(words.hashes(), words.offsets, shingle_size)
        num_padded = np.maximum(np.minimum(words.counts, shingle_size) - 1, 0)
        ngrams = ngrams[
            concat_ranges(words.offsets[:-1] + num_padded, words.counts - num_padded)
        ]
        offsets = lengths_to_offsets(words.counts - num_padded)
        for row in cls(ngrams, offsets).rows():
            row.sort()
        is_run_start = np.append(mark_run_starts(ngrams), True)
        is_run_start[offsets] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return cls(ngrams[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.shingles[start:end] for start, end in zip(bounds, bounds[1:])]

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count the shared shingles for each document pair, i.e. ``self @ other.T``.

        Only shared columns are processed, in batches with similar pair counts. Rare shingles
        produce few pairs and use scatter-add; common ones use dense matrix multiplication.
        """
        left, right = self._columns, other._columns
        _, left_cols, right_cols = np.intersect1d(
            left.keys, right.keys, True, return_indices=True
        )
        pair_counts = left.counts[left_cols] * right.counts[right_cols]
        order = np.argsort(pair_counts)
        overlaps = np.zeros((left.height, right.height), np.int64)
        for start in range(0, len(pair_counts), _COLUMNS_PER_SLAB):
            batch = order[start : start + _COLUMNS_PER_SLAB]
            if pair_counts[batch].sum() * _DENSE_SPEEDUP >= overlaps.size * len(batch):
                overlaps += (
                    left.dense(left_cols[batch]) @ right.dense(right_cols[batch]).T
                ).astype(np.int64)
            else:
                repeated_cols = np.repeat(
                    right_cols[batch], left.counts[left_cols[batch]]
                )
                left_rows = np.repeat(
                    left.entries(left_cols[batch]), right.counts[repeated_cols]
                )
                np.add.at(
                    overlaps.ravel(),
                    left_rows * right.height + right.entries(repeated_cols),
                    1,
                )
        return overlaps

    @cached_property
    def _columns(self) -> _InvertedIndex:
        order = np.argsort(self.shingles)
        starts = np.flatnonzero(mark_run_starts(self.shingles[order]))
        counts = np.diff(starts, append=len(order))
        rows = offsets_to_row_indices(self.offsets)[order]
        return _InvertedIndex(
            self.shingles[order[starts]], starts, counts, rows, len(self.sizes)
        )


@dataclass(frozen=True)
class _InvertedIndex:
    """A block in compressed sparse column layout.

    The posting list for ``keys[i]`` is ``rows[starts[i] : starts[i] + counts[i]]``.
    """

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    height: int

    def entries(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.entries(columns),
            offsets_to_row_indices(lengths_to_offsets(self.counts[columns])),
        ] = 1
        return matrix
