"""Vectorized tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronofleet.llm.arrays import (
    to_blobs,
    from_blobs,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_separator_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_SEPARATORS = _build_separator_table(b" \t\n\v\f\r")
PUNCTUATION_SEPARATORS = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
NON_LETTER_SEPARATORS = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``slots`` holds each word's index in ``vocabulary``, and ``offsets`` the index of each text's
    first word. ``starts`` and ``ends`` are byte positions in the concatenated texts.
    """

    vocabulary: pa.StringArray
    slots: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator_table: bytes) -> TokenizedTexts:
        """Tokenize texts using a ``*_SEPARATORS`` table. Only ASCII characters separate words."""
        data, byte_offsets = from_blobs(texts)
        normalized = data.tobytes().translate(separator_table)
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        encoded = to_blobs(
            word_bytes, lengths_to_offsets(ends - starts), pa.string()
        ).dictionary_encode()
        offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary).take(self.slots)


def fold_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash per string by summing hashed 8-byte blocks."""
    data, byte_offsets = from_blobs(strings)
    lengths = np.diff(byte_offsets)
    n_blocks = (lengths + 7) // 8
    block_starts = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    remaining = (np.repeat(lengths, n_blocks) - block_starts).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    values = windows[np.repeat(byte_offsets[:-1], n_blocks) + block_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    return reduce_rows(
        mix64(mix64(values) + remaining * _GOLDEN_GAMMA),
        lengths_to_offsets(n_blocks),
        dtype=np.uint64,
    )


def hash_ngrams(
    token_hashes: np.ndarray, offsets: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``max_n``.

    N-grams never cross row boundaries and are padded at the start of a row.
    """
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    ngram_hashes = token_hashes
    yield ngram_hashes
    for length in range(2, max_n + 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[row_starts] = length
        ngram_hashes = mix64(prefix_hashes * _GOLDEN_GAMMA + token_hashes)
        yield ngram_hashes
