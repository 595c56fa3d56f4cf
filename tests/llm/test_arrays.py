"""Test integer encoding round trips, and check tokenization and hashing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chronofleet.llm.arrays import (
    encode_varints,
    decode_varints,
    lengths_to_offsets,
    compress_ints,
    decompress_ints,
)
from chronofleet.llm.text import WHITESPACE_SEPARATORS, TokenizedTexts, hash_strings
from chronofleet.llm.workers import iter_chunk_slices


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_integer_encodings_round_trip_regardless_of_row_order(rows):
    values = np.array(sum(rows, []), np.int64)
    blobs = encode_varints(
        values, lengths_to_offsets(np.array([len(row) for row in rows], int))
    )
    assert decode_varints(blobs[::-1]).tolist() == sum(reversed(rows), [])
    assert (
        decompress_ints(compress_ints(values >> 32)).tolist() == (values >> 32).tolist()
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB \n\0é\u00a0", max_size=30), min_size=1))
def test_tokens_match_reference_and_hashes_are_stable_and_unique(texts):
    tokenized = TokenizedTexts.of(
        pa.array(texts, pa.string())[1:], WHITESPACE_SEPARATORS
    )
    expected = [
        [w.decode() for w in (text or "").encode().lower().split()]
        for text in texts[1:]
    ]
    assert tokenized.vocabulary.take(tokenized.slots).to_pylist() == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    hashes = [
        hash_strings(pa.array([word]))[0] for word in tokenized.vocabulary.to_pylist()
    ]
    assert hash_strings(tokenized.vocabulary).tolist() == hashes and len(
        set(hashes)
    ) == len(hashes)


@given(st.lists(st.integers(0, 50)), st.integers(1, 80))
def test_chunks_cover_each_row_once_and_exceed_limit_by_at_most_one_row(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in iter_chunk_slices(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes and all(
        chunk and sum(chunk[:-1]) <= limit for chunk in chunks
    )
