"""NumPy helpers for ragged arrays: variable-length rows stored contiguously.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type = np.float64,
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (a sum by default). Empty rows yield zero."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result[nonempty_rows] = ufunc.reduceat(
        values, offsets[nonempty_rows], axis=0, dtype=dtype
    )
    return result


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, and their counts."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    starts = np.flatnonzero(mark_run_starts(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_blobs(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Wrap each row's bytes as one Arrow binary or string value, without copying."""
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * byte_width, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_blobs(
    blobs: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, treating nulls as empty."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    blobs = blobs.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = blobs.buffers()
    if not len(blobs) or data_buffer is None:
        return np.zeros(0, dtype), np.zeros(len(blobs) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_blobs``, but varint-encode counts: 7 data bits and a continuation bit per byte."""
    remaining = values.ravel()
    lengths = np.ones(len(remaining), np.int8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        lengths += remaining >= 1 << shift
    starts = lengths_to_offsets(lengths)
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        continued = np.flatnonzero(remaining > 127)
        encoded[positions] = remaining & 127
        encoded[positions[continued]] |= 128
        positions = positions[continued] + 1
        remaining = remaining[continued] >> 7
    return to_blobs(encoded, starts[offsets * int(np.prod(values.shape[1:]))])


def decode_varints(blobs: pa.Array) -> np.ndarray:
    encoded = from_blobs(blobs)[0]
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        continued = np.flatnonzero(encoded[positions - 1] >= 128)
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | encoded[positions] & 127
    return values


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffled because bytes of equal significance are similar."""
    byte_planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<i4").ravel()
