"""Pack many small integer records into a single row to reduce shuffle size.

One row per word would make the shuffle several times larger than the corpus. Instead, a task emits
one row per hash bucket, where each column is a binary blob (a "parcel") holding the values of all
records in that bucket. A column's blobs are built in one vectorized operation, so when buckets
outnumber a task's records, a single-record blob costs about the same as a plain row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_raw(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between consecutive offsets into blobs of raw bytes. Intended for hashes."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype("i4")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_raw(
    blobs: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all blobs, read as NumPy ``dtype``, and their offsets."""
    blobs = pa.chunked_array(blobs).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[blobs.offset :][: len(blobs) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``pack_raw``, but varint-encoded, for longs that are mostly small and non-negative.

    Each value is written as octal digits, one per nibble, with the top bit as a continuation flag.
    """
    indices = np.flatnonzero(values >> 3)
    unsigned = values.view(np.uint64)
    digit_counts = np.ones(len(values), np.int32)
    higher_digits = []
    while len(indices):
        digits = unsigned[indices] >> (3 * len(higher_digits) + 3)
        digit_counts[indices] += 1
        higher_digits.append((indices, digits.astype(np.uint8) & 7 | 8))
        indices = indices[digits > 7]

    # Pad blobs that have an odd digit count with a leading zero to keep them byte-aligned.
    is_odd = (
        np.diff(np.cumulative_sum(digit_counts, include_initial=True)[offsets]) % 2 == 1
    )
    digit_counts[offsets[:-1][is_odd]] += 1
    nibble_offsets = np.cumulative_sum(digit_counts, include_initial=True)
    nibbles = np.full(nibble_offsets[-1], 8, np.uint8)
    last_positions = nibble_offsets[1:] - 1
    nibbles[last_positions] = values.astype(np.uint8) & 7
    for place, (indices, digits) in enumerate(higher_digits, start=1):
        nibbles[last_positions[indices] - place] = digits
    return pack_raw(nibbles[::2] << 4 | nibbles[1::2], nibble_offsets[offsets] // 2)


def unpack_varints(blobs: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_varints`` into the original values and offsets."""
    data, offsets = unpack_raw(blobs, "u1")
    nibbles = np.column_stack([data >> 4, data & 15]).ravel()
    last_positions = np.flatnonzero(nibbles < 8)
    values = nibbles[last_positions].astype(np.int64)
    digit_counts = np.diff(last_positions, prepend=-1)
    indices = np.flatnonzero(digit_counts > 1)
    place = 1
    while len(indices):
        values[indices] |= (nibbles[last_positions[indices] - place] & 7).astype(
            np.int64
        ) << 3 * place
        place += 1
        indices = indices[digit_counts[indices] > place]
    return values, np.searchsorted(last_positions, 2 * offsets)


def delta_encode(values: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Delta-encode the values within each run, which turns sorted values into small ones."""
    steps = np.diff(values, prepend=0)
    steps[run_offsets[:-1]] = values[run_offsets[:-1]]
    return steps


def delta_decode(steps: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Restore the original values from the output of ``delta_encode``."""
    prefix_sums = np.cumulative_sum(steps, include_initial=True)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[run_offsets[:-1]], np.diff(run_offsets)
    )
