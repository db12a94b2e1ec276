"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.llm.arrays import lengths_to_offsets, find_run_offsets

WHITE_SPACE = b" \t\n\v\f\r"

# The text that a task works on at a time. Its arrays take some fifty times as much memory.
SLICE_BYTES = 2**20


class Words(NamedTuple):
    """The words of some texts, as byte ranges from ``starts`` to ``ends`` in their UTF-8 ``data``.

    Text i has the bytes from ``text_offsets[i]`` and the words from ``offsets[i]``, each up to
    those of the next text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    strings: pa.LargeStringArray

    def numbered(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The distinct words, and each word's place among them."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, numbers = self.numbered()
        return hash_strings(distinct)[numbers]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """The longest runs of characters that are not ASCII ``separators``; a null text has none."""
    data, text_offsets = to_utf8_buffer(texts)
    is_letter = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_letter), bool)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    strings = from_utf8_buffer(data[in_word], lengths_to_offsets(ends - starts))
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets), strings
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts, end to end, and their offsets. A null text counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The strings between these offsets of UTF-8 bytes."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def compute_text_slices(texts: pa.Array) -> list[slice]:
    """Cut a column into runs of whole texts of about ``SLICE_BYTES``, or one longer text."""
    # Workers outlive their tasks, and Arrow would hold on to all that earlier batches needed.
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    return [
        slice(first, last)
        for first, last in pairwise(find_run_offsets(ends // SLICE_BYTES))
    ]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is of bounded size."""
    return (
        batch[rows] for batch in batches for rows in compute_text_slices(batch["text"])
    )


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for a null text."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(split_words(texts[rows]).offsets)
            for rows in compute_text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text)
