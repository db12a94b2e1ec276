"""Input preprocessing for the network: tokenization, character n-grams and sliding windows."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayflow.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from quayflow.llm.words import WHITE_SPACE, split_words

WINDOW_WORDS = 64
STRIDE_WORDS = 48
NGRAM_SIZES = (4, 5)

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``numbers`` holds word ids that index into ``distinct``."""

    distinct: pa.LargeStringArray
    numbers: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Select the texts at ``indices``, keeping the same vocabulary."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        word_ids = self.numbers[concat_ranges(self.offsets[indices], lengths)]
        return TokenizedTexts(self.distinct, word_ids, lengths_to_offsets(lengths))


class Windows(NamedTuple):
    """Word ids of shape (position, window), right-padded with -1, and per-text window offsets."""

    numbers: np.ndarray
    offsets: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them into words on ASCII whitespace and punctuation."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    return TokenizedTexts(*words.numbered(), words.offsets)


def build_sliding_windows(texts: TokenizedTexts) -> Windows:
    """Build overlapping windows that cover every word. Texts without words have no windows."""
    lengths = np.diff(texts.offsets)
    num_extra_windows = -(-np.maximum(lengths - WINDOW_WORDS, 0) // STRIDE_WORDS)
    offsets = lengths_to_offsets(np.where(lengths > 0, 1 + num_extra_windows, 0))
    text_indices = offsets_to_parent_indices(offsets)
    starts = texts.offsets[text_indices] + STRIDE_WORDS * (
        np.arange(len(text_indices)) - offsets[text_indices]
    )
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    in_bounds = positions < texts.offsets[text_indices + 1]
    return Windows(
        np.where(in_bounds, texts.numbers.take(positions, mode="clip"), -1), offsets
    )


def hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each character n-gram. Spaces mark both word boundaries."""
    joined_words = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    word_indices = offsets_to_parent_indices(offsets).astype(np.int32)
    remaining_chars = offsets[word_indices + 1] + 1 - np.arange(len(word_indices))

    hashes = np.empty((len(word_indices), len(NGRAM_SIZES)), np.uint64)
    rolling_hashes = np.zeros(len(word_indices), np.uint64)
    padded = np.pad(code_points, (0, max(NGRAM_SIZES)))
    for size in range(1, max(NGRAM_SIZES) + 1):
        rolling_hashes = (
            rolling_hashes + padded[size - 1 :][: len(word_indices)]
        ) * _NGRAM_HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            hashes[:, NGRAM_SIZES.index(size)] = rolling_hashes
    in_bounds = remaining_chars[:, None] >= NGRAM_SIZES
    return (
        hashes[in_bounds],
        np.broadcast_to(word_indices[:, None], in_bounds.shape)[in_bounds],
    )
