"""A trained toxicity classifier: word and n-gram embeddings feeding the recurrent network."""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quayflow.llm.toxicity import network
from quayflow.llm.toxicity.inputs import (
    hash_char_ngrams,
    tokenize_texts,
    build_sliding_windows,
)
from quayflow.llm.words import hash_strings, compute_text_slices

_TABLES = ("word_hashes", "word_vectors", "gram_hashes", "gram_vectors")
_WINDOWS_PER_BATCH = 256


class EmbeddingIndices(NamedTuple):
    """Row indices of words and their n-grams in the corresponding embedding tables.

    Index -1, the last row, is the out-of-vocabulary embedding.
    """

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_owners: np.ndarray

    def gram_shares(self) -> np.ndarray:
        """Return the per-word weight used to average its n-gram embeddings."""
        return 1 / np.maximum(
            np.bincount(self.gram_owners, minlength=len(self.word_rows)), 1
        )


class Classifier:
    """Scores texts. Each embedding table has one row per hash, plus an out-of-vocabulary row."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.tables = {name: arrays[name] for name in _TABLES}
        self.weights = {
            name: values for name, values in arrays.items() if name not in _TABLES
        }
        self._words = pd.Index(arrays["word_hashes"])
        self._grams = pd.Index(arrays["gram_hashes"])

    def to_bytes(self) -> bytes:
        """Serialize the classifier as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **self.tables, **self.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Classifier:
        return cls(dict(np.load(io.BytesIO(archive))))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, from 0 to 1. Texts without words score 0."""
        scores = np.zeros(len(texts))
        for rows in compute_text_slices(texts):
            words = tokenize_texts(texts[rows])
            windows = build_sliding_windows(words)
            logits = self.window_logits(
                self.vectors(self.spell(words.distinct)), windows.numbers
            )
            nonempty_indices = np.flatnonzero(np.diff(windows.offsets))
            max_logits = np.maximum.reduceat(logits, windows.offsets[nonempty_indices])
            scores[rows][nonempty_indices] = network.sigmoid(max_logits)
        return scores

    def spell(self, words: pa.LargeStringArray) -> EmbeddingIndices:
        ngram_hashes, word_indices = hash_char_ngrams(words)
        word_rows = self._words.get_indexer(hash_strings(words))
        return EmbeddingIndices(
            word_rows, self._grams.get_indexer(ngram_hashes), word_indices
        )

    def vectors(self, indices: EmbeddingIndices) -> np.ndarray:
        """Concatenate word embeddings with mean n-gram embeddings and append a zero padding row."""
        num_words = len(indices.word_rows)
        ngram_embeddings = self.tables["gram_vectors"].take(indices.gram_rows, axis=0)
        sums = np.column_stack(
            [
                np.bincount(indices.gram_owners, feature, num_words)
                for feature in ngram_embeddings.T
            ]
        )
        word_embeddings = self.tables["word_vectors"].take(indices.word_rows, axis=0)
        embeddings = np.hstack(
            [word_embeddings, sums * indices.gram_shares()[:, None]], dtype=np.float32
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))

    def run(self, embeddings: np.ndarray, windows: np.ndarray) -> network.ForwardPass:
        """Run a forward pass over windows of word ids, which index into ``embeddings``."""
        return network.forward(
            self.weights, embeddings.take(windows, axis=0).mT, windows >= 0
        )

    def window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch_slice] = self.run(embeddings, windows[:, batch_slice]).logits
        return logits
