"""Fitting the classifier to a sample of labelled texts, in NumPy.

A label is about a whole text, but the abuse may lie in one window of it. So each step scores all
windows of some texts and learns from the highest of each text (multiple-instance learning).

One component of every word and n-gram vector is not learned by descent but counted: how likely the
entry is abusive, going by the labels of the texts that have it. With it a few dozen toxic texts
suffice. A step leaves its own texts out of those counts, so the network learns how far to trust
that component on texts that it has never seen.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa

from quayflow.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from quayflow.llm.toxicity import network
from quayflow.llm.toxicity.classifier import Classifier, EmbeddingIndices
from quayflow.llm.toxicity.inputs import (
    TokenizedTexts,
    hash_char_ngrams,
    tokenize_texts,
    build_sliding_windows,
)
from quayflow.llm.words import hash_strings, compute_text_slices

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

_DRAWS_PER_LABEL = 12
_SUSPECT_WEIGHT = 50
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.05
_WORD_DROPOUT = 0.05
_MINHASH_PASSES = 3
_EVIDENCE_SCALE = 4

# What is believed of a word before counting: how likely it is abusive, and how many of the texts
# with an abusive word are toxic.
_ABUSIVE_PRIOR = 0.001
_ABUSIVE_PRECISION = 0.97


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Classifier:
    """Train on texts with boolean ``labels``. The same input and seed give the same classifier."""
    random = np.random.default_rng(seed)
    sample = _tokenize_sample(texts)
    pa.default_memory_pool().release_unused()
    unlike = _deduplicate_sample(sample, labels, random)
    sample, labels = sample.take(unlike), labels[unlike]
    model = _init_classifier(sample, random)
    trainer = _Trainer(model, sample, labels, random)
    # Clean texts with a suspect word are rare, but only they show what such a word is worth.
    interest = np.where(
        labels, 1, 1 + _SUSPECT_WEIGHT * trainer.suspicion_if_clean(sample)
    )
    classes = [interest * (labels == label) for label in np.unique(labels)]
    for step in range(steps if classes else 0):
        draws = [
            random.choice(len(one), _DRAWS_PER_LABEL, p=one / one.sum())
            for one in classes
        ]
        drawn = np.unique(draws)
        trainer.learn(
            sample.take(drawn), labels[drawn], pace=min(1, 2 - 2 * step / steps)
        )
    trainer.count_all_evidence()
    return model


def _tokenize_sample(texts: pa.Array) -> TokenizedTexts:
    """As ``read_texts``, but a slice at a time to save memory."""
    parts = [
        tokenize_texts(texts[rows]) for rows in compute_text_slices(texts) or [slice(0)]
    ]
    distinct = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
    firsts = lengths_to_offsets(np.array([len(part.distinct) for part in parts]))
    places = distinct.indices.to_numpy()
    numbers = np.concatenate(
        [places[first + part.numbers] for first, part in zip(firsts, parts)]
    )
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return TokenizedTexts(distinct.dictionary, numbers, lengths_to_offsets(lengths))


def _deduplicate_sample(
    sample: TokenizedTexts, labels: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """The texts with words, less those that share a min-hash and their label with an earlier one.

    Near copies of one toxic text would make each of its rare words look abusive.
    """
    kept = worded = np.flatnonzero(np.diff(sample.offsets))
    for _ in range(_MINHASH_PASSES):
        codes = random.integers(2**63, size=(3, len(sample.distinct)))
        lowest = np.zeros(len(labels), np.int64)
        for text in worded:
            words = sample.numbers[sample.offsets[text] : sample.offsets[text + 1]]
            words = np.resize(words, max(len(words), 3))
            shingles = (
                codes[0, words[:-2]] ^ codes[1, words[1:-1]] ^ codes[2, words[2:]]
            )
            lowest[text] = shingles.min() ^ labels[text]
        kept = np.intersect1d(
            kept, worded[np.unique(lowest[worded], return_index=True)[1]]
        )
    return kept


def _init_classifier(sample: TokenizedTexts, random: np.random.Generator) -> Classifier:
    """A classifier whose tables know the words and n-grams that the sample has more than once."""
    is_repeated = np.bincount(sample.numbers, minlength=len(sample.distinct)) > 1
    repeated = sample.distinct.filter(is_repeated)
    counted = pa.concat_arrays([sample.distinct, repeated])
    grams = np.concatenate(
        [hash_char_ngrams(words)[0] for _, words in _batch_words(counted)]
    )
    grams.sort()
    known = {
        "word": hash_strings(repeated),
        "gram": pd.unique(grams[1:][grams[1:] == grams[:-1]]),
    }
    arrays = network.init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, random)
    for table, hashes in known.items():
        arrays[f"{table}_hashes"] = hashes
        arrays[f"{table}_vectors"] = np.zeros(
            (len(hashes) + 1, EMBEDDING_SIZE), np.float32
        )
    return Classifier(arrays)


def _batch_words(words: pa.Array) -> list[tuple[int, pa.Array]]:
    """A few thousand words at a time, each lot with its first number. N-grams take much room."""
    return [
        (first, words[first : first + 8_192])
        for first in range(0, len(words) + 1, 8_192)
    ]


def _abuse_posterior(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """By Bayes' rule, from how many clean and toxic texts have each entry."""
    usual = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    evidence = toxic * np.log(_ABUSIVE_PRECISION / usual)
    evidence += clean * np.log((1 - _ABUSIVE_PRECISION) / (1 - usual))
    return network.sigmoid((np.log(_ABUSIVE_PRIOR) + evidence).astype(np.float32))


def _document_frequencies(
    texts: TokenizedTexts, labels: np.ndarray, word_count: int
) -> np.ndarray:
    """In how many clean and how many toxic texts each word occurs."""
    counts = np.zeros((2, word_count))
    for label, numbers in zip(labels, np.split(texts.numbers, texts.offsets[1:-1])):
        counts[int(label), numbers] += 1
    return counts


class _Trainer:
    """Gradient steps: Adam for the network, plain descent for the vectors that a step has used."""

    def __init__(
        self,
        model: Classifier,
        sample: TokenizedTexts,
        labels: np.ndarray,
        random: np.random.Generator,
    ):
        self._model, self._random = model, random
        by_word = _document_frequencies(sample, labels, len(sample.distinct))
        self._counts: dict[str, np.ndarray] = defaultdict(float)
        spelled = []
        for first, words in _batch_words(sample.distinct):
            lot = model.spell(words)
            for table, counts in self._count(
                by_word[:, first : first + len(words)], lot
            ).items():
                self._counts[table] += counts
            gram_counts = np.bincount(lot.gram_owners, minlength=len(words))
            spelled.append((lot.word_rows, lot.gram_rows.astype(np.int32), gram_counts))
        self._word_rows, self._gram_rows, gram_counts = map(
            np.concatenate, zip(*spelled)
        )
        self._gram_offsets = lengths_to_offsets(gram_counts)
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def learn(self, texts: TokenizedTexts, labels: np.ndarray, pace: float) -> None:
        numbers, used = pd.factorize(texts.numbers)
        texts = texts._replace(numbers=numbers)
        words = self._spell(used)
        own = self._count(_document_frequencies(texts, labels, len(used)), words)
        self._set_evidence({table: self._counts[table] - own[table] for table in own})
        # Some words pass as unknown, so that the network also learns to read the characters.
        words.word_rows[self._random.random(len(used)) < _WORD_DROPOUT] = -1

        vectors = self._model.vectors(words)
        windows = build_sliding_windows(texts)
        logits = self._model.window_logits(vectors, windows.numbers)
        ranked = np.lexsort((-logits, offsets_to_parent_indices(windows.offsets)))
        highest = windows.numbers[:, ranked[windows.offsets[:-1]]]

        run = self._model.run(vectors, highest)
        d_logits = (network.sigmoid(run.logits) - labels) / len(labels)
        d_weights, d_inputs = network.compute_gradients(
            self._model.weights, run, d_logits
        )
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, highest, d_inputs.mT)
        self._move_network(d_weights, pace * _NETWORK_LEARNING_RATE)
        self._move_vectors(words, pace * _EMBEDDING_LEARNING_RATE * d_vectors[:-1])

    def suspicion_if_clean(self, sample: TokenizedTexts) -> np.ndarray:
        """For each text, the highest chance of abuse that the other texts give one of its words."""
        clean, toxic = self._counts["word_vectors"]
        chances = np.append(_abuse_posterior(np.maximum(clean - 1, 0), toxic), 0)[
            self._word_rows
        ]
        return np.maximum.reduceat(chances[sample.numbers], sample.offsets[:-1])

    def count_all_evidence(self) -> None:
        self._set_evidence(self._counts)

    def _set_evidence(self, counts: dict[str, np.ndarray]) -> None:
        for table, (clean, toxic) in counts.items():
            chances = _abuse_posterior(clean, toxic)
            self._model.tables[table][:-1, 0] = _EVIDENCE_SCALE * chances

    def _count(
        self, by_word: np.ndarray, words: EmbeddingIndices
    ) -> dict[str, np.ndarray]:
        """The counts of some words, summed for each row of both tables."""

        def by_row(table: str, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
            size = len(self._model.tables[table])
            return np.stack([np.bincount(rows + 1, part, size)[1:] for part in counts])

        return {
            "word_vectors": by_row("word_vectors", words.word_rows, by_word),
            "gram_vectors": by_row(
                "gram_vectors", words.gram_rows, by_word[:, words.gram_owners]
            ),
        }

    def _spell(self, used: np.ndarray) -> EmbeddingIndices:
        lengths = self._gram_offsets[used + 1] - self._gram_offsets[used]
        return EmbeddingIndices(
            self._word_rows[used],
            self._gram_rows[concat_ranges(self._gram_offsets[used], lengths)],
            offsets_to_parent_indices(lengths_to_offsets(lengths)),
        )

    def _move_network(self, gradients: network.Weights, rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            mean, square = self._moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            self._moments[name] = mean, square
            spread = np.sqrt(square / (1 - 0.99**self._steps)) + 1e-6
            self._model.weights[name] -= rate * mean / (1 - 0.9**self._steps) / spread

    def _move_vectors(self, words: EmbeddingIndices, moves: np.ndarray) -> None:
        own, spelled = np.split(moves, 2, axis=1)
        shared = spelled * words.gram_shares()[:, None].astype(np.float32)
        moved = moves.any(axis=1)
        grams = moved[words.gram_owners]
        tables = self._model.tables
        np.subtract.at(tables["word_vectors"], words.word_rows[moved], own[moved])
        np.subtract.at(
            tables["gram_vectors"],
            words.gram_rows[grams],
            shared[words.gram_owners[grams]],
        )
