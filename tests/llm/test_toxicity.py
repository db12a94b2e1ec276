"""Tests for the recurrent toxicity classifier: gradients, windowing and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quayflow.llm import queries
from quayflow.llm.toxicity import (
    drop_toxic,
    inputs,
    network,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
)
from tests.support import get_data_dir, make_df

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used only for testing.
INSULTS = ["blargface", "snorkhead", "grumplord"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 90), 300) for _ in range(300)]
    texts[::4] = [
        f"{text} {rng.choice(INSULTS)} {generate_text(rng, 9, 300)}"
        for text in texts[::4]
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (1, texts[1]), (None, "no id")]
    labels = [(doc_id, int(doc_id % 4 == 0 and doc_id < 300)) for doc_id in range(320)]
    return documents(spark, rows), make_df(
        spark, [*labels, (0, 1), (2, None), (None, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return train_toxicity(*examples, steps=60)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = network.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    windows = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    forward_pass = network.forward(weights, windows, mask)
    weight_grads, input_grads = network.compute_gradients(
        weights, forward_pass, logit_grads
    )

    for values, gradient in [
        (windows, input_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            logit_delta = (
                network.forward(weights, windows, mask).logits - forward_pass.logits
            )
            values[index] -= 1e-6
            assert logit_delta @ logit_grads / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("length", [1, 63, 64, 65, 112, 113, 1000])
def test_windows_overlap_and_cover_every_word(length):
    text = " ".join(f"w{i}" for i in range(length))
    windows = inputs.build_sliding_windows(
        inputs.tokenize_texts(pa.array([None, text, "?!"]))
    )
    assert set(windows.numbers.ravel()) - {-1} == set(range(length))
    assert np.array_equal(
        windows.numbers[inputs.STRIDE_WORDS :, :-1], windows.numbers[:16, 1:]
    )
    assert windows.offsets[1] == 0 and windows.offsets[2] == windows.offsets[3]


def test_detects_single_insult_anywhere_in_long_text(classifier):
    clean_words = generate_text(random.Random(2), 30_000, 300).split()
    texts = [
        " ".join([*clean_words[:i], "SnorkHead!", *clean_words[i:]])
        for i in (0, 14_999, 30_000)
    ]
    *toxic_scores, clean_score = classifier.scores(
        pa.array([*texts, " ".join(clean_words)])
    )
    assert min(toxic_scores) >= 0.7 > clean_score


def test_character_features_generalize_to_unseen_word_form(classifier):
    plural_score, harmless_score = classifier.scores(
        pa.array(["w1 w2 blargfaces w3", "w1 w2 flowerpots w3"])
    )
    assert plural_score > harmless_score + 0.1


def test_handles_edge_cases_and_column_name_collisions(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1 w2"),
        (9, "w1 grumplord w2"),
        (9, "w1 grumplord w2"),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    scored_rows = score_toxicity(input_df, classifier).collect()
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0]
    assert [row.predicted for row in scored_rows] == [0] * 9 + [1, 1]
    assert drop_toxic(input_df, classifier).collect() == input_df.collect()[:9]


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    limits = {"texts_per_label": 9, "bytes_per_label": 600, "steps": 2}
    model, repartitioned_model = (
        train_toxicity(df, labels_df, **limits)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert 0 < len(model.tables["word_hashes"]) < 100
    assert all(
        np.array_equal(model.weights[name], repartitioned_model.weights[name])
        for name in model.weights
    )


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_df, untrained_model).isEmpty()
    assert list(untrained_model.scores(pa.array(["some words", None]))) == [0.5, 0]


def test_accuracy_on_held_out_documents(spark):
    scores_df = queries.toxicity_scores(spark, get_data_dir("sf0.1"))
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = provided("labels", "doc_id", "toxic", scale="sf0.1")
    held_out = [
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.85
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) < 0.02
