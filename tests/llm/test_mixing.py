"""Tests for source mixing: hand-computed targets and balanced, unbiased cube method sampling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quayflow.llm import cube, queries
from quayflow.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    provided,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir, make_df

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def collect_source_targets(spark, sizes: dict, weights) -> dict:
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    mixed_df = mix_sources(make_df(spark, rows, DOCUMENT_SCHEMA), weights)
    return dict(mixed_df.select("source", "target").collect())


@pytest.mark.parametrize("sizes", [range(1, 61), [7] * 60, [0] * 60, [9000] + [5] * 59])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(1)
    balancing_vars = np.column_stack([sizes, np.ones(60)])
    inclusion_probs = rng.uniform(0.05, 0.95, 60)
    samples = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(300)
        ]
    )
    assert (
        max(len(cube.find_undecided_units(sample)) for sample in samples)
        <= cube.LANDING_UNITS
    )
    assert np.allclose(samples @ balancing_vars, inclusion_probs @ balancing_vars)
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.11


def test_landing_phase_finds_exactly_balanced_sample():
    balancing_vars = np.array([[10.0, 1], [20, 1], [45, 1], [55, 1]])
    sample = cube.run_landing_phase(
        np.full(4, 0.5), balancing_vars, np.random.default_rng(1)
    )
    assert list(sample) in ([1, 0, 0, 1], [0, 1, 1, 0])


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order, the weights are B 5, a 2, b 1, é 5 and null 2. B is capped first, then a.
    sizes = {"a": 70, "B": 10, None: 500, "é": 420, "b": 500}
    expected = {"B": 30, "a": 210, "b": 157.5, "é": 787.5, None: 315}
    assert collect_source_targets(spark, sizes, [5, 2, 1]) == pytest.approx(expected)


def test_accepts_weights_as_dataframe(spark):
    weights_df = make_df(
        spark, [("a", 3), (None, 1), ("gone", 9)], "source string, weight int"
    )
    sizes = {"a": 40, None: 40, "unlisted": 20}
    assert collect_source_targets(spark, sizes, weights_df) == {
        "a": 75,
        None: 25,
        "unlisted": 0,
    }


def test_balances_skewed_source_across_multiple_levels(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "mild", None], [6, 2, 1], k=900)
    rows = [
        (doc_id, source, generate_text(rng, rng.randrange(80)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (1000 + doc_id, "mild", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        (1, "mild", "same id"),
        (None, "hot", "no id"),
        (2000, "silent", None),
    ]
    input_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = mix_sources(input_df, [5, 2, 1], documents_per_block=64)
    mixed_rows = mixed_df.collect()

    assert_same_rows([row[:3] for row in mixed_rows], rows)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 3
        for row in mixed_rows
    )
    for source in ("hot", "mild", None):
        source_rows = [row for row in mixed_rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=8
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=3
        )
    assert explode_copies(mixed_df).count() == sum(row.copies for row in mixed_rows)
    assert_same_rows(
        mix_sources(input_df.repartition(5), [5, 2, 1], documents_per_block=64),
        mixed_rows,
    )


def test_handles_empty_input(spark):
    assert mix_sources(make_df(spark, [], DOCUMENT_SCHEMA), [1]).isEmpty()


def test_mix_of_provided_documents_approximates_source_targets(spark):
    source_by_doc_id = dict(provided("documents", "doc_id", "source", scale="sf0.01"))
    mixed_rows = queries.source_mix(spark, get_data_dir("sf0.01")).collect()
    sampled_sizes = Counter()
    targets = {source_by_doc_id[row.doc_id]: row.target for row in mixed_rows}
    for row in mixed_rows:
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mixed_rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
