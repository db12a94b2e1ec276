"""Tests for the embedding range join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quayflow.llm import queries
from quayflow.llm.embedding_dedup import assign_cells, group_similar_vectors
from tests.llm.corpus import provided, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    find_connected_components,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows: list[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = np.zeros((len(rows), max(len(vector or []) for _, vector in rows)))
    for unit_vector, (_, vector) in zip(unit_vectors, rows):
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf:
            unit_vector[: len(vector)] = np.divide(vector, math.hypot(*vector))
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) | np.eye(
        len(rows), dtype=bool
    )
    results = []
    for component in find_connected_components(
        [tuple(np.flatnonzero(row)) for row in adjacency]
    ):
        component_id = min({rows[i][0] for i in component} - {None}, default=None)
        for i in component:
            is_kept = component_id is not None and rows[i][0] == component_id
            results.append((rows[i][0], adjacency[i].sum() - 1, component_id, is_kept))
    return results


@pytest.mark.parametrize(
    ("min_cosine", "cell", "tile"), [(0.95, 9_000, 9_000), (0.97, 40, 25)]
)
def test_groups_across_cells_with_duplicate_and_edge_case_vectors(
    spark, min_cosine, cell, tile
):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(400, 4)) * rng.uniform(0.1, 9, (400, 1))
    vectors = [
        *random_vectors.tolist(),
        *rng.normal(1, 0.05, (150, 4)).tolist(),
        *[[1.0, -2, 3, 0]] * 250,
    ]
    vectors += [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [math.inf, 1.0],
    ]
    vectors += [
        [1e300] * 4,
        [1e-300] * 4,
        [1.0, -2, 3],
        [1.0, -2, 3, -0.0],
        [1.0, 1, 1, 1, 0.1],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (rows[1][0], [0.0, 1]), (None, vectors[2]), (None, None)]
    input_df = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    result_df = group_similar_vectors(
        input_df, min_cosine, vectors_per_cell=cell, vectors_per_tile=tile
    )
    assert_same_rows(result_df, brute_force_dedup(rows, min_cosine))


def test_only_boundary_vectors_are_assigned_to_multiple_cells():
    angles = np.radians([0, 30, 42, 48, 60, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert assign_cells(points, np.eye(2), 0.2).to_pylist() == [
        [0],
        [0],
        [0],
        [1, 0],
        [1],
        [1],
    ]


@pytest.mark.parametrize("rows", [[], [(7, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    result_df = group_similar_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(result_df, [(vec_id, 0, vec_id, True) for vec_id, _ in rows])


def test_matches_brute_force_on_provided_embeddings(spark):
    expected = brute_force_dedup(provided("embeddings", "vec_id", "embedding"), 0.95)
    assert_same_rows(
        queries.near_duplicate_vectors(spark, get_data_dir("sf0.001")), expected
    )
