"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayflow.llm import queries
from quayflow.llm.ball_tree import HIGHEST_SCORE, LOWEST_SCORE, BallTree, TopK
from quayflow.llm.search import top_inner_products
from tests.llm.corpus import provided, with_clashing_columns
from tests.support import assert_same_rows, get_data_dir, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], query_modulus: int, k: int) -> list[tuple]:
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None:
            if all(value is not None and math.isfinite(value) for value in vector):
                quantized = [math.floor(1024 * value) for value in vector]
                vectors[vec_id] = max(vectors.get(vec_id, quantized), quantized)

    def inner_product(left_id: int, right_id: int) -> int:
        exact = sum(a * b for a, b in zip(vectors[left_id], vectors[right_id]))
        return max(min(exact, HIGHEST_SCORE), LOWEST_SCORE)

    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_modulus == 0):
        ranked = sorted(
            (-inner_product(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return results


def test_ball_tree_prunes_with_clustered_data_and_shared_lower_bounds():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(rng.normal(0, 900, (20, 8)).repeat(200, axis=0), 9))
    query_vectors = vectors[::400]
    no_exclusions = np.zeros((2, 10), int)
    tree = BallTree(vectors, leaf_size=16)
    top_k = TopK(np.full(10, LOWEST_SCORE), 5)
    tree.search(query_vectors, top_k, no_exclusions)
    assert np.array_equal(
        top_k.rows, np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :5]
    )
    baseline_products = tree.products_computed
    assert baseline_products < 0.3 * len(query_vectors) * len(vectors)

    seeded_top_k = TopK(top_k.floors, 5)
    tree.search(query_vectors, seeded_top_k, no_exclusions)
    assert (
        np.array_equal(seeded_top_k.rows, top_k.rows)
        and tree.products_computed < 2 * baseline_products
    )


@pytest.mark.parametrize("shard_size", [20, 10_000])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, shard_size):
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.integers(-3, 4, (300, 4)) / 3).tolist(),
        *[[1.0, 1.0, 0.5, -1.0]] * 150,
    ]
    edge_cases = [None, [], [0.0] * 4, [1.0, None], [math.nan], [math.inf]]
    edge_cases += [[-1e30], [1e13, 1.0], [0.1] * 6]
    rows = [*enumerate(vectors), *zip(range(1000, 2000, 10), edge_cases)]
    rows += [(None, [9.0] * 4), (10, vectors[10]), (20, [5.0, 0.0])]
    input_df = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    queries_df = input_df.filter(F.col("vec_id") % 10 == 0)
    actual_df = top_inner_products(
        queries_df, input_df, 7, vectors_per_shard=shard_size, queries_per_block=30
    )
    assert_same_rows(actual_df, brute_force_top_k(rows, 10, 7))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    rows = [(vec_id, [vec_id - 0.5]) for vec_id in range(count)]
    input_df = make_df(spark, rows, VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(input_df, input_df), brute_force_top_k(rows, 1, 10)
    )


def test_provided_embeddings(spark):
    expected = brute_force_top_k(
        provided("embeddings", "vec_id", "embedding", scale="sf0.1"), 100, 10
    )
    assert_same_rows(queries.best_matches(spark, get_data_dir("sf0.1")), expected)
