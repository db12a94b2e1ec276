"""Tests for corpus queries against brute-force reference SQL, on provided and edge-case data."""

from __future__ import annotations

import random
from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayflow.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import get_data_dir

STATEMENTS = {
    queries.language_model_scores: statements.LANGUAGE_MODEL_SCORES,
    queries.repeated_passages: statements.REPEATED_PASSAGES,
    queries.best_matches: statements.BEST_MATCHES,
    queries.near_duplicate_vectors: statements.NEAR_DUPLICATE_VECTORS,
}


@pytest.fixture(scope="module", params=["provided", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "provided":
        return get_data_dir("sf0.001")
    rng = random.Random(1)
    edge_case_dir = tmp_path_factory.mktemp("odd")
    texts = 2 * EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(60), 2) for _ in range(60)
    ]
    arc_vectors = [[np.cos(angle), np.sin(angle), 0] for angle in np.arange(0, 3, 0.25)]
    vectors = 2 * [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [nan, 1, 1],
        [inf, 0, 0],
        [3],
        [0, 0, -1],
    ]
    vectors = pa.array(vectors + arc_vectors, pa.list_(pa.float32()))
    tables = {
        "documents": {"doc_id": np.arange(len(texts))[::-1] - 9, "text": texts},
        "embeddings": {
            "vec_id": 50 * np.arange(len(vectors)) - 100,
            "embedding": vectors,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), edge_case_dir / f"{name}.parquet")
    return str(edge_case_dir)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(STATEMENTS[query]))
    actual = query(spark, folder).toArrow()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names[:2]]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        expected_values = expected_col.to_pylist()
        is_float = pa.types.is_floating(expected_col.type)
        assert expected_values and actual_col.to_pylist() == (
            pytest.approx(expected_values) if is_float else expected_values
        )
