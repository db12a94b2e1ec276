"""Tests for sharding: balanced byte sizes, contiguous slots and no Python UDFs in the plan."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest

from quayflow.llm import queries
from quayflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_dir, get_physical_plan


def assert_balanced_and_contiguous(
    rows: list, num_shards: int, tolerance: float
) -> None:
    mean_bytes = sum(row.size for row in rows) / num_shards
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_bytes) <= max(
            mean_bytes / 64, tolerance
        )


def test_only_hot_key_is_split_across_shards(spark):
    rng = random.Random(1)
    hot_text = generate_text(rng, 10)
    texts = [generate_text(rng, rng.randrange(2, 20)) for _ in range(3_000)] * 2 + [
        hot_text
    ] * 3_000
    input_df = documents(spark, enumerate(texts))
    actual = assign_shards(input_df, 8).collect()
    assert_balanced_and_contiguous(actual, 8, tolerance=0)
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert_same_rows(assign_shards(input_df.repartition(7), 8), actual)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(3, "one")] * 5,
        (3, "two"),
    ]
    sharded_df = assign_shards(with_clashing_columns(documents(spark, rows)), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(stored_rows, 3, tolerance=30_001)
    assert_same_rows(
        [(row.doc_id, row.text, row.size, row.key) for row in stored_rows],
        [
            (doc_id, text, len((text or "").encode()) + 1, "mine")
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_documents_than_shards(spark, count):
    actual = assign_shards(
        documents(spark, [(doc_id, "same") for doc_id in range(count)]), 16
    ).collect()
    assert len({row.shard for row in actual}) == len(actual) == count


def test_provided_documents(spark):
    sharded_df = queries.document_shards(spark, get_data_dir("sf0.1"))
    actual = sharded_df.collect()
    assert_balanced_and_contiguous(
        actual, 16, tolerance=max(row.size for row in actual)
    )
    rows = provided("documents", "doc_id", "text", scale="sf0.1")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
