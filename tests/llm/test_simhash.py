"""Tests for SimHash clustering against reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from quayflow.llm import queries
from quayflow.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    find_connected_components,
    get_physical_plan,
)


def compute_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_simhash(text) for _, text in rows]
    indices = range(len(rows))
    edges = [
        (a, b)
        for a in indices
        for b in indices
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min({rows[j][0] for j in cluster} - {None}, default=None),
        )
        for cluster in find_connected_components(edges)
        for i in cluster
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    near_duplicates = [generate_text(rng, 600)]
    for _ in range(40):
        near_duplicates.append(f"{near_duplicates[-1]} {generate_text(rng, 3)}")
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        *near_duplicates,
        *[generate_text(rng, 30)] * 30,
    ]
    base_rows = list(zip(rng.sample(range(500), len(texts)), texts))
    return [*base_rows, *base_rows[:9], (None, texts[-1]), (None, "a text of its own")]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_grid_join_finds_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))}
    for _ in range(400):
        flipped_bits = rng.sample(
            [*range(8), *range(28, 34), *range(56, 64)], rng.randrange(1, 4)
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = sorted((value + 2**63) % 2**64 - 2**63 for value in fingerprints)
    pairs = combinations(signed, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert_same_rows(
        find_hamming_pairs(make_df(spark, zip(signed), "bits long"), distance), expected
    )


def test_grid_join_does_not_broadcast_fingerprints(spark):
    pairs_df = find_hamming_pairs(spark.range(16), 2)
    assert len(pairs_df.collect()) == 16 * (4 + 6) // 2
    assert "Broadcast" not in get_physical_plan(pairs_df)


def test_handles_edge_cases_transitive_matches_and_large_duplicate_cluster(spark, rows):
    actual = group_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in actual],
        brute_force_clusters(rows),
    )


def test_keeps_one_row_per_cluster(spark, rows):
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    cluster_ids = {cluster_id for _, _, cluster_id in brute_force_clusters(rows)}
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(doc_id, dict(rows)[doc_id]) for doc_id in cluster_ids],
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_provided_documents(spark):
    expected = brute_force_clusters(provided("documents", "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicate_documents(spark, get_data_dir("sf0.001")),
        [(doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected],
    )
