"""Tests for Stupid Backoff n-gram scoring against a recursive reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from quayflow.llm import queries
from quayflow.llm.ngram_scores import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
    split_words,
)
from tests.support import get_data_dir


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tuple(split_words(text and text.lower()))
    spans = [
        (end - size, end)
        for end in range(1, len(words) + 1)
        for size in range(order + 1)
    ]
    return Counter(words[start:end] for start, end in spans if start >= 0)


def brute_force_scores(
    rows: list[tuple], corpus: list[tuple] | None, order: int
) -> list[tuple]:
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, held_out: Counter) -> tuple[float, int]:
        count = counts[ngram] - held_out[ngram]
        context_count = counts[ngram[:-1]] - held_out[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1), min(count, 1)
        if count:
            return count / context_count, len(ngram)
        backoff_score, matched_order = score_ngram(ngram[1:], held_out)
        return 0.4 * backoff_score, matched_order

    results = []
    for doc_id, text in rows:
        words = tuple(split_words(text and text.lower()))
        held_out = count_ngrams(text if corpus is None else None, order)
        scores = [
            score_ngram(words[max(end - order, 0) : end], held_out)
            for end in range(1, len(words) + 1)
        ]
        match_counts = [
            sum(size == matched_order for _, matched_order in scores)
            for size in range(order + 1)
        ]
        results.append(
            (
                doc_id,
                len(words),
                sum(math.log(score) for score, _ in scores),
                match_counts,
            )
        )
    return results


def assert_same_scores(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:2])) for rows in (actual, expected)
    )
    assert [(*row[:2], row[3]) for row in actual] == [
        (*row[:2], row[3]) for row in expected
    ]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(50), 25) for _ in range(80)]
        + ["w1 " * 9_000]
    )
    return [*enumerate(texts), (20, texts[20]), (21, "W1 w2"), (None, "w1 w2 w3")]


def test_matches_hand_computed_scores(spark):
    corpus_df = documents(spark, [(1, "a b c"), (2, "a b d b")])
    (row,) = score_documents(documents(spark, [(9, "A b c b z")]), corpus_df).collect()
    expected_scores = [3 / 8, 2 / 2, 1 / 2, 0.16 * 4 / 8, 0.16 * 1 / 8]
    assert row.n_matched == [1, 2, 1, 1]
    assert row.perplexity == pytest.approx(math.prod(expected_scores) ** -0.2)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**20), (3, 4_000), (5, 2**20)])
def test_uses_leave_one_out_scoring_by_default(spark, rows, order, block_bytes):
    input_df = with_clashing_columns(documents(spark, rows))
    actual = score_documents(input_df, order=order, block_bytes=block_bytes).collect()
    assert_same_scores(actual, brute_force_scores(rows, None, order))
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)


@pytest.mark.parametrize("corpus_rows", [0, 50])
def test_scores_against_separate_corpus(spark, rows, corpus_rows):
    corpus = rows[:corpus_rows]
    result_df = score_documents(
        documents(spark, rows), documents(spark, corpus), block_bytes=9_000
    )
    assert_same_scores(result_df.collect(), brute_force_scores(rows, corpus, 3))


@pytest.mark.parametrize("few", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_or_single_document_input(spark, few):
    assert_same_scores(
        score_documents(documents(spark, few)).collect(),
        brute_force_scores(few, None, 3),
    )


def test_matches_brute_force_on_provided_documents(spark):
    scores = queries.language_model_scores(spark, get_data_dir("sf0.001")).collect()
    expected = brute_force_scores(provided("documents", "doc_id", "text"), None, 3)
    assert_same_scores([(*row[:3], list(row[4:])) for row in scores], expected)
