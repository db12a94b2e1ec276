"""Tests for repeated passage removal against a brute-force index of all sliding windows."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from quayflow.llm import queries
from quayflow.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, word count, removed word count, removed intervals and remaining text."""

    def build_windows(doc_id: int | None, words: list[str]) -> list[tuple]:
        starts = range(0 if doc_id is None else len(words) - window_size + 1)
        return [tuple(words[start : start + window_size]) for start in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in build_windows(doc_id, split_words(text)):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(build_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        intervals = tuple((run[0], run[-1] + 1) for run in runs)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), intervals, remaining_text))
    return results


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", "x\na b c\n\ny", " a b c x\n", "x\ty a\nb  c\n", " a b c "]
    texts += ["A b c q q q q", None]
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), window_words=3
    )
    actual = [row.text for row in deduped_df.orderBy("doc_id").collect()]
    assert actual == ["a b c", "x\ny", " x\n", "x\ty", " ", "A b c q q q q", None]


@pytest.mark.parametrize(("size", "ids_repeat"), [(1, False), (4, False), (4, True)])
def test_handles_edge_cases_and_high_frequency_passage(spark, size, ids_repeat):
    rng = random.Random(size)
    texts = [generate_text(rng, rng.randrange(40), 9) for _ in range(150)]
    texts[::3] = [
        f"{text} the very same six word passage {generate_text(rng, 3)}"
        for text in texts[::3]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "la " * 5_000, "la " * 20_000]
    rows = list(
        zip(
            [-(2**63), 2**63 - 1, None, *rng.sample(range(-500, 500), len(texts))],
            texts,
        )
    )
    if ids_repeat:
        rows += [rows[9], rows[9], (rows[10][0], texts[11]), (rows[11][0], texts[30])]
    input_df = with_clashing_columns(documents(spark, rows).repartition(4))
    deduped_rows = remove_repeated_passages(
        input_df, window_words=size, bucket_bytes=400
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(row.removed),
            " ".join(split_words(row.text)),
        )
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, size))
    assert {(row.starts, row.cut, row["dotted.name"]) for row in deduped_rows} == {
        ("mine",) * 3
    }


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_provided_documents(spark):
    expected = brute_force_dedup(
        provided("documents", "doc_id", "text", scale="sf0.01"), 13
    )
    assert_same_rows(
        queries.repeated_passages(spark, get_data_dir("sf0.01")),
        [(*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected],
    )
