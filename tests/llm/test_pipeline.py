"""Tests that every corpus pipeline stage is applied, including to edge-case rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from quayflow.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    provided,
    with_clashing_columns,
)
from tests.support import get_data_dir, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TOXIC, COPY, QUOTING, QUOTE_ONLY = range(1000, 1004)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows, followed by the output rows of each stage."""
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 60, 300) for doc_id in range(200)}
    # "blargface" is a synthetic insult used only for testing.
    for doc_id in [*range(200, 260), TOXIC]:
        texts[doc_id] = (
            f"{generate_text(rng, doc_id % 60, 300)} blargface {generate_text(rng, 59 - doc_id % 60, 300)}"
        )
    texts |= {1: f"{texts[1]} {PASSAGE}", COPY: texts[0].upper(), QUOTE_ONLY: PASSAGE}
    texts |= {QUOTING: f"w1 w2\n{PASSAGE} {texts[2][::-1]}", None: "w1 w2 w3"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 2000))
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(260)]

    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = with_clashing_columns(make_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(data_dir))))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert set(ids(results[0]) - ids(results[1])) == {*range(200, 260), TOXIC}


def test_dedup_stage_drops_duplicate_documents(results):
    assert set(ids(results[1]) - ids(results[2])) == {5, COPY, 2001, 2002}


def test_passage_dedup_stage_removes_repeated_passage(results):
    assert set(ids(results[2]) - ids(results[3])) == {QUOTE_ONLY}
    (changed,) = set(results[3]) - set(results[2])
    assert changed.doc_id == QUOTING and changed.n_chars == len(changed.text)
    assert changed.text.startswith("w1 w2\n") and "shared" not in changed.text


def test_mixing_stage_resamples_rows_without_modifying_them(results):
    assert set(results[4]) < set(results[3])
    assert max(ids(results[4]).values()) in (2, 3)


def test_packing_stage_includes_every_sampled_row(results):
    assert ids([segment for segment in results[5] if segment.start == 0]) == ids(
        results[4]
    )


def test_passage_dedup_and_mixing_accept_minimal_schema(spark):
    rows = [(1, PASSAGE, "a"), (2, PASSAGE, "a")]
    docs_df = make_df(spark, rows, "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs_df = materialize(stage(spark, docs_df, ""))
    assert docs_df.collect() == [(1, PASSAGE, "a")]


def test_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_provided_documents(spark):
    packed_ids = set(ids(corpus_pipeline.run(spark, get_data_dir("sf0.001")).collect()))
    input_ids = {doc_id for (doc_id,) in provided("documents", "doc_id")}
    assert packed_ids < input_ids and len(packed_ids) > len(input_ids) / 3
