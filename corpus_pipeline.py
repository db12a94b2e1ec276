"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, then near-duplicates, then passages that appear in an earlier document. The
remainder is resampled by source weight and packed. Each stage takes a session, the previous stage's
output, and the data directory. All stages except the last preserve their input columns. See each
stage's operator for how it handles edge cases. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm import mixing, packing, simhash, substrings, toxicity
from quayflow.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    read_table,
    training_labels,
)
from quayflow.llm.rows import unprefix_columns, prefix_columns
from quayflow.llm.tokens import read_vocabulary
from quayflow.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "12m"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Lower the session's Arrow batch size limit before a stage runs, unless the user has set one.

    Each batch of text is copied several times off-heap when it is transferred to Python.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    training_docs = read_table(spark, sf_dir, "documents")
    classifier = toxicity.train_toxicity(training_docs, training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, classifier)


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the first document of each group."""
    return simhash.drop_near_duplicates(docs)


@_with_arrow_batch_limit
def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents that lose every word."""
    deduped_df = substrings.remove_repeated_passages(
        prefix_columns(docs, doc_id="doc_id", text="text")
    )
    is_unchanged = F.col("n_removed") == 0
    updates = {"row_text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["row_n_chars"] = F.when(is_unchanged, F.col("row_n_chars")).otherwise(
            length
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return unprefix_columns(filtered_df.withColumns(updates))


@_with_arrow_batch_limit
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero to three times with its original ID."""
    prefixed_df = prefix_columns(docs, doc_id="doc_id", source="source", text="text")
    return unprefix_columns(
        mixing.explode_copies(mixing.mix_sources(prefixed_df, SOURCE_WEIGHTS))
    )


@_with_arrow_batch_limit
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token IDs and position."""
    return packing.pack_documents(docs, read_vocabulary(), end_id=END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
