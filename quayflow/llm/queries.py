"""Queries that run each corpus operator with default settings on a full table in a data directory.

Texts and token ids are reported as digests for comparison between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm import (
    embedding_dedup,
    extraction,
    mixing,
    ngram_scores,
    packing,
    search,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from quayflow.llm.tokens import read_vocabulary
from quayflow.sources.folders import escape_glob

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
QUERY_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate for the test split: the third of documents whose labels are not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier and score every document with it."""
    documents = read_table(spark, data_dir, "documents")
    classifier = toxicity.train_toxicity(documents, training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(documents, classifier)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        documents, read_vocabulary(), end_id=END_OF_DOCUMENT
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    scores = ngram_scores.score_documents(
        read_table(spark, data_dir, "documents"), order=3
    )
    names = ("n_unknown", "n_unigrams", "n_bigrams", "n_trigrams")
    match_counts = [
        F.col("n_matched")[order].alias(name) for order, name in enumerate(names)
    ]
    return scores.select("doc_id", "n_words", "log_score", "perplexity", *match_counts)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    # The pattern skips single spaces, which are by far the most common separator.
    words = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return the top 10 other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and whether deduplication keeps it."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    Changing the shard count reassigns documents from scratch, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
