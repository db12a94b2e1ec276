"""Document perplexity scoring with a word n-gram model using Stupid Backoff.

The model follows Brants et al., "Large language models in machine translation", 2007. It exists
only as hash-partitioned count tables and is applied through a join:

1. Explode each block of documents into its distinct n-grams and their counts within the block.
2. Sum the counts in each hash bucket and join the totals back to each block's n-grams.
3. Shuffle the totals back to their blocks and sum the word scores of each document.

Each block emits an n-gram only once, so frequent words do not create hot keys.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm import parcels
from quayflow.llm.arrays import offsets_to_parent_indices, find_run_offsets
from quayflow.llm.rows import repartition_evenly
from quayflow.llm.words import split_words

# An n-gram is identified by its bucket plus this many additional hash bits. Bucket size is bounded,
# so about one n-gram in twenty million collides with another, regardless of corpus size.
_KEY_BITS = 44

_REQUESTS_SCHEMA = (
    "bucket int, block int, low_keys binary, high_keys binary, counts binary"
)
_TOTALS_SCHEMA = "bucket int, block int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, n_matched array<long>"


class _ModelConfig(NamedTuple):
    order: int
    backoff: float
    buckets: int
    leaves_own_counts_out: bool


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Score each document against ``corpus``, or against all other documents (leave-one-out).

    Text is lowercased and split on ASCII whitespace. A word's score is the relative frequency of
    the longest known n-gram ending in it, multiplied by ``backoff`` for each context word dropped.
    With no context, a word with count c out of N words scores (c + 1) / (N + 1).

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of the natural logs of the word scores),
    ``n_matched`` (the number of words whose longest match has length 0, 1, ... ``order``) and
    ``perplexity``. Null or empty text has ``log_score`` 0 and a null ``perplexity``. Rows with a
    null or duplicate ``doc_id`` are scored normally; duplicates contribute to each other's counts.
    A task holds about ``block_bytes`` of text (20 MB for a 100 TB corpus), or one longer document.
    """
    scoring_df, n_blocks = _assign_blocks(
        documents.select("doc_id", "text"), block_bytes
    )
    training_df, n_corpus_blocks = scoring_df, 0
    if corpus is not None:
        training_df, n_corpus_blocks = _assign_blocks(
            corpus.select("doc_id", "text"), block_bytes
        )
    config = _ModelConfig(order, backoff, n_blocks + n_corpus_blocks, corpus is None)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _bucket_ngram_counts(block, config)

    def score_block(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        return _score_block(block, bucket_totals, config)

    ngrams = training_df.groupBy("block").applyInArrow(count_ngrams, _REQUESTS_SCHEMA)
    ngrams = ngrams.withColumns(
        {"is_counted": F.lit(True), "is_scored": F.lit(corpus is None)}
    )
    if corpus is not None:
        requests = scoring_df.groupBy("block").applyInArrow(
            count_ngrams, _REQUESTS_SCHEMA
        )
        ngrams = ngrams.union(requests.select("*", F.lit(False), F.lit(True)))
    by_bucket = repartition_evenly(ngrams, "bucket", config.buckets).groupBy("bucket")
    totals = repartition_evenly(
        by_bucket.applyInArrow(_aggregate_bucket_counts, _TOTALS_SCHEMA),
        "block",
        n_blocks,
    )
    scores = (
        scoring_df.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to blocks by content hash, so a retried task gets the same documents."""
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 0
    )
    # Every block may emit the same n-gram, so the block count must not exceed a bucket's capacity.
    n_blocks = max(
        math.ceil(total_bytes / max(block_bytes, 2 * math.sqrt(total_bytes))), 1
    )
    block = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block")
    )
    assigned_df = documents.select(block, F.col("doc_id").cast("long"), "text")
    return repartition_evenly(assigned_df, "block", n_blocks), n_blocks


class _Ngrams(NamedTuple):
    """The n-grams of a block, with ``offsets`` delimiting each document's words.

    ``keys`` holds all unigrams, then all bigrams and so on. ``exists[n - 1]`` marks the words at
    which an n-gram ends. The last key is the empty n-gram, whose count is the total word count.
    """

    keys: np.ndarray
    exists: np.ndarray
    offsets: np.ndarray


def _extract_ngrams(block: pa.Table, config: _ModelConfig) -> _Ngrams:
    words = split_words(pc.utf8_lower(block["text"].combine_chunks()))
    word_hashes = words.hashes()
    positions = (
        np.arange(len(word_hashes))
        - words.offsets[offsets_to_parent_indices(words.offsets)]
    )
    exists = positions >= np.arange(config.order)[:, None]
    keys, hashes = [], np.zeros_like(word_hashes)
    for is_ngram_end in exists:
        hashes = (
            np.roll(hashes ^ (hashes >> 29), 1) * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes
        )
        keys.append(((hashes[is_ngram_end] >> 1) % _key_range(config)).view(np.int64))
    return _Ngrams(np.concatenate([*keys, [_key_range(config)]]), exists, words.offsets)


def _bucket_width(config: _ModelConfig) -> int:
    return min(2**_KEY_BITS, 2**63 // config.buckets)


def _key_range(config: _ModelConfig) -> int:
    return config.buckets * _bucket_width(config) - 1


def _bucket_ngram_counts(block: pa.Table, config: _ModelConfig) -> pa.Table:
    """Return one row per bucket with the block's sorted distinct n-gram keys and their counts."""
    ngrams = _extract_ngrams(block, config)
    keys, counts = np.unique(ngrams.keys, return_counts=True)
    counts[-1] = ngrams.offsets[-1]
    buckets, keys = np.divmod(keys, _bucket_width(config))
    offsets = find_run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "low_keys": parcels.pack_raw(keys.astype(np.uint32), offsets),
            "high_keys": parcels.pack_varints(
                parcels.delta_encode(keys >> 32, offsets), offsets
            ),
            "counts": parcels.pack_varints(counts, offsets),
        }
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return corpus-wide n-gram counts for each block being scored, in that block's key order."""
    low_keys, offsets = parcels.unpack_raw(bucket["low_keys"], "u4")
    keys = (
        parcels.delta_decode(*parcels.unpack_varints(bucket["high_keys"])) << 32
        | low_keys
    )
    counts, _ = parcels.unpack_varints(bucket["counts"])
    counts *= np.repeat(bucket["is_counted"].to_numpy(), np.diff(offsets))

    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    count_table = np.bincount(key_indices, counts).astype(np.int64)
    packed_totals = parcels.pack_varints(count_table[key_indices], offsets)
    result = bucket.select(["bucket", "block"]).append_column("counts", packed_totals)
    return result.filter(bucket["is_scored"])


def _score_block(
    block: pa.Table, bucket_totals: pa.Table, config: _ModelConfig
) -> pa.Table:
    ngrams = _extract_ngrams(block, config)
    totals, _ = parcels.unpack_varints(bucket_totals.sort_by("bucket")["counts"])
    doc_indices = offsets_to_parent_indices(ngrams.offsets)
    n_words = np.diff(ngrams.offsets)
    counts = _ngram_counts_by_word(ngrams, totals, doc_indices, config)
    n_corpus_words = totals[-1] - n_words * config.leaves_own_counts_out

    frequency = (counts[0] + 1) / (n_corpus_words[doc_indices] + 1)
    match_order = np.sign(counts[0])
    for n in range(2, config.order + 1):
        matched_idx = np.flatnonzero(counts[n - 1])
        ngram_counts = counts[n - 1, matched_idx]
        frequency[matched_idx] = ngram_counts / np.maximum(
            counts[n - 2, matched_idx - 1], ngram_counts
        )
        match_order[matched_idx] = n
    backoff_steps = ngrams.exists.sum(axis=0) - np.maximum(match_order, 1)
    scores = np.log(frequency) + backoff_steps * math.log(config.backoff)

    n_bins = config.order + 1
    n_matched = np.bincount(
        doc_indices * n_bins + match_order, minlength=len(block) * n_bins
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "log_score": np.bincount(doc_indices, scores, len(block)).astype(float),
            "n_matched": pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * n_bins, n_matched
            ),
        }
    )


def _ngram_counts_by_word(
    ngrams: _Ngrams, totals: np.ndarray, doc_indices: np.ndarray, config: _ModelConfig
) -> np.ndarray:
    """Return n-gram counts indexed by length and end word. ``totals`` must be in key order."""
    sort_order = np.argsort(ngrams.keys[:-1], kind="stable")
    keys = ngrams.keys[sort_order]
    corpus_counts = np.repeat(totals[:-1], np.diff(find_run_offsets(keys)))
    if config.leaves_own_counts_out:
        ngram_docs = np.broadcast_to(doc_indices.astype(np.int32), ngrams.exists.shape)[
            ngrams.exists
        ]
        in_doc_counts = np.diff(find_run_offsets(keys, ngram_docs[sort_order]))
        corpus_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(ngrams.exists.shape, np.int64)
    counts.ravel()[np.flatnonzero(ngrams.exists)[sort_order]] = corpus_counts
    return counts
