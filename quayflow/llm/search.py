"""Exact top-k search by inner product over quantized embeddings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.ball_tree import LOWEST_SCORE, BallTree, TopK
from quayflow.llm.vectors import is_finite, to_padded_matrix
from quayflow.scratch import materialize

# Each search round multiplies the total number of searched shards by this factor.
_WAVE_GROWTH = 16

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    vectors_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(scale * x), and the score is the exact integer inner product, clamped to the long range.
    Ties go to the smaller ``vec_id``, and a query never matches its own ``vec_id``.

    Each task searches one shard's ball tree with one block of queries, so neither input has to fit
    on one machine. Shards are searched in rounds of increasing size. Each query carries its kth
    best score into the next round as a threshold, which prunes from the start and keeps the output
    small.

    Rows with a null ``vec_id``, a null vector, or a null or non-finite component are ignored.
    Shorter vectors are zero-padded. Rows are deduplicated by ``vec_id``, keeping the greatest
    quantized vector.
    """
    queries, candidates = (
        materialize(_quantize(df, scale)) for df in (queries, candidates)
    )
    (num_queries, query_dim), (num_candidates, dim) = (
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries, candidates)
    )
    dim = max(dim, query_dim)
    num_blocks = max(math.ceil(num_queries / queries_per_block), 1)
    num_shards = max(math.ceil(num_candidates / vectors_per_shard), 1)
    queries = queries.withColumns(
        {"block": _hash_bucket(num_blocks), "query_id": F.col("vec_id")}
    )
    candidates = candidates.withColumn("shard", _hash_bucket(num_shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, dim)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k, num_searched = None, 0
    round_queries = queries.withColumn("score", F.lit(None).cast("long"))
    while True:
        shard_ids = range(
            num_searched, min(max(num_searched * _WAVE_GROWTH, 1), num_shards)
        )
        round_candidates = candidates.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        )
        matches = (
            round_candidates.withColumn("block", _explode_range(range(num_blocks)))
            .groupBy("shard", "block")
            .cogroup(
                round_queries.withColumn("shard", _explode_range(shard_ids)).groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(search, "query_id long, vec_id long, score long")
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
        num_searched = shard_ids.stop
        if num_searched == num_shards:
            return top_k.select("query_id", "rank", "vec_id", "score")
        top_k = materialize(top_k)
        thresholds = top_k.filter(F.col("rank") == k).select("query_id", "score")
        round_queries = queries.join(thresholds, "query_id", "left")


def _quantize(df: DataFrame, scale: float) -> DataFrame:
    """Quantize embeddings to integer-valued doubles; Spark's ``floor`` would clamp them to longs."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vector = F.transform("embedding", quantize_component).alias("vector")
    vectors = df.select(F.col("vec_id").cast("long"), vector)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("vector"))
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _search_shard(shard: pa.Table, block: pa.Table, k: int, dim: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCHES_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    top_k = TopK(block["score"].fill_null(LOWEST_SCORE).to_numpy(), k)
    self_match_ranges = np.stack(
        [np.searchsorted(ids, query_ids, side) for side in ("left", "right")]
    )
    tree = BallTree(to_padded_matrix(shard["vector"], dim))
    tree.search(to_padded_matrix(block["vector"], dim), top_k, self_match_ranges)
    is_match = top_k.rows >= 0
    columns = [
        query_ids[is_match.nonzero()[0]],
        ids[top_k.rows[is_match]],
        top_k.scores[is_match],
    ]
    return pa.table(columns, _MATCHES_SCHEMA)
