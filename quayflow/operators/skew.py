"""Operators for skewed data, where a single hot key may hold a large share of all rows.

Port feeds are inherently skewed, for example by the repositioning shipment for empty containers
and the placeholder for unreadable container numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.scratch import materialize
from quayflow.session import built_once, get_shuffle_partitions
from quayflow.settings import HOT_KEY_ROWS, FAN_OUT_ROWS, KEY_FILTER_WORDS

_NUM_HASH_COUNTERS = 65_536


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all keys too large for one task, or ``None`` if there are none.

    Runs one job that counts rows in a fixed number of hash buckets, so neither the shuffle nor
    the result grows with the data. Small keys that collide with a hot key are also treated as
    hot, which adds a little overhead but does not affect results.
    """
    spark = df.sparkSession
    threshold_divisor = min(2 * get_shuffle_partitions(spark), _NUM_HASH_COUNTERS // 4)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_COUNTERS))
    large_bucket = F.when(
        F.col("size") > HOT_KEY_ROWS.of(spark), F.struct("counter", "size")
    )
    total_rows, candidates = (
        df.groupBy(bucket.alias("counter"))
        .agg(F.count("*").alias("size"))
        .agg(F.sum("size"), F.collect_list(large_bucket))
        .first()
    )
    hot_buckets = sorted(
        bucket_id
        for bucket_id, size in candidates
        if size * threshold_divisor > total_rows
    )
    return bucket.isin(hot_buckets) if hot_buckets else None


def skew_aware_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` so that adaptive query execution (AQE) can split hot keys of ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join with an aggregate on the same key
    violates the first condition, and a join followed by such an aggregate violates the second.
    Null-safe equality partitions by its own expressions and satisfies both. Null keys match each
    other.
    """
    renamed = lookup.withColumnsRenamed({key: f"_details_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_details_{key}")) for key in keys]
    return df.join(renamed, join_conditions, how).drop(
        *[f"_details_{key}" for key in keys]
    )


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    other_join: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left join ``left`` to ``right`` on ``key``, salting keys with high fan-out.

    AQE splits only the left side of a left join and detects skew by input size, but a key that is
    merely frequent on both sides multiplies the output. Keys with many right-side rows are
    guaranteed to match, so they use a salted inner join that replicates left rows for each salt.

    ``other_join`` is also applied to all rows. For hot keys it runs first, so that no shuffle
    follows the fan-out.
    """
    spark = left.sparkSession
    num_salts_col = f"_{key}_lots"
    required_salts = F.ceil(F.count("*") / FAN_OUT_ROWS.of(spark))
    num_salts = F.least(required_salts, F.lit(4 * get_shuffle_partitions(spark))).cast(
        "int"
    )
    hot_keys = (
        right.groupBy(key)
        .agg(num_salts.alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
    )
    if hot_keys.isEmpty():
        return other_join(skew_aware_lookup(left, right, [key]))

    hot_keys = materialize(hot_keys)
    regular_sides = [
        skew_aware_lookup(side, hot_keys, [key], "left_anti") for side in (left, right)
    ]
    hot_left, hot_right = (
        skew_aware_lookup(side, hot_keys, [key], "inner") for side in (left, right)
    )
    hot_left = other_join(hot_left).withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))
    )
    hot_right = hot_right.withColumn(
        "_lot", F.pmod(F.xxhash64(*right.columns), num_salts_col)
    ).drop(num_salts_col)
    hot_joined = skew_aware_lookup(
        hot_left.hint("merge"), hot_right, [key, "_lot"], "inner"
    ).drop(num_salts_col, "_lot")
    return other_join(skew_aware_lookup(*regular_sides, [key])).unionByName(hot_joined)


def flag_by_bloom_filter(
    build_df: DataFrame, probe_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``probe_df``, flagging rows whose key may occur in ``build_df``.

    The build-side keys are broadcast as a Bloom filter, with one row per non-zero word. The number
    of words is fixed, so more keys only raise the false positive rate. There are no false negatives.
    """
    word_index, bitmask = _bloom_position(
        tuple(keys), KEY_FILTER_WORDS.of(build_df.sparkSession)
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        probe_df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(output_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_word", "_bits")
    )


def prune_by_bloom_filter(
    build_df: DataFrame, probe_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter a large ``probe_df`` to the keys in ``build_df`` without shuffling it.

    False positives remain, so use this before a join or aggregation, never in place of one.
    """
    return (
        flag_by_bloom_filter(build_df, probe_df, keys, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )


@built_once
def _bloom_position(keys: tuple[str, ...], words: int) -> tuple[Column, Column]:
    """Return a key's word index and a mask of three bits, each from a different part of its hash."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = [F.call_function("shiftleft", one, offset) for offset in offsets]
    return F.pmod(key_hash, F.lit(words)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
