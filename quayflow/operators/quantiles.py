"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.ordered import SUM, Ordering
from quayflow.operators.skew import skew_aware_lookup

# Values are bucketed on a log scale, with each bucket about 1.6% wide.
_BUCKETS_PER_LOG_UNIT = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles of ``value_col`` per group, ignoring nulls.

    Uses the nearest-rank method: percentile p of n values is at position ceil(p * n / 100) in
    ascending order, so it is always an observed value. Only a histogram is shuffled, and its
    cumulative counts are computed bucket by bucket.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    ranked = Ordering(keys, [value_col], bucket).fold_earlier(
        histogram, "_below", SUM, F.col("_rows")
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_rows").alias("value_count"))
    scaled_rank = (F.coalesce("_below", F.lit(0)) + F.col("_rows")) * 100
    percentile_aggs = [
        F.min(
            F.when(scaled_rank >= F.col("value_count") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        skew_aware_lookup(ranked, totals, keys)
        .groupBy(*keys, "value_count")
        .agg(*percentile_aggs)
    )
