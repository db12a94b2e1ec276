"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.operators.skew import skew_aware_lookup


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding ``sample_no`` and ``group_rows``.

    Each row gets an exponentially distributed score, and the lowest scores are selected. Scores
    are derived from content hashes, so the sample is independent of partitioning and task retries.
    Duplicate rows are scored independently, but only their ``size`` lowest scores can be selected.
    These are generated directly, since gaps between exponential order statistics are themselves
    exponential.
    """
    row_json = F.to_json(F.struct(*df.columns))
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))

    def add_exponential_gap(acc: Column, rank: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_hash", rank), 11) + 1) / float(
            2**53
        )
        return acc - F.ln(uniform) / (F.col("_copies") - rank + 1)

    ranks = F.sequence(F.lit(1), F.least("_copies", F.lit(size)))
    score_window = Window.partitionBy(group_col).orderBy("_wait", *df.columns)
    sampled = (
        row_counts.withColumn("_hash", F.xxhash64(F.lit(seed), row_json))
        .withColumn("_place", F.explode(ranks))
        .withColumn(
            "_wait",
            F.aggregate(
                F.sequence(F.lit(1), "_place"), F.lit(0.0), add_exponential_gap
            ),
        )
        .withColumn("sample_no", F.row_number().over(score_window))
        .filter(F.col("sample_no") <= size)
        .select(*df.columns, "sample_no")
    )
    return skew_aware_lookup(
        sampled,
        row_counts.groupBy(group_col).agg(F.sum("_copies").alias("group_rows")),
        [group_col],
    )
