"""Approximate aggregations on fixed-size sketches, for when exact ones would shuffle too much."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import truncate_to_day, truncate_to_month
from quayflow.operators.frames import with_labels, union_by_name

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / this value.
_PERCENTILE_ACCURACY = 10_000
# The error in a frequent item's count is at most 3.5 * total rows / this value.
_MAX_ITEMS_TRACKED = 10_000
# Per-partition sketches are merged into this many buckets before the final single-task merge.
_MERGE_BUCKETS = 512


def build_daily_container_sketches(movements: DataFrame) -> DataFrame:
    """Return the movement count and a HyperLogLog container sketch per terminal and arrival day."""
    return movements.groupBy(
        "terminal_id", truncate_to_day("arrival_time").alias("event_date")
    ).agg(
        F.count("*").alias("movements"),
        # Hash the ID first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("container_id"), _HLL_LG_CONFIG_K).alias(
            "containers"
        ),
    )


def estimate_distinct_containers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct containers per terminal-month, terminal and overall from daily sketches."""
    agg_exprs = [
        F.zeroifnull(F.sum("movements")).alias("movements"),
        F.hll_sketch_estimate(F.hll_union_agg("containers")).alias("approx_containers"),
    ]
    monthly_sketches = sketches.groupBy(
        "terminal_id", truncate_to_month("event_date").alias("arrival_month")
    ).agg(
        F.sum("movements").alias("movements"),
        F.hll_union_agg("containers").alias("containers"),
    )
    grouping_sets = {
        "terminal_month": monthly_sketches.columns[:2],
        "terminal": ["terminal_id"],
        "all": [],
    }
    return union_by_name(
        with_labels(monthly_sketches.groupBy(*group_cols).agg(*agg_exprs), level=level)
        for level, group_cols in grouping_sets.items()
    )


def estimate_clearance_quantiles(decisions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``clearance_hours`` per decision date."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        "clearance_hours", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        decisions.filter(F.col("clearance_hours").isNotNull())
        .groupBy(truncate_to_day("clearance_time").alias("clearance_date"))
        .agg(
            F.count("*").alias("waits"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least ``min_support``.

    Scans the input once. The threshold is 10% below ``min_support`` so that sketch error cannot
    cause false negatives. Per-partition sketches are merged in two stages so that no single task
    receives them all.
    """
    threshold = 0.9 * min_support
    top_k = F.lit(math.ceil(1.1 / threshold))
    max_items_tracked = F.lit(max(_MAX_ITEMS_TRACKED, math.ceil(50 / min_support)))

    def build_top_k_exprs(phase: str, size: Column) -> list[Column]:
        return [
            F.call_function(f"approx_top_k_{phase}", name, size).alias(name)
            for name in columns
        ]

    return (
        df.withColumn("_merger", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("_merger")
        .agg(
            F.count("*").alias("total_rows"),
            *build_top_k_exprs("accumulate", max_items_tracked),
        )
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *build_top_k_exprs("combine", max_items_tracked),
        )
        .select("total_rows", *build_top_k_exprs("estimate", top_k))
        .unpivot("total_rows", list(columns), "column_name", "top")
        .select(
            "column_name",
            F.inline("top").alias("id_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            F.col("id_value").isNotNull()
            & (F.col("approx_rows") >= threshold * F.col("total_rows"))
        )
    )
