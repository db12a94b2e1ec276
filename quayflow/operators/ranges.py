"""Point-in-interval range joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import truncate_to_day
from quayflow.operators.skew import flag_by_bloom_filter

# Bin size in days at each level. Thirty-two of the largest bins cover all dates.
_BIN_SIZES_DAYS = (1, 2**5, 2**10, 2**17)
_BINS_PER_INTERVAL = 32


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to the points with its key from ``start_col`` to ``end_col``, inclusive.

    Joining on the key alone would compare all intervals and points of a hot key in one task, so
    the join key also includes the point's time bin. Each interval uses the smallest bin size that
    covers it in a limited number of bins, so it is compared only with points in or near it.
    """
    first_day = _epoch_day(start_col)
    last_day = _epoch_day(end_col)
    candidate_sizes = [
        F.when(last_day - first_day < days * _BINS_PER_INTERVAL, days)
        for days in _BIN_SIZES_DAYS
    ]
    intervals = intervals.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_days", F.coalesce(*candidate_sizes)
    )
    binned_intervals = intervals.withColumn(
        "_slot", F.explode(F.sequence(_slot(start_col), _slot(end_col)))
    )

    bin_sizes = F.when(F.col("_has_long_span"), F.lit(list(_BIN_SIZES_DAYS))).otherwise(
        F.lit([1])
    )
    binned_points = (
        flag_by_bloom_filter(
            intervals.filter(F.col("_days") > 1), points, [key], "_has_long_span"
        )
        .withColumn("_days", F.explode(bin_sizes))
        .withColumn("_slot", _slot(time_col))
    )
    return (
        binned_intervals.join(binned_points, [key, "_days", "_slot"])
        .filter(F.col(time_col).between(F.col(start_col), F.col(end_col)))
        .drop("_has_long_span", "_days", "_slot")
    )


def _slot(time_col: str) -> Column:
    return F.floor(_epoch_day(time_col) / F.col("_days"))


def _epoch_day(time_col: str) -> Column:
    return F.unix_date(truncate_to_day(time_col))
