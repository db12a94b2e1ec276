"""Skew-aware running aggregates that avoid sorting an entire hot key in one task.

A window partitioned by container sends every row of a placeholder container to one task. This
module splits such keys into consecutive buckets. Each bucket is windowed independently and then
combined with the partial aggregates of the other buckets, using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayflow.functions.times import period_index
from quayflow.operators.skew import detect_hot_keys

TIME_BUCKET_MINUTES = 15


class MergeableAggregate(NamedTuple):
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


GREATEST = MergeableAggregate(F.max, F.greatest)
LEAST = MergeableAggregate(F.min, F.least)
SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)


@dataclass(frozen=True)
class Ordering:
    """A window specification that partitions by ``keys`` and sorts by ``order``.

    ``piece`` is an optional bucket expression that splits each key. It must be non-decreasing
    when rows are in ascending order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    piece: Column | None = None
    descending: bool = False

    def reversed(self) -> Ordering:
        """Return a copy with the opposite sort direction, swapping preceding and following rows."""
        return replace(self, descending=not self.descending)

    def in_time_pieces(self) -> Ordering:
        """Return a copy bucketed by time, using the first sort column as the timestamp."""
        return replace(self, piece=period_index(self.order[0], TIME_BUCKET_MINUTES))

    def fold_earlier(
        self, df: DataFrame, output_col: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        """Add ``output_col``, aggregating ``value`` over the key's preceding rows (null if none)."""
        if self.piece is None:
            preceding_rows = self._earlier(self.keys, self.order)
            return df.withColumn(output_col, agg.aggregate(value).over(preceding_rows))

        # Identify each bucket with a single struct so that null keys match and the join reuses
        # the window's shuffle and sort.
        bucketed = df.withColumn(
            "_piece", F.struct(*self.keys, self.piece.alias("_number"))
        )
        preceding_buckets = self._earlier(
            [f"_piece.{key}" for key in self.keys], ["_piece._number"]
        )
        prefix_aggs = (
            bucketed.groupBy("_piece")
            .agg(agg.aggregate(value).alias("_carried"))
            .withColumn(
                "_carried", agg.aggregate(F.col("_carried")).over(preceding_buckets)
            )
        )
        within_bucket = agg.aggregate(value).over(self._earlier(["_piece"], self.order))
        return (
            bucketed.withColumn(output_col, within_bucket)
            .join(prefix_aggs, "_piece", "left")
            .withColumn(output_col, agg.combine(F.col(output_col), F.col("_carried")))
            .drop("_piece", "_carried")
        )

    def _earlier(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def apply_per_timeline(
    df: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform``, processing hot keys separately.

    Regular keys are repartitioned once, and every aggregation and window in ``transform`` reuses
    that shuffle. Hot keys are passed with a time-bucketed ordering and without repartitioning, so
    ``transform`` can merge their duplicates map-side.
    """
    is_hot_key = detect_hot_keys(df, ordering.keys)
    if is_hot_key is None:
        return transform(df.repartition(*ordering.keys), ordering)
    regular_result = transform(
        df.filter(~is_hot_key).repartition(*ordering.keys), ordering
    )
    return regular_result.unionByName(
        transform(df.filter(is_hot_key), ordering.in_time_pieces())
    )
