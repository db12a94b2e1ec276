"""As-of joins: match each row to the nearest event for its key, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayflow.operators.frames import union_by_name
from quayflow.operators.ordered import GREATEST, LEAST, MergeableAggregate, Ordering
from quayflow.operators.skew import detect_hot_keys, skew_aware_lookup


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    forward: bool = False,
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before ``row_time``.

    With ``forward``, use the earliest event at or after that time. Ties go to the greatest event
    (the least with ``forward``), comparing the remaining columns from left to right.
    Each row is returned exactly once, with nulls if no event matches or its key or time is null.

    Hot keys are detected in an initial pass over both sides, or over ``all_keys`` if given: a
    DataFrame that is cheaper to scan and contains each key at least as often.
    """
    event_cols = [
        event_time,
        *(name for name in events.columns if name not in (key, event_time)),
    ]
    left = df.withColumn("_at", F.col(row_time))
    right = events.dropna(subset=[key, event_time]).select(
        key, F.col(event_time).alias("_at"), F.struct(*event_cols).alias("_event")
    )
    ordering = Ordering([key], ["_at"], descending=forward)
    nearest = LEAST if forward else GREATEST

    if all_keys is None:
        all_keys = left.select(key).union(right.select(key))
    is_hot = detect_hot_keys(all_keys, [key])
    if is_hot is None:
        matched = _asof_by_window(left, right, ordering, nearest)
    else:
        regular_df = _asof_by_window(
            left.filter(~is_hot), right.filter(~is_hot), ordering, nearest
        )
        hot_df = _asof_by_distinct_time(
            left.filter(is_hot), right.filter(is_hot), ordering, nearest
        )
        matched = regular_df.unionByName(hot_df)
    match = F.when(F.col("_at").isNotNull(), F.col("_match"))
    return matched.select(
        *df.columns, *[match[name].alias(name) for name in event_cols]
    )


def _asof_by_window(
    left: DataFrame, right: DataFrame, ordering: Ordering, nearest: MergeableAggregate
) -> DataFrame:
    """Union both sides and propagate the nearest event using a window frame that includes ties."""
    direction = F.desc if ordering.descending else F.asc
    window = Window.partitionBy(*ordering.keys).orderBy(direction("_at"))
    return (
        union_by_name([left, right])
        .withColumn("_match", nearest.aggregate(F.col("_event")).over(window))
        .filter(F.col("_event").isNull())
        .drop("_event")
    )


def _asof_by_distinct_time(
    left: DataFrame, right: DataFrame, ordering: Ordering, nearest: MergeableAggregate
) -> DataFrame:
    """Match each distinct key and time once, in time buckets, and join the matches back."""
    join_keys = [*ordering.keys, "_at"]
    event = F.col("_event")
    distinct_times = (
        union_by_name([left.select(*join_keys), right])
        .groupBy(*join_keys)
        .agg(nearest.aggregate(event).alias("_event"))
    )
    matches = (
        ordering.in_time_pieces()
        .fold_earlier(distinct_times, "_earlier", nearest, event)
        .select(*join_keys, nearest.combine(event, F.col("_earlier")).alias("_match"))
    )
    return skew_aware_lookup(left, matches, join_keys)
