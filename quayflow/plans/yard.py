"""Yard occupancy, dwell times and container transfers between terminals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.functions.times import (
    hour_index,
    hour_start,
    hours_between,
    truncate_to_month,
    wall_clock,
)
from quayflow.operators.ordered import GREATEST, Ordering, apply_per_timeline
from quayflow.operators.quantiles import exact_percentiles

# Deduplication key for stays, which may be reported more than once.
STAY_COLUMNS = ("container_id", "terminal_id", "arrival_time", "departure_time")

_STAY_ORDERING = Ordering(
    ["container_id"], ["arrival_time", "departure_time", "terminal_id"]
)
_HOURS_PER_CHUNK = 1024


def find_containers_in_yard(typed_movements: DataFrame, now: datetime) -> DataFrame:
    """Return containers whose latest arrival has no departure as of ``now``.

    Requires all typed movements, because validation rejects those without a departure.
    """
    as_of_time = wall_clock(now)
    completed_stay_arrival = F.when(
        F.col("departure_time") <= as_of_time, F.col("arrival_time")
    )
    return (
        typed_movements.filter(
            F.col("container_id").isNotNull() & (F.col("arrival_time") <= as_of_time)
        )
        .groupBy("container_id")
        .agg(
            F.max(F.struct("arrival_time", "terminal_id")).alias("latest"),
            F.max(completed_stay_arrival).alias("latest_ended"),
        )
        .filter(~F.col("latest.arrival_time").eqNullSafe(F.col("latest_ended")))
        .select("container_id", "latest.terminal_id", "latest.arrival_time")
        .withColumn("hours_in_yard", hours_between("arrival_time", as_of_time))
    )


def compute_hourly_occupancy(movements: DataFrame) -> DataFrame:
    """Count distinct containers per terminal at each hour boundary, omitting zero counts.

    Uses a sweep line instead of exploding stays into hours. Each stay is trimmed to exclude overlap
    with the container's earlier stays, then converted to a +1 and a -1 event. The running sum of
    these events gives the occupancy.
    """

    def add_prior_coverage(intervals: DataFrame, ordering: Ordering) -> DataFrame:
        longest_intervals = intervals.groupBy(*ordering.keys, "first").agg(
            F.max("end").alias("end")
        )
        return ordering.fold_earlier(
            longest_intervals, "covered", GREATEST, F.col("end")
        )

    intervals = movements.select(
        "container_id",
        "terminal_id",
        hour_start(_ceil_hour_index("arrival_time")).alias("first"),
        _ceil_hour_index("departure_time").alias("end"),
    )
    with_coverage = apply_per_timeline(
        intervals,
        Ordering(["container_id", "terminal_id"], ["first"]),
        add_prior_coverage,
    )
    trimmed_start = F.greatest(hour_index("first"), "covered")
    deltas = with_coverage.filter(trimmed_start < F.col("end")).select(
        "terminal_id",
        F.stack(F.lit(2), trimmed_start, F.lit(1), "end", F.lit(-1)).alias(
            "hour", "step"
        ),
    )

    hourly_window = Window.partitionBy("terminal_id").orderBy("hour")
    occupancy_intervals = (
        deltas.groupBy("terminal_id", "hour")
        .agg(F.sum("step").alias("step"))
        .withColumn("containers", F.sum("step").over(hourly_window))
        .withColumn("last_hour", F.lead("hour").over(hourly_window) - 1)
        .filter(F.col("containers") > 0)
    )
    # A mistyped year can make an interval span centuries, so explode intervals in chunks.
    chunk_starts = F.sequence("hour", "last_hour", F.lit(_HOURS_PER_CHUNK))
    chunk_end = F.least(F.col("hour") + _HOURS_PER_CHUNK - 1, "last_hour")
    return (
        occupancy_intervals.withColumn("hour", F.explode(chunk_starts))
        .repartition(
            movements.sparkSession.sparkContext.defaultParallelism,
            "terminal_id",
            "hour",
        )
        .withColumn("hour", F.explode(F.sequence("hour", chunk_end)))
        .select("terminal_id", hour_start("hour").alias("at_hour"), "containers")
    )


def _ceil_hour_index(timestamp_col: str) -> Column:
    """Return the index of the first hour boundary at or after ``timestamp_col``."""
    return hour_index(F.timestamp_add("SECOND", F.lit(3599), timestamp_col))


def compute_dwell_percentiles(movements: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum dwell time per terminal and arrival month."""
    percentiles = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}
    with_month = movements.withColumn(
        "arrival_month", truncate_to_month("arrival_time")
    )
    dwell_stats = exact_percentiles(
        with_month, ["terminal_id", "arrival_month"], "dwell_hours", percentiles
    )
    return dwell_stats.withColumnRenamed("value_count", "movements")


def longest_stays(movements: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` longest stays per terminal and month.

    Each task shuffles only its local top N for the final ranking.
    """
    tiebreak_cols = ["container_id", "arrival_time", "departure_time"]
    rank_window = Window.partitionBy("terminal_id", "arrival_month").orderBy(
        F.desc("dwell_hours"), *tiebreak_cols
    )
    return (
        movements.select(*STAY_COLUMNS, "dwell_hours")
        .distinct()
        .withColumn("arrival_month", truncate_to_month("arrival_time"))
        .withColumn("stay_rank", F.row_number().over(rank_window))
        .filter(F.col("stay_rank") <= top_n)
        .select(
            "terminal_id", "arrival_month", "stay_rank", *tiebreak_cols, "dwell_hours"
        )
    )


def _get_stays_with_preceding_max(
    movements: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Return distinct stays, each with the maximum ``value`` over its container's earlier stays."""
    return apply_per_timeline(
        movements.select(*STAY_COLUMNS),
        _STAY_ORDERING,
        lambda stays, ordering: ordering.fold_earlier(
            stays.distinct(), output_col, GREATEST, value
        ),
    )


def compute_terminal_transfers(movements: DataFrame) -> DataFrame:
    """Aggregate transfers between each container's consecutive stays by terminal pair."""
    stays = _get_stays_with_preceding_max(
        movements, "previous", F.struct(*_STAY_ORDERING.order)
    )
    return (
        stays.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.terminal_id").alias("from_terminal"),
            F.col("terminal_id").alias("to_terminal"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("container_id").alias("containers"),
            F.avg(hours_between("previous.departure_time", "arrival_time")).alias(
                "avg_gap_hours"
            ),
        )
    )


def overlapping_stays(movements: DataFrame) -> DataFrame:
    """Return stays that begin before an earlier stay of the same container has ended."""
    stays = _get_stays_with_preceding_max(
        movements, "earlier_departure", F.col("departure_time")
    )
    return stays.filter(F.col("arrival_time") < F.col("earlier_departure"))
