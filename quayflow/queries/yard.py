"""Queries on yard and terminal operations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import MOVEMENTS
from quayflow.plans import sketches, terminals, yard
from quayflow.plans.kpis import daily_throughput
from quayflow.queries.replay import FINAL_RUN_TIME, stored
from quayflow.sources.extracts import Extract


def _read_clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).clean(MOVEMENTS)


def containers_in_yard(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Return the containers in the yard at ``now`` with their elapsed dwell time."""
    return yard.find_containers_in_yard(
        Extract(spark, data_dir).checked(MOVEMENTS), now
    )


def yard_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the containers in each terminal at the start of every hour."""
    return yard.compute_hourly_occupancy(_read_clean_movements(spark, data_dir))


def dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of dwell time per terminal and month."""
    return yard.compute_dwell_percentiles(_read_clean_movements(spark, data_dir))


def longest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest stays per terminal and month."""
    return yard.longest_stays(_read_clean_movements(spark, data_dir))


def terminal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute container flows and turnaround times between terminals."""
    return yard.compute_terminal_transfers(_read_clean_movements(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that start before an earlier stay of the same container has ended."""
    return yard.overlapping_stays(_read_clean_movements(spark, data_dir))


def throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily throughput per terminal with weekly and running totals."""
    return terminals.throughput_trend(
        daily_throughput(_read_clean_movements(spark, data_dir))
    )


def crane_work_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each crane's lifts and compute lifts per hour for each session."""
    return terminals.sessionize_crane_lifts(_read_clean_movements(spark, data_dir))


def gate_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gate's daily departure count and peak hour."""
    return terminals.compute_gate_peaks(_read_clean_movements(spark, data_dir))


def approx_distinct_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct containers per terminal and month, with totals, from stored sketches."""
    daily_sketches_df = stored(
        sketches.build_daily_container_sketches(_read_clean_movements(spark, data_dir))
    )
    return sketches.estimate_distinct_containers(daily_sketches_df)
