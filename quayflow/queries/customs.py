"""Customs holds, inspections and waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import CUSTOMS, MOVEMENTS
from quayflow.plans import customs, sketches
from quayflow.queries.kpis import customs_arrival_asof
from quayflow.sources.extracts import Extract


def hold_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return container wait times from a hold or scan order to release."""
    return customs.compute_hold_episodes(Extract(spark, data_dir).clean(CUSTOMS))


def tariff_inspection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspection (hold or scan) rates per tariff chapter, for imports and exports."""
    return customs.compute_inspection_rates(Extract(spark, data_dir).clean(CUSTOMS))


def departed_uncleared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return containers that left a terminal while a hold or scan order was still open."""
    extract = Extract(spark, data_dir)
    return customs.find_uncleared_departures(
        extract.clean(MOVEMENTS), extract.clean(CUSTOMS)
    )


def approx_clearance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of hours from arrival to customs decision."""
    return sketches.estimate_clearance_quantiles(customs_arrival_asof(spark, data_dir))
