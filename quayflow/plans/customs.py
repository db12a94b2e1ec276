"""Customs clearance times, holds, releases and inspection rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import CLEARED, CUSTOMS, HOLD, SCAN_REQUIRED
from quayflow.functions.times import hours_between
from quayflow.operators.asof import asof_join
from quayflow.operators.ranges import range_join
from quayflow.plans.yard import STAY_COLUMNS


def status() -> Column:
    """Normalize a clean decision's status to upper case. Tables store the original casing."""
    return F.upper("clearance_status")


def status_precedence() -> Column:
    """Return the tie-breaker for decisions in the same second: release > hold > scan order."""
    return F.array_position(F.lit([SCAN_REQUIRED, HOLD, CLEARED]), status())


def tariff_chapter() -> Column:
    """Extract the tariff code's first two characters as its chapter, or null unless both are digits."""
    return F.nullif(F.regexp_extract("tariff_code", r"\A\d\d", 0), F.lit(""))


def with_arrival(
    customs: DataFrame,
    movements: DataFrame,
    *extra_cols: str,
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the container's latest arrival as of each decision, and the hours elapsed since.

    ``extra_cols`` are additional columns from that movement. For ``all_keys``, see ``asof_join``.
    """
    decisions = customs.select(*CUSTOMS.columns)
    arrivals = movements.select("container_id", "arrival_time", *extra_cols)
    time_cols = "clearance_time", "arrival_time"
    matched = asof_join(
        decisions, arrivals, "container_id", *time_cols, all_keys=all_keys
    )
    return matched.withColumn(
        "clearance_hours", hours_between("arrival_time", "clearance_time")
    )


def stops(customs: DataFrame) -> DataFrame:
    """Return holds and scan orders as ``container_id``, ``held_at`` and ``stop_status``."""
    return customs.filter(status() != CLEARED).select(
        "container_id",
        F.col("clearance_time").alias("held_at"),
        status().alias("stop_status"),
    )


def get_releases(customs: DataFrame) -> DataFrame:
    """Return clearances as ``container_id`` and ``released_at``."""
    return customs.filter(status() == CLEARED).select(
        "container_id", F.col("clearance_time").alias("released_at")
    )


def with_release(stop_events: DataFrame, releases: DataFrame) -> DataFrame:
    """Join each distinct stop to its container's first release at or after it (null if none)."""
    return asof_join(
        stop_events, releases, "container_id", "held_at", "released_at", forward=True
    ).distinct()


def compute_hold_episodes(customs: DataFrame) -> DataFrame:
    """Compute hold durations, grouping all stops ended by the same release into one episode."""
    return (
        with_release(stops(customs), get_releases(customs))
        .groupBy("container_id", "released_at")
        .agg(
            F.min("held_at").alias("held_from"),
            F.count("*").alias("stops"),
            F.bool_or(F.col("stop_status") == SCAN_REQUIRED).alias("scanned"),
        )
        .select("container_id", "held_from", "released_at", "stops", "scanned")
        .withColumn("hours_held", hours_between("held_from", "released_at"))
    )


def compute_inspection_rates(customs: DataFrame) -> DataFrame:
    """Compute the share of containers held or scanned per tariff chapter and direction."""
    group_cols = [
        tariff_chapter().alias("chapter"),
        F.upper("import_export").alias("direction"),
    ]
    return (
        customs.groupBy(*group_cols, "container_id")
        .agg(
            F.bool_or(status() == HOLD).alias("was_held"),
            F.bool_or(status() == SCAN_REQUIRED).alias("was_scanned"),
        )
        .groupBy("chapter", "direction")
        .agg(
            F.count("*").alias("containers"),
            F.count_if("was_held").alias("held"),
            F.count_if("was_scanned").alias("scanned"),
            F.avg((F.col("was_held") | F.col("was_scanned")).cast("int")).alias(
                "inspection_rate"
            ),
        )
    )


def stay_decisions(movements: DataFrame, customs: DataFrame) -> DataFrame:
    """Join each movement to every decision on its container between arrival and departure."""
    time_cols = ("arrival_time", "departure_time", "clearance_time")
    return range_join(movements, customs, "container_id", *time_cols)


def find_uncleared_departures(movements: DataFrame, customs: DataFrame) -> DataFrame:
    """Find stays whose last decision between arrival and departure was a hold or a scan order."""
    decisions = customs.select(
        "container_id",
        "clearance_time",
        status_precedence().alias("precedence"),
        status().alias("open_status"),
    )
    stays = movements.select(*STAY_COLUMNS)
    return (
        asof_join(stays, decisions, "container_id", "departure_time", "clearance_time")
        .filter(F.col("clearance_time") >= F.col("arrival_time"))
        .filter(F.col("open_status") != CLEARED)
        .drop("precedence")
        .distinct()
    )
