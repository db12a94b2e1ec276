"""Shipment version history and comparisons of planned and actual container movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.feeds import SHIPMENTS
from quayflow.functions.numbers import combine_digits, percentage, split_digits
from quayflow.functions.times import hours_between, truncate_to_month
from quayflow.operators.merge import max_per_key
from quayflow.operators.ordered import (
    GREATEST,
    LEAST,
    SUM,
    Ordering,
    apply_per_timeline,
)
from quayflow.operators.skew import skew_aware_lookup
from quayflow.operators.unions import count_distinct_members

# Non-key shipment columns. Ties on landing time go to the greatest row, compared in this order.
DETAIL_COLUMNS = tuple(name for name in SHIPMENTS.columns if name != "shipment_id")
LANE_COLUMNS = ("origin_port", "destination_port")


def current_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest record for each shipment by landing time."""
    return max_per_key(shipments, ["shipment_id"], ["landed_at", *DETAIL_COLUMNS]).drop(
        "landed_at"
    )


def build_version_history(shipments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 shipment history, with a version and validity period for each change."""

    def build_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        details = F.struct(*DETAIL_COLUMNS)
        deduplicated = max_per_key(df, ["shipment_id", "valid_from"], DETAIL_COLUMNS)
        timestamped_details = F.struct("valid_from", details.alias("details"))
        changes = ordering.fold_earlier(
            deduplicated, "previous", GREATEST, timestamped_details
        ).filter(~details.eqNullSafe(F.col("previous.details")))
        numbered = ordering.fold_earlier(
            changes.drop("previous"), "earlier", SUM, F.lit(1)
        )
        return ordering.reversed().fold_earlier(
            numbered, "valid_to", LEAST, F.col("valid_from")
        )

    announcements = shipments.select(
        *SHIPMENTS.columns, F.col("landed_at").alias("valid_from")
    )
    ordering = Ordering(["shipment_id"], ["valid_from"])
    version = (F.zeroifnull("earlier") + 1).cast("int").alias("version")
    return apply_per_timeline(announcements, ordering, build_versions).select(
        *SHIPMENTS.columns, version, "valid_from", "valid_to"
    )


def with_actual_arrival(
    shipments: DataFrame, movements: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``planned_eta`` and ``actual_eta``, the first arrival of any of a shipment's containers.

    Shipments with no arrivals are dropped unless ``how`` is ``"left"``.
    """
    arrivals = movements.groupBy("shipment_id").agg(
        F.min("arrival_time").alias("actual_eta")
    )
    planned = shipments.select(*SHIPMENTS.columns, F.col("eta").alias("planned_eta"))
    return skew_aware_lookup(planned, arrivals, ["shipment_id"], how)


def is_on_time() -> Column:
    """Return whether a shipment arrived no later than planned, with no grace period."""
    return F.col("actual_eta") <= F.col("planned_eta")


def carrier_punctuality(shipments: DataFrame, movements: DataFrame) -> DataFrame:
    """Rank carriers by on-time percentage per month, with the average delay of late shipments."""
    delay_hours = F.when(~is_on_time(), hours_between("planned_eta", "actual_eta"))
    rank_window = Window.partitionBy("arrival_month").orderBy(
        F.desc("on_time_percentage")
    )
    return (
        with_actual_arrival(shipments, movements)
        .groupBy(truncate_to_month("actual_eta").alias("arrival_month"), "carrier")
        .agg(
            F.count("*").alias("total_shipments"),
            percentage(F.count_if(is_on_time()), F.count("*")).alias(
                "on_time_percentage"
            ),
            F.avg(delay_hours).alias("avg_delay_hours"),
        )
        .withColumn("carrier_rank", F.rank().over(rank_window))
    )


def compute_lane_volume(shipments: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate monthly traffic per lane. A shipment announced on several lanes counts on each.

    A total weight that overflows 38 digits is null, as is an individual weight that does. Any
    total that fits is exact, regardless of the size of its partial sums.
    """
    lanes = shipments.select("shipment_id", *LANE_COLUMNS).distinct()
    with_month = movements.withColumn(
        "arrival_month", truncate_to_month("arrival_time")
    )
    high_digits, low_digits = split_digits(F.col("weight_kg"))
    per_shipment = with_month.groupBy("shipment_id", "arrival_month").agg(
        F.count("*").alias("movements"),
        F.sum(high_digits).alias("high"),
        F.sum(low_digits).alias("low"),
    )
    group_cols = [*LANE_COLUMNS, "arrival_month"]
    totals = (
        skew_aware_lookup(lanes, per_shipment, ["shipment_id"], "inner")
        .groupBy(*group_cols)
        .agg(
            F.sum("movements").alias("movements"),
            F.count("*").alias("shipments"),
            combine_digits(F.sum("high"), F.sum("low")).alias("total_weight_kg"),
        )
    )
    shipment_containers = with_month.select(
        "shipment_id", "arrival_month", "container_id"
    )
    container_counts = count_distinct_members(
        lanes, shipment_containers, "shipment_id", "container_id", "containers"
    )
    return skew_aware_lookup(totals, container_counts, group_cols).select(
        *group_cols, "movements", "shipments", "containers", "total_weight_kg"
    )
