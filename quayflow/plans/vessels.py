"""Vessel calls: planned ETA and ETD compared with actual container arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.operators.asof import asof_join
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.operators.ordered import SUM, Ordering
from quayflow.operators.skew import skew_aware_lookup
from quayflow.operators.unions import split_shared_sets
from quayflow.scratch import materialize

VESSEL_CALL_KEY = ("vessel_name", "voyage_no")


def vessel_calls(shipments: DataFrame, movements: DataFrame) -> DataFrame:
    """Return one summary row per vessel call.

    Each container is counted once, at its earliest arrival across the call's shipments.
    """
    bookings = shipments.dropna(subset=VESSEL_CALL_KEY)
    calls = bookings.groupBy(*VESSEL_CALL_KEY).agg(
        F.min("eta").alias("planned_eta"),
        F.max("etd").alias("planned_etd"),
        F.count_distinct("shipment_id").alias("shipments"),
    )
    call_shipments = bookings.select("shipment_id", *VESSEL_CALL_KEY).distinct()
    standing_shipments, regular_shipments = split_shared_sets(
        call_shipments, movements, "shipment_id"
    )
    containers = _get_first_arrivals(movements, regular_shipments, *VESSEL_CALL_KEY)
    if standing_shipments is not None:
        return _aggregate_with_standing_shipments(
            calls, containers, standing_shipments, movements
        )
    return (
        containers.join(calls, list(VESSEL_CALL_KEY), "right")
        .groupBy(*calls.columns)
        .agg(
            F.count("arrived").alias("containers"),
            F.min("arrived").alias("first_arrival"),
            F.max("arrived").alias("last_arrival"),
            _count_late(F.col("arrived")).alias("after_etd"),
        )
    )


def _get_first_arrivals(
    movements: DataFrame, shipments: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        skew_aware_lookup(movements, shipments, ["shipment_id"], "inner")
        .groupBy(*group_cols, "container_id")
        .agg(F.min("arrival_time").alias("arrived"))
    )


def _count_late(arrival_time: Column) -> Column:
    return F.count_if(arrival_time > F.col("planned_etd"))


def _aggregate_with_standing_shipments(
    calls: DataFrame,
    containers: DataFrame,
    standing_shipments: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Aggregate each call's standing (widely shared) shipment, then adjust for its other shipments.

    A container that also appears on another of the call's shipments must not be double-counted,
    and may have an earlier arrival on that shipment.
    """
    ranked_arrivals = materialize(
        _rank_containers_latest_first(
            movements, standing_shipments.select("shipment_id").distinct()
        )
    )
    totals = _compute_standing_totals(calls, standing_shipments, ranked_arrivals)
    combined = union_by_name(
        [
            totals,
            _select_candidate_containers(
                containers, standing_shipments, ranked_arrivals
            ),
        ]
    )
    arrival_time = F.least("arrived", "queued")
    container_count_delta = F.count_if(F.isnotnull("arrived") & F.isnull("queued"))
    late_count_delta = _count_late(arrival_time) - _count_late(F.col("queued"))
    return (
        combined.join(calls, list(VESSEL_CALL_KEY), "right")
        .groupBy(*calls.columns)
        .agg(
            (F.zeroifnull(F.max("size")) + container_count_delta).alias("containers"),
            F.min(F.coalesce(arrival_time, "earliest")).alias("first_arrival"),
            F.max(arrival_time).alias("last_arrival"),
            (F.zeroifnull(F.max("late")) + late_count_delta).alias("after_etd"),
        )
    )


def _rank_containers_latest_first(
    movements: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Rank each shipment's containers by first arrival (``queued``); ``place`` 1 is the latest."""
    arrivals = _get_first_arrivals(movements, shipments, "shipment_id")
    ordering = (
        Ordering(["shipment_id"], ["arrived", "container_id"])
        .in_time_pieces()
        .reversed()
    )
    return ordering.fold_earlier(arrivals, "later", SUM, F.lit(1)).select(
        "shipment_id",
        "container_id",
        F.col("arrived").alias("queued"),
        (F.zeroifnull("later") + 1).alias("place"),
    )


def _compute_standing_totals(
    calls: DataFrame, standing_shipments: DataFrame, ranked_arrivals: DataFrame
) -> DataFrame:
    """Compute ``size``, ``earliest`` arrival and ``late`` count of each call's standing shipment."""
    totals = ranked_arrivals.groupBy("shipment_id").agg(
        F.count("*").alias("size"), F.min("queued").alias("earliest")
    )
    counts_at_or_after = ranked_arrivals.groupBy("shipment_id", "queued").agg(
        F.max("place").alias("late")
    )
    deadlines = skew_aware_lookup(
        standing_shipments, calls, VESSEL_CALL_KEY
    ).withColumn("too_late", F.timestamp_add("MICROSECOND", F.lit(1), "planned_etd"))
    late_counts = asof_join(
        deadlines, counts_at_or_after, "shipment_id", "too_late", "queued", forward=True
    )
    return skew_aware_lookup(late_counts, totals, ["shipment_id"]).select(
        *VESSEL_CALL_KEY, "size", "earliest", "late"
    )


def _select_candidate_containers(
    containers: DataFrame, standing_shipments: DataFrame, ranked_arrivals: DataFrame
) -> DataFrame:
    """Select each call's regular containers and its standing shipment's last-arrival candidates.

    The latest container exclusive to the standing shipment is ranked either first or immediately
    after a container that also appears on one of the call's regular shipments.
    """
    matched = skew_aware_lookup(
        skew_aware_lookup(containers, standing_shipments, VESSEL_CALL_KEY),
        ranked_arrivals,
        ["shipment_id", "container_id"],
    )
    next_rank = (F.col("place") + 1).alias("place")
    successor_ranks = matched.dropna(subset="place").select(
        *standing_shipments.columns, next_rank
    )
    candidate_ranks = union_by_name(
        [with_labels(standing_shipments, place=1), successor_ranks]
    )
    return (
        union_by_name(
            [
                matched,
                skew_aware_lookup(
                    candidate_ranks, ranked_arrivals, ["shipment_id", "place"], "inner"
                ),
            ]
        )
        .groupBy(*VESSEL_CALL_KEY, "container_id")
        .agg(F.min("arrived").alias("arrived"), F.min("queued").alias("queued"))
    )
