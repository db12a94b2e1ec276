"""Referential integrity checks between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.frames import with_labels, union_by_name


def unmatched_references(
    movements: DataFrame, shipments: DataFrame, customs: DataFrame
) -> DataFrame:
    """Find IDs that have clean rows in one feed but none in the related feed.

    The inputs are validated rows, both clean and rejected. ``in_quarantine`` distinguishes a
    related record that failed validation from one that never arrived.
    """
    unmatched_shipments = _find_unmatched_keys(
        movements, shipments, "shipment_id", "SHIPMENT"
    )
    return unmatched_shipments.unionByName(
        _find_unmatched_keys(movements, customs, "container_id", "CUSTOMS")
    )


def _find_unmatched_keys(
    movements: DataFrame, related: DataFrame, key: str, related_label: str
) -> DataFrame:
    """Find unmatched keys in both directions with a single aggregation instead of four joins."""
    combined = union_by_name(
        [with_labels(movements, moved=True), with_labels(related, moved=False)]
    )
    is_clean = F.isnull("error_reason")
    clean_side = F.when(is_clean, F.col("moved"))
    mismatch_kind = F.when(
        F.max(clean_side), f"MOVEMENT_WITHOUT_{related_label}"
    ).otherwise(f"{related_label}_WITHOUT_MOVEMENT")
    return (
        combined.dropna(subset=key)
        .groupBy(F.col(key).alias("ref_id"))
        .agg(
            mismatch_kind.alias("kind"),
            F.count_if(is_clean).alias("row_count"),
            (F.min("moved") != F.max("moved")).alias("in_quarantine"),
            (F.min(clean_side) == F.max(clean_side)).alias("clean_on_one_side"),
        )
        .filter("clean_on_one_side")
        .select("kind", "ref_id", "row_count", "in_quarantine")
    )
