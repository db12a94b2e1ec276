"""The star schema: three dimensions and the movement fact table, built from clean rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.asof import asof_join
from quayflow.operators.skew import skew_aware_left_join, skew_aware_lookup
from quayflow.plans.customs import status_precedence
from quayflow.plans.shipments import current_shipments

# Columns that each feed contributes to the fact table.
MOVEMENT_COLUMNS = (
    "container_id",
    "shipment_id",
    "terminal_id",
    "arrival_time",
    "departure_time",
    "dwell_hours",
    "weight_kg",
)
SHIPMENT_COLUMNS = ("carrier", "vessel_name", "origin_port", "destination_port")
CUSTOMS_COLUMNS = ("import_export", "clearance_status", "clearance_time")
FACT_COLUMNS = (*MOVEMENT_COLUMNS, *SHIPMENT_COLUMNS, *CUSTOMS_COLUMNS)

_MEASURES = ("fact_rows", "dwell_total")

FACT_TABLE = "fact_container_movement"
STAR_COLUMNS = {
    "dim_container": ("container_id",),
    "dim_shipment": (
        "shipment_id",
        "vessel_name",
        "carrier",
        "origin_port",
        "destination_port",
        "voyage_no",
    ),
    "dim_terminal": ("terminal_id",),
    FACT_TABLE: FACT_COLUMNS,
}


def build_dimension(name: str, clean_df: DataFrame) -> DataFrame:
    """Return the distinct rows of a dimension. A revised shipment appears once per variant."""
    return clean_df.select(*STAR_COLUMNS[name]).distinct()


def join_shipments(movements: DataFrame, shipments: DataFrame) -> DataFrame:
    """Left join movements to shipments, producing one row per matching shipment record."""
    return skew_aware_left_join(
        movements, shipments.select("shipment_id", *SHIPMENT_COLUMNS), "shipment_id"
    )


def join_customs(movements: DataFrame, customs: DataFrame) -> DataFrame:
    """Left join each movement to every customs decision for its container, regardless of time."""
    return skew_aware_left_join(
        movements, customs.select("container_id", *CUSTOMS_COLUMNS), "container_id"
    )


def movement_fact(
    movements: DataFrame, shipments: DataFrame, customs: DataFrame
) -> DataFrame:
    """Join movements to shipment details and customs decisions. Duplicate join keys fan out."""
    base_movements = movements.select(*MOVEMENT_COLUMNS)
    shipment_details = shipments.select("shipment_id", *SHIPMENT_COLUMNS)
    fact = skew_aware_left_join(
        base_movements,
        shipment_details,
        "shipment_id",
        lambda df: join_customs(df, customs),
    )
    return fact.select(*FACT_COLUMNS)


def build_star_tables(
    movements: DataFrame, shipments: DataFrame, customs: DataFrame
) -> dict[str, DataFrame]:
    """Build the four star schema tables, keyed by table name."""
    sources = {
        "dim_container": movements,
        "dim_shipment": shipments,
        "dim_terminal": movements,
    }
    dimensions = {
        name: build_dimension(name, clean_df) for name, clean_df in sources.items()
    }
    return dimensions | {FACT_TABLE: movement_fact(movements, shipments, customs)}


def build_weighted_fact(
    movements: DataFrame, shipments: DataFrame, customs: DataFrame
) -> DataFrame:
    """Return one row per movement, with its row count in ``movement_fact`` as ``fact_rows``."""
    with_customs = apply_join_fanout(
        with_measures(movements.select(*MOVEMENT_COLUMNS)), customs, "container_id"
    )
    return apply_join_fanout(with_customs, shipments, "shipment_id")


def compute_fact_totals(
    movements: DataFrame,
    shipments: DataFrame,
    customs: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``sum_measures(movement_fact(...), group_cols)`` without materializing the fan-out.

    Customs decisions are counted per container and joined first. Movements are then pre-aggregated
    per shipment, so only the totals are joined to its carriers, however many there are.
    """
    shipment_cols = [name for name in group_cols if name in SHIPMENT_COLUMNS]
    customs_cols = [name for name in group_cols if name in CUSTOMS_COLUMNS]
    with_customs = apply_join_fanout(
        with_measures(movements), customs, "container_id", customs_cols
    )
    non_shipment_cols = [name for name in group_cols if name not in shipment_cols]
    per_shipment = sum_measures(with_customs, ["shipment_id", *non_shipment_cols])
    return sum_measures(
        apply_join_fanout(per_shipment, shipments, "shipment_id", shipment_cols),
        group_cols,
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add the ``fact_rows`` weight (initially 1) and ``dwell_total``, unless already weighted."""
    if "fact_rows" in df.columns:
        return df
    dwell_hours = F.col("dwell_hours").cast("double")
    return df.withColumns(
        {"fact_rows": F.lit(1).cast("long"), "dwell_total": dwell_hours}
    )


def sum_measures(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``fact_rows`` and ``dwell_total`` per group, from fact rows or finer-grained totals."""
    return (
        with_measures(df)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )


def apply_join_fanout(
    left: DataFrame, right: DataFrame, join_key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Multiply the measures in ``left`` by the number of matches in ``right`` per ``group_cols``.

    Unmatched rows keep their measures, as in a left join.
    """
    match_counts = right.groupBy(join_key, *group_cols).agg(
        F.count("*").alias("partners")
    )
    fanout = F.coalesce("partners", F.lit(1))
    scaled_measures = {name: F.col(name) * fanout for name in _MEASURES}
    return (
        skew_aware_lookup(left, match_counts, [join_key])
        .withColumns(scaled_measures)
        .drop("partners")
    )


def build_movement_grain_fact(
    movements: DataFrame, shipments: DataFrame, customs: DataFrame
) -> DataFrame:
    """Build one fact row per movement, with its current shipment and decision as of departure."""
    decisions = customs.select(
        "container_id",
        "clearance_time",
        status_precedence().alias("precedence"),
        "clearance_status",
        "import_export",
    )
    base_movements = movements.select(*MOVEMENT_COLUMNS)
    with_customs = asof_join(
        base_movements, decisions, "container_id", "departure_time", "clearance_time"
    )
    return skew_aware_lookup(
        with_customs, current_shipments(shipments), ["shipment_id"]
    ).select(*FACT_COLUMNS)
