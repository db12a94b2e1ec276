"""Graph analysis of ports linked by shipping lanes and shipments linked by shared containers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import PLACEHOLDER_CONTAINER, REPOSITIONING_SHIPMENT
from quayflow.operators.components import connected_components
from quayflow.operators.graphs import page_rank, shortest_paths
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize


def _get_lane_edges(shipments: DataFrame) -> DataFrame:
    lanes = shipments.select("origin_port", "destination_port", "shipment_id")
    return lanes.toDF("src", "dst", "shipment_id").filter(F.col("src") != F.col("dst"))


def compute_port_reachability(shipments: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for each port pair reachable via shipping lanes."""
    return shortest_paths(_get_lane_edges(shipments)).toDF(
        "from_port", "to_port", "legs"
    )


def compute_port_pagerank(shipments: DataFrame) -> DataFrame:
    """Compute each port's PageRank, weighting lanes by their distinct shipment count."""
    weight = F.count_distinct("shipment_id").alias("weight")
    ranked = page_rank(_get_lane_edges(shipments).groupBy("src", "dst").agg(weight))
    return ranked.toDF("port", "score", "inbound_shipments", "outbound_shipments")


def group_linked_shipments(movements: DataFrame) -> DataFrame:
    """Group shipments connected by shared containers, labeling each group with its smallest ID.

    The placeholder container and the repositioning shipment create no edges. Each container's
    shipments link to a single representative, which connects them without generating all pairs.
    """
    container_shipments = movements.select("container_id", "shipment_id").filter(
        (F.col("container_id") != PLACEHOLDER_CONTAINER)
        & (F.col("shipment_id") != REPOSITIONING_SHIPMENT)
    )
    representatives = container_shipments.groupBy("container_id").agg(
        F.min("shipment_id").alias("dst")
    )
    edges = (
        skew_aware_lookup(container_shipments, representatives, ["container_id"])
        .select(F.col("shipment_id").alias("src"), "dst")
        .filter(F.col("src") != F.col("dst"))
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "shipment_id"
    )
    members = materialize(
        movements.select("shipment_id")
        .distinct()
        .join(components, "shipment_id", "left")
        .withColumn("component", F.coalesce("component", "shipment_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("shipment_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_aware_lookup(members, groups, ["component"]).drop("component")
