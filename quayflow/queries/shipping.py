"""Queries on carriers, vessels, trade lanes and the port network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import MOVEMENTS, SHIPMENTS
from quayflow.plans import network, shipments, vessels
from quayflow.sources.extracts import Extract


def trade_lane_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments, containers and weight by trade lane and month."""
    extract = Extract(spark, data_dir)
    return shipments.compute_lane_volume(
        extract.clean(SHIPMENTS), extract.clean(MOVEMENTS)
    )


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by shipment on-time rate within each month."""
    extract = Extract(spark, data_dir)
    return shipments.carrier_punctuality(
        extract.clean(SHIPMENTS), extract.clean(MOVEMENTS)
    )


def vessel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vessel call's planned window with its containers' actual arrival times."""
    extract = Extract(spark, data_dir)
    return vessels.vessel_calls(extract.clean(SHIPMENTS), extract.clean(MOVEMENTS))


def port_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reachable port pairs with the minimum number of legs between them."""
    return network.compute_port_reachability(Extract(spark, data_dir).clean(SHIPMENTS))


def port_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's PageRank in the shipment network."""
    return network.compute_port_pagerank(Extract(spark, data_dir).clean(SHIPMENTS))


def linked_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipments connected by shared containers, to trace a suspect container's impact."""
    return network.group_linked_shipments(Extract(spark, data_dir).clean(MOVEMENTS))
