"""Near-duplicate clusters: connected components labelled by their smallest row id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.components import connected_components
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``component_id``, the component's smallest ``first_id``.

    A ``node`` represents all rows with identical content, and ``edges`` (``src``, ``dst``) connect
    nodes, so exact duplicates never expand into pairs. The component and id tables are never
    broadcast: they can have one row per node and take many times their stored size in memory.
    """
    members = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_lookup(members, component_ids.hint("merge"), ["component"]).drop(
        "first_id"
    )
