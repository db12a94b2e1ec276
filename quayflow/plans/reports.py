"""Business reports over the movement fact table.

Each report accepts either the stored fact table or the output of ``compute_fact_totals`` and
returns the same result. Reports count fact rows, not distinct containers; ``audit_fanout``
quantifies the difference.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.operators.frames import union_by_name
from quayflow.operators.sizing import tasks_for
from quayflow.operators.skew import detect_hot_keys, skew_aware_lookup
from quayflow.operators.unions import distinct_by_member, count_distinct_members
from quayflow.plans.star import apply_join_fanout, sum_measures, with_measures
from quayflow.scratch import materialize

# Maps each of the three standard reports to its grouping column.
REPORT_COLUMNS = {
    "containers_per_terminal": "terminal_id",
    "avg_dwell_by_carrier": "carrier",
    "clearance_status_counts": "clearance_status",
}
_CUBE_COLUMNS = tuple(REPORT_COLUMNS.values())


def _mean_dwell() -> Column:
    return (F.col("dwell_total") / F.col("fact_rows")).alias("avg_dwell_hours")


def containers_per_terminal(fact: DataFrame) -> DataFrame:
    """Return the container volume of each terminal, measured in fact rows."""
    count = F.col("fact_rows").alias("container_count")
    return sum_measures(fact, ["terminal_id"]).select("terminal_id", count)


def avg_dwell_by_carrier(fact: DataFrame) -> DataFrame:
    """Return the average dwell time per carrier. Unknown shipments have a null carrier."""
    return sum_measures(fact, ["carrier"]).select("carrier", _mean_dwell())


def clearance_status_counts(fact: DataFrame) -> DataFrame:
    """Count fact rows per unnormalized customs status. A null status means no decision."""
    count = F.col("fact_rows").alias("total_containers")
    return sum_measures(fact, ["clearance_status"]).select("clearance_status", count)


def build_all_reports(fact: DataFrame) -> DataFrame:
    """Return all three reports in long format, using a single scan of the fact table."""
    report_keys = [
        F.struct(F.lit(report).alias("report"), F.col(column).alias("group_value"))
        for report, column in REPORT_COLUMNS.items()
    ]
    exploded = sum_measures(fact, _CUBE_COLUMNS).select(
        "*", F.inline(F.array(*report_keys))
    )
    avg_dwell = F.when(F.col("report") == "avg_dwell_by_carrier", _mean_dwell())
    totals = sum_measures(exploded, ["report", "group_value"])
    return totals.withColumn("avg_dwell_hours", avg_dwell).drop("dwell_total")


def cube(movements: DataFrame, shipments: DataFrame, customs: DataFrame) -> DataFrame:
    """Build a cube over the three report dimensions, with exact distinct container counts.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 terminal, 2 carrier, 1 status. Carriers
    are joined last to avoid duplicating a shipment's rows for every carrier that announced it.
    """
    group_cols = ["shipment_id", "terminal_id", "clearance_status"]
    with_customs = apply_join_fanout(
        with_measures(movements), customs, "container_id", ["clearance_status"]
    )
    with_customs = materialize(
        with_customs.select("container_id", *group_cols, "fact_rows", "dwell_total")
    )
    num_partitions = tasks_for(with_customs.sparkSession, with_customs.count())
    # Salt hot keys so that a single task does not receive most of a large shipment's rows.
    is_hot_key = detect_hot_keys(with_customs, group_cols)
    salt = F.pmod(F.xxhash64("container_id"), F.lit(num_partitions))
    salted = with_customs.withColumn(
        "lot", F.lit(0) if is_hot_key is None else F.when(is_hot_key, salt)
    )
    per_shipment = sum_measures(
        salted.repartition(num_partitions, *group_cols, "lot"), [*group_cols, "lot"]
    ).drop("lot")
    with_carriers = materialize(
        apply_join_fanout(per_shipment, shipments, "shipment_id", ["carrier"])
    )

    cube_keys = ["rolled_up", *_CUBE_COLUMNS]
    totals = sum_measures(
        _expand_grouping_sets(sum_measures(with_carriers, _CUBE_COLUMNS), range(8)),
        cube_keys,
    )
    shipment_containers = with_customs.select("container_id", *group_cols)
    # Partition by container before expanding, to avoid shuffling it once per grouping set.
    by_container = distinct_by_member(
        shipment_containers.drop("shipment_id"), "container_id", num_partitions
    )
    all_carrier_counts = (
        _expand_grouping_sets(by_container, (2, 3, 6, 7))
        .groupBy("rolled_up", "terminal_id", "clearance_status")
        .agg(F.count_distinct("container_id").alias("containers"))
    )
    carriers = with_carriers.select("shipment_id", "carrier").distinct()
    expand_carrier_levels = partial(_expand_grouping_sets, levels=(0, 1, 4, 5))
    per_carrier_counts = count_distinct_members(
        carriers,
        shipment_containers,
        "shipment_id",
        "container_id",
        "containers",
        expand_carrier_levels,
    )
    with_counts = skew_aware_lookup(
        totals, union_by_name([all_carrier_counts, per_carrier_counts]), cube_keys
    )
    return with_counts.select(*cube_keys, "fact_rows", "containers", _mean_dwell())


def _expand_grouping_sets(rows: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Replicate each row per grouping level, setting that level's rolled-up columns to null."""
    masked_cols = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(_CUBE_COLUMNS))
        if name in rows.columns
    }
    exploded = rows.withColumn("rolled_up", F.explode(F.lit(list(levels))))
    return exploded.withColumns(masked_cols)


def audit_fanout(weighted_fact: DataFrame) -> DataFrame:
    """Count containers, movements and fact rows per terminal from a weighted movement fact."""
    return weighted_fact.groupBy("terminal_id").agg(
        F.count_distinct("container_id").alias("containers"),
        F.count("*").alias("movements"),
        F.sum("fact_rows").alias("fact_rows"),
        F.max("fact_rows").alias("max_fanout"),
    )
