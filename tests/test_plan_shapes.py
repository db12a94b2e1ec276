"""Test physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quayflow.cli import get_predefined_queries
from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS
from quayflow.plans.star import movement_fact
from quayflow.settings import FAN_OUT_ROWS
from tests.made_up import make_raw_df, row, write_extract
from tests.support import get_data_dir, get_physical_plan, settings

QUERIES = get_predefined_queries()

# Disable auto-broadcast, split scans into several tasks and lower AQE skew thresholds to a few KB.
SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


def find_operators(plan: str, pattern: str) -> list[str]:
    return re.findall(rf"^\(\d+\) \w*{pattern}.*", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def skewed_extract(tmp_path_factory):
    """Write an extract where one shipment and one container each hold a third of the movements."""
    movements = [
        row(
            MOVEMENTS,
            shipment_id="S0" if i % 3 == 0 else f"S{i}",
            container_id="C0" if i % 3 == 1 else f"C{i}",
            terminal_id=f"T{i * i % 97}",
            arrival_time=str(datetime(2024, 3, 1) - timedelta(minutes=37 * i)),
        )
        for i in range(12_000)
    ]
    return write_extract(
        tmp_path_factory.mktemp("skewed"),
        movements=movements,
        shipments=[
            row(SHIPMENTS, shipment_id="S0", vessel_name="Aurora", voyage_no="1")
        ],
        customs=[row(CUSTOMS, container_id="C0")],
    )


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        ("avg_dwell_by_carrier", 1),
        ("fact_fanout_audit", 2),
        ("join_customs", 1),
        ("vessel_calls", 1),
    ],
)
def test_aqe_splits_skewed_joins(spark, skewed_extract, query, joins):
    with settings(spark, SMALL_CLUSTER):
        result_df = QUERIES[query](spark, skewed_extract)
        result_df.collect()
    assert (
        len(find_operators(get_physical_plan(result_df), r"Join\(skew=true\)")) >= joins
    )


@pytest.mark.parametrize(
    ("feed", "hot_movements"),
    [(CUSTOMS, 1), (SHIPMENTS, 1), (CUSTOMS, 60)],
    ids=["customs", "shipments", "both_sides"],
)
def test_hot_key_in_joined_feed_is_spread_across_partitions(spark, feed, hot_movements):
    def make_skewed_df(feed, hot_count):
        keys = [0] * hot_count + list(range(1, 4_001))
        id_fields = [
            {"container_id": f"C{key}", "shipment_id": f"S{key}"} for key in keys
        ]
        attributes = [
            {"vessel_name": str(i), "import_export": str(i)} for i in range(len(keys))
        ]
        raw_rows = [
            row(feed, **ids, **attrs) for ids, attrs in zip(id_fields, attributes)
        ]
        return feed.clean(make_raw_df(spark, feed, raw_rows))

    hot_counts = {MOVEMENTS: hot_movements, SHIPMENTS: 1, CUSTOMS: 1} | {feed: 2_000}
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        FAN_OUT_ROWS.name: 50,
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1} | no_coalesce_conf
    ):
        fact_df = movement_fact(*[make_skewed_df(*item) for item in hot_counts.items()])
        partition_sizes = [
            count
            for _, count in fact_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000 + 2_000 * hot_movements
    assert max(partition_sizes) < 0.3 * 2_000 * hot_movements


def test_lookback_filter_is_pushed_down(spark):
    plan = get_physical_plan(QUERIES["lookback_filter"](spark, get_data_dir("sf0.001")))
    assert "GreaterThanOrEqual(arrival_time,2024-03-30)" in plan


def test_throughput_prunes_columns_parses_once_and_shuffles_once(spark):
    plan = get_physical_plan(
        QUERIES["daily_container_throughput"](spark, get_data_dir("sf0.001"))
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.replace(":string", "").split(",") == MOVEMENTS.raw_columns[:5]
    assert "IsNotNull(container_id)" in plan
    assert plan.count("RLIKE") == 2
    assert len(find_operators(plan, "Exchange")) == 1


@pytest.mark.parametrize(
    "query", ["customs_arrival_asof", "hold_release_times", "overlapping_stays"]
)
def test_unskewed_timeline_queries_use_one_shuffle_and_no_join(spark, query):
    plan = get_physical_plan(QUERIES[query](spark, get_data_dir("sf0.001")))
    assert len(find_operators(plan, "Exchange")) == 1
    assert not find_operators(plan, "Join")


def test_longest_stays_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(QUERIES["longest_stays"](spark, get_data_dir("sf0.001")))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        "fact_cube",
        "resent_files",
        "unusual_terminal_days",
        "weight_outliers",
        "yard_occupancy_hourly",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, query):
    plan = get_physical_plan(QUERIES[query](spark, get_data_dir("sf0.001")))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
