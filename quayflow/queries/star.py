"""Queries for the star schema, related shipment tables and business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from quayflow.feeds import FEEDS, MOVEMENTS, SHIPMENTS
from quayflow.functions.times import wall_clock
from quayflow.plans import reports, shipments, star
from quayflow.queries.replay import (
    CYCLE_RUN_TIMES,
    RunTimes,
    create_scratch_warehouse,
    iter_landing_intervals,
    stored,
)
from quayflow.scratch import new_scratch_path
from quayflow.sources.extracts import Extract
from quayflow.sources.keyed import KeyedTable


def _read_clean_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Extract(spark, data_dir).clean(feed) for feed in FEEDS]


def _compute_fact_totals(
    spark: SparkSession, data_dir: str, group_column: str
) -> DataFrame:
    return star.compute_fact_totals(*_read_clean_feeds(spark, data_dir), [group_column])


def _replace_gold_table(table_name: str, df: DataFrame) -> DataFrame:
    table = create_scratch_warehouse(df.sparkSession).tables[table_name]
    table.replace(df)
    return table.read()


def _materialize_dimension(table_name: str, clean_df: DataFrame) -> DataFrame:
    return _replace_gold_table(table_name, star.build_dimension(table_name, clean_df))


def dim_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the container dimension from clean movements."""
    return _materialize_dimension(
        "dim_container", Extract(spark, data_dir).clean(MOVEMENTS)
    )


def dim_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shipment dimension with every variant of each clean shipment."""
    return _materialize_dimension(
        "dim_shipment", Extract(spark, data_dir).clean(SHIPMENTS)
    )


def dim_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the terminal dimension from clean movements, including the null terminal."""
    return _materialize_dimension(
        "dim_terminal", Extract(spark, data_dir).clean(MOVEMENTS)
    )


def join_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean movements to the carrier, vessel and lane of every matching shipment row."""
    movements_df, shipments_df, _ = _read_clean_feeds(spark, data_dir)
    return star.join_shipments(movements_df.select(*MOVEMENTS.columns), shipments_df)


def join_customs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean movements to every customs decision for their container."""
    movements_df, _, customs_df = _read_clean_feeds(spark, data_dir)
    return star.join_customs(movements_df.select(*MOVEMENTS.columns), customs_df)


def fact_container_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table, joining movements to all matching shipment and customs rows."""
    return _replace_gold_table(
        star.FACT_TABLE, star.movement_fact(*_read_clean_feeds(spark, data_dir))
    )


def fact_one_row_per_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per movement, with current shipment details and decision at departure."""
    return stored(star.build_movement_grain_fact(*_read_clean_feeds(spark, data_dir)))


def merge_current_shipments(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Maintain one current row per shipment by upserting newly landed rows at each run time."""
    clean_df = Extract(spark, data_dir).clean(SHIPMENTS)
    schema = SHIPMENTS.schema.add("last_updated_ts", TimestampNTZType())
    table = KeyedTable(
        spark, new_scratch_path(spark, "current-shipments"), schema, ["shipment_id"]
    )
    for interval in iter_landing_intervals(run_times):
        latest_df = shipments.current_shipments(interval.new(clean_df))
        table.upsert(
            latest_df.withColumn("last_updated_ts", wall_clock(interval.clock))
        )
    return table.read()


def shipment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each shipment's version history with validity intervals."""
    return stored(
        shipments.build_version_history(Extract(spark, data_dir).clean(SHIPMENTS))
    )


def containers_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per terminal."""
    return reports.containers_per_terminal(
        _compute_fact_totals(spark, data_dir, "terminal_id")
    )


def avg_dwell_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dwell hours per carrier over the fact rows."""
    return reports.avg_dwell_by_carrier(
        _compute_fact_totals(spark, data_dir, "carrier")
    )


def clearance_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per customs status."""
    return reports.clearance_status_counts(
        _compute_fact_totals(spark, data_dir, "clearance_status")
    )


def fact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fact rows into a cube over terminal, carrier and customs status."""
    return reports.cube(*_read_clean_feeds(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate shipment and customs join keys inflate terminal container counts."""
    return reports.audit_fanout(
        star.build_weighted_fact(*_read_clean_feeds(spark, data_dir))
    )
