"""Queries that parse and validate bronze rows and maintain the silver tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS, Feed
from quayflow.functions.times import truncate_to_day, wall_clock
from quayflow.jobs.audit import backlog, reconcile
from quayflow.jobs.maintenance import compact, replay_quarantine
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.queries.replay import (
    FINAL_RUN_TIME,
    CYCLE_RUN_TIMES,
    RunTimes,
    create_scratch_warehouse,
    iter_landing_intervals,
)
from quayflow.scratch import new_scratch_path
from quayflow.session import run_concurrently
from quayflow.sources.extracts import Extract
from quayflow.sources.tables import Table
from quayflow.streaming import hops
from quayflow.warehouse import Warehouse

# An initial backfill, followed by one incremental run over newly landed rows.
_TWO_RUN_TIMES = (CYCLE_RUN_TIMES[0], FINAL_RUN_TIME)


def silver_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed movements with lineage and ``error_reason``; writes nothing."""
    return Extract(spark, data_dir).checked(MOVEMENTS)


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed shipments with lineage and ``error_reason``; writes nothing."""
    return Extract(spark, data_dir).checked(SHIPMENTS)


def silver_customs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed customs decisions with lineage and ``error_reason``; writes nothing."""
    return Extract(spark, data_dir).checked(CUSTOMS)


def type_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed movement table: parse times and weight, uppercase status, derive dwell."""
    return _run_typing_stage(Extract(spark, data_dir), MOVEMENTS)


def type_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed shipment table, parsing planned arrival and departure times."""
    return _run_typing_stage(Extract(spark, data_dir), SHIPMENTS)


def type_customs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed customs table, parsing each decision's timestamp."""
    return _run_typing_stage(Extract(spark, data_dir), CUSTOMS)


def _run_typing_stage(extract: Extract, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(extract.spark, [feed])
    for interval in iter_landing_intervals(_TWO_RUN_TIMES):
        warehouse.raw(feed).append(interval.new(extract.raw(feed)))
        hops.type_new_rows(warehouse, feed)
    return warehouse.typed(feed).read().select(*feed.columns)


def split_movements(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Return the union of the clean and error movement tables, labeled by ``route``."""
    return _run_split_stage(Extract(spark, data_dir), MOVEMENTS, now)


def split_shipments(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Return the union of the clean and error shipment tables, labeled by ``route``."""
    return _run_split_stage(Extract(spark, data_dir), SHIPMENTS, now)


def split_customs(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Return the union of the clean and error customs tables, labeled by ``route``."""
    return _run_split_stage(Extract(spark, data_dir), CUSTOMS, now)


def _run_split_stage(extract: Extract, feed: Feed, now: datetime) -> DataFrame:
    warehouse = create_scratch_warehouse(extract.spark, [feed])
    typed_df = hops.parse_with_lineage(feed, extract.raw(feed))
    for interval in iter_landing_intervals(_TWO_RUN_TIMES):
        warehouse.typed(feed).append(interval.new(typed_df))
        hops.split_new_rows(warehouse, feed, now)
    tables_by_route = {"clean": warehouse.clean(feed), "error": warehouse.errors(feed)}
    combined_df = union_by_name(
        with_labels(table.read(), route=route)
        for route, table in tables_by_route.items()
    )
    return combined_df.select(
        *feed.columns, "route", "error_logged_time", "error_reason"
    )


def pending_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unprocessed bronze movements that landed after the typing stage last ran."""
    warehouse = create_scratch_warehouse(spark, [MOVEMENTS])
    raw_df = Extract(spark, data_dir).raw(MOVEMENTS)
    bronze_table = warehouse.raw(MOVEMENTS)
    processed_interval, pending_interval = iter_landing_intervals(_TWO_RUN_TIMES)
    bronze_table.append(processed_interval.new(raw_df))
    hops.type_new_rows(warehouse, MOVEMENTS)
    bronze_table.append(pending_interval.new(raw_df))
    return hops.pending_rows(warehouse, MOVEMENTS, "type")


def pending_typed_movements(
    spark: SparkSession, data_dir: str, clocks: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return the typed movements pending for the split stage when it lags typing by one run."""
    warehouse = create_scratch_warehouse(spark, [MOVEMENTS])
    _simulate_backlog(Extract(spark, data_dir), warehouse, clocks, MOVEMENTS)
    pending_df = hops.pending_rows(warehouse, MOVEMENTS, "split")
    return pending_df.select(*MOVEMENTS.columns, "source_file", "landed_at")


def stream_peek(
    spark: SparkSession, data_dir: str, clocks: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return each stage's backlog when the split stops after run 1 and typing after run 2."""
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        partial(_simulate_backlog, Extract(spark, data_dir), warehouse, clocks),
        FEEDS,
    )
    return backlog(warehouse)


def _simulate_backlog(
    extract: Extract, warehouse: Warehouse, clocks: RunTimes, feed: Feed
) -> None:
    for run_number, interval in enumerate(iter_landing_intervals(clocks), start=1):
        warehouse.raw(feed).append(interval.new(extract.raw(feed)))
        if run_number <= 2:
            hops.type_new_rows(warehouse, feed)
        if run_number == 1:
            hops.split_new_rows(warehouse, feed, interval.clock)


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    first_stop_time: datetime = datetime(2024, 2, 15),
) -> DataFrame:
    """Test recovery: interrupt each feed between stages, then mid-stage, resume and reconcile."""
    extract = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    is_before_stop = F.col("landed_at") < wall_clock(first_stop_time)

    def run_recovery_drill(feed: Feed) -> None:
        warehouse.raw(feed).append(extract.raw(feed).filter(is_before_stop))
        hops.type_new_rows(warehouse, feed)

        warehouse.raw(feed).append(extract.raw(feed).filter(~is_before_stop))
        hops.type_new_rows(warehouse, feed)
        _fail_split_before_checkpoint(warehouse, feed)

        hops.type_new_rows(warehouse, feed)
        hops.split_new_rows(warehouse, feed, FINAL_RUN_TIME)

    run_concurrently(spark, run_recovery_drill, FEEDS)
    return reconcile(warehouse)


def _fail_split_before_checkpoint(warehouse: Warehouse, feed: Feed) -> None:
    """Fail the split stage after it writes its rows but before it commits its checkpoint."""
    expected_message = "stopped by the recovery drill"

    def write_then_fail(typed_df: DataFrame, token: str) -> None:
        hops.write_clean_and_errors(
            warehouse, feed, typed_df, wall_clock(FINAL_RUN_TIME), token
        )
        raise RuntimeError(expected_message)

    reader = warehouse.reader(f"split_{feed.name}")
    try:
        reader.catch_up(reader.stream(warehouse.typed(feed)), write_then_fail)
    except StreamingQueryException as exc:
        if expected_message not in str(exc):
            raise


def replay_quarantined_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined movements with repaired timestamps, reporting old and new errors."""
    warehouse = create_scratch_warehouse(spark, [MOVEMENTS])
    bronze_table = warehouse.raw(MOVEMENTS)
    bronze_table.append(Extract(spark, data_dir).raw(MOVEMENTS))
    typed_df = hops.parse_with_lineage(MOVEMENTS, bronze_table.read_appends())
    hops.write_clean_and_errors(
        warehouse, MOVEMENTS, typed_df, wall_clock(FINAL_RUN_TIME)
    )
    return replay_quarantine(warehouse, MOVEMENTS)


def compact_clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition clean movements from landing to arrival date and summarize each partition."""
    date_columns = {
        "landed_date": truncate_to_day("landed_at"),
        "event_date": truncate_to_day(MOVEMENTS.event_time),
    }
    clean_df = Extract(spark, data_dir).clean(MOVEMENTS).withColumns(date_columns)
    table = Table(spark, new_scratch_path(spark, "clean-movements"), clean_df.schema)
    table.replace(clean_df.hint("rebalance", "landed_date"), by="landed_date")
    compact(table)
    return (
        table.read()
        .withColumn("file", F.col("_metadata.file_path"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("container_id").alias("containers"),
            F.sum("dwell_hours").alias("total_dwell_hours"),
            F.count_distinct("file").alias("file_count"),
        )
    )
