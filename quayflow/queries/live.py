"""Queries that replay an extract through the live views, restarting streams between batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import Feed
from quayflow.functions.times import wall_clock
from quayflow.queries.replay import (
    CYCLE_RUN_TIMES,
    RunTimes,
    create_scratch_warehouse,
    iter_landing_intervals,
)
from quayflow.session import run_concurrently
from quayflow.sources.extracts import Extract
from quayflow.streaming import aggregates
from quayflow.streaming.dedup import UniqueMovements
from quayflow.streaming.hops import write_clean_and_errors, parse_with_lineage
from quayflow.streaming.joins import LiveFact, StayDecisions
from quayflow.streaming.overdue_holds import OverdueHolds
from quayflow.streaming.views import LiveView
from quayflow.warehouse import Warehouse


def stream_error_rate(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Compute each feed's rejection rate over sliding windows."""
    return _replay_live_view(
        Extract(spark, data_dir), aggregates.ErrorRate, run_times, _append_typed
    )


def consolidate_stays(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Merge open, closed and corrected records into one current row per container stay."""
    return _replay_live_view(
        Extract(spark, data_dir), aggregates.CurrentStays, run_times, _append_typed
    )


def stream_terminal_flow(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Count hourly arrivals and departures per terminal."""
    return _replay_live_view(
        Extract(spark, data_dir), aggregates.TerminalFlow, run_times
    )


def stream_fact_upkeep(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Update the movement fact table as shipments, decisions and movements land in any order."""
    return _replay_live_view(Extract(spark, data_dir), LiveFact, run_times)


def stream_dedup_movements(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Deduplicate the stream of clean movements."""
    return _replay_live_view(Extract(spark, data_dir), UniqueMovements, run_times)


def stream_customs_state(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Track each container's current customs status, handling out-of-order decisions."""
    return _replay_live_view(
        Extract(spark, data_dir), aggregates.CustomsState, run_times
    )


def stream_shipment_progress(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Track each shipment from announcement to first arrival, whichever feed lands first."""
    return _replay_live_view(
        Extract(spark, data_dir), aggregates.ShipmentProgress, run_times
    )


def stream_stay_decisions(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Join each stay to the customs decisions made during it."""
    return _replay_live_view(Extract(spark, data_dir), StayDecisions, run_times)


def stream_overdue_holds(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return alerts for holds and scan orders that were not released within 24 hours."""
    return _replay_live_view(Extract(spark, data_dir), OverdueHolds, run_times)


def _append_typed(
    warehouse: Warehouse, feed: Feed, typed: DataFrame, now: datetime
) -> None:
    warehouse.typed(feed).append(typed)


def _append_validated(
    warehouse: Warehouse, feed: Feed, typed: DataFrame, now: datetime
) -> None:
    write_clean_and_errors(warehouse, feed, typed, wall_clock(now))


def _replay_live_view(
    extract: Extract,
    view_cls: type[LiveView],
    run_times: RunTimes,
    append_batch: Callable[
        [Warehouse, Feed, DataFrame, datetime], None
    ] = _append_validated,
) -> DataFrame:
    """Append each landing interval's rows to the silver tables, updating the view after each."""
    warehouse = create_scratch_warehouse(extract.spark, view_cls.feeds)
    view = view_cls(warehouse)
    typed_by_feed = {
        feed: parse_with_lineage(feed, extract.raw(feed)) for feed in view_cls.feeds
    }
    for interval in iter_landing_intervals(run_times):
        batches = [
            (feed, interval.new(df), interval.clock)
            for feed, df in typed_by_feed.items()
        ]
        run_concurrently(
            extract.spark, lambda batch: append_batch(warehouse, *batch), batches
        )
        view.update(interval.clock)
    return view.read()
