"""Daily KPI queries: full-history backfills and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS
from quayflow.jobs.gold import refresh_kpi
from quayflow.operators.frames import union_by_name
from quayflow.plans import kpis
from quayflow.plans.customs import with_arrival
from quayflow.plans.shipments import with_actual_arrival
from quayflow.queries.replay import (
    FINAL_RUN_TIME,
    CYCLE_RUN_TIMES,
    RunTimes,
    create_scratch_warehouse,
    iter_landing_intervals,
)
from quayflow.sources.extracts import Extract


def shipment_actual_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrived shipment with its ETA and its first container's arrival time."""
    extract = Extract(spark, data_dir)
    return with_actual_arrival(extract.clean(SHIPMENTS), extract.clean(MOVEMENTS))


def customs_arrival_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each customs decision to its container's latest arrival, adding elapsed hours."""
    extract = Extract(spark, data_dir)
    raw_keys_df = union_by_name(
        extract.raw(feed).select("container_id") for feed in (CUSTOMS, MOVEMENTS)
    )
    return with_arrival(
        extract.clean(CUSTOMS), extract.clean(MOVEMENTS), all_keys=raw_keys_df
    )


def lookback_filter(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Return clean movements in the lookback window, from the start of the day before ``now``."""
    recent_df = Extract(spark, data_dir).clean(MOVEMENTS, kpis.lookback_start(now))
    return recent_df.select(*MOVEMENTS.columns)


def daily_container_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements per terminal and arrival date over the full history."""
    return kpis.daily_throughput(Extract(spark, data_dir).clean(MOVEMENTS))


def shipment_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily shipment on-time rate over the full history."""
    return kpis.daily_on_time(shipment_actual_arrival(spark, data_dir))


def customs_clearance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily decision counts, mean clearance time and delay counts over the full history."""
    return kpis.daily_clearance(customs_arrival_asof(spark, data_dir))


def refresh_throughput(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return the throughput table after a backfill and incremental refreshes."""
    return _refresh(Extract(spark, data_dir), [kpis.THROUGHPUT], run_times)


def refresh_on_time(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return the on-time table after a backfill and incremental refreshes."""
    return _refresh(Extract(spark, data_dir), [kpis.ON_TIME], run_times)


def refresh_clearance(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Return the clearance table after a backfill and incremental refreshes."""
    return _refresh(Extract(spark, data_dir), [kpis.CLEARANCE], run_times)


def merge_throughput_plain_keys(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Refresh throughput with SQL ``MERGE`` semantics: null terminal keys are always inserted."""
    return _refresh(
        Extract(spark, data_dir), [kpis.THROUGHPUT], run_times, null_safe=False
    )


def throughput_drift(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Find drift in the throughput table caused by rows arriving after the lookback window."""
    stored_df = refresh_throughput(spark, data_dir, run_times)
    return kpis.THROUGHPUT.drift(stored_df, Extract(spark, data_dir).clean(MOVEMENTS))


def on_time_drift(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Find days outside the lookback window whose on-time metrics drifted due to late data."""
    metric_aliases = {
        "total_shipments": "total",
        "on_time_shipments": "on_time",
        "delayed_shipments": "delayed",
        "on_time_percentage": "percentage",
    }
    return _compute_drift(
        Extract(spark, data_dir),
        kpis.ON_TIME,
        run_times,
        metric_aliases,
        no_count="percentage",
    )


def clearance_drift(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Find days outside the lookback window whose clearance metrics differ from a recompute."""
    metric_aliases = {
        "total_containers": "total",
        "avg_clearance_hours": "avg_hours",
        "delayed_containers": "delayed",
    }
    return _compute_drift(
        Extract(spark, data_dir),
        kpis.CLEARANCE,
        run_times,
        metric_aliases,
        no_count="avg_hours",
    )


def switch_throughput_time(
    spark: SparkSession,
    data_dir: str,
    run_times: RunTimes = CYCLE_RUN_TIMES,
    event_time_columns: Sequence[str] = ("arrival_time", "departure_time"),
) -> DataFrame:
    """Refresh the throughput table using the next of ``event_time_columns`` in each cycle."""
    return _refresh(
        Extract(spark, data_dir),
        [kpis.build_throughput_kpi(column) for column in event_time_columns],
        run_times,
    )


def _compute_drift(
    extract: Extract,
    kpi: kpis.Kpi,
    run_times: RunTimes,
    metric_aliases: dict[str, str],
    no_count: str,
) -> DataFrame:
    """Compare the refreshed KPI with a full recompute, filling missing days' counts with 0."""
    stored_df = _refresh(extract, [kpi], run_times)
    drift_df = kpi.drifted_days(
        metric_aliases, stored_df, *map(extract.clean, kpi.feeds)
    )
    return drift_df.fillna(
        0, [column for column in drift_df.columns[1:] if not column.endswith(no_count)]
    )


def _refresh(
    extract: Extract,
    kpi_configs: Sequence[kpis.Kpi],
    run_times: RunTimes,
    null_safe: bool = True,
) -> DataFrame:
    """Refresh the KPI at each run time, using ``kpi_configs`` in order and repeating the last."""
    warehouse = create_scratch_warehouse(extract.spark, kpi_configs[0].feeds)
    previous_kpi = None
    for interval, kpi in zip(
        iter_landing_intervals(run_times), chain(kpi_configs, repeat(kpi_configs[-1]))
    ):
        since = kpis.lookback_start(interval.clock) if interval.after else None
        lower_bound = since if kpi is previous_kpi else None
        landed_dfs = [
            interval.so_far(
                extract.clean(feed, lower_bound if kpi.follows_days_of(feed) else None)
            )
            for feed in kpi.feeds
        ]
        refresh_kpi(warehouse, kpi, interval.clock, since, landed_dfs, null_safe)
        previous_kpi = kpi
    return warehouse.tables[kpi.name].read()
