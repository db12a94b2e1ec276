"""Gold layer refresh: upsert the KPI tables and rebuild the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import FEEDS, MOVEMENTS, Feed
from quayflow.functions.times import truncate_to_day, wall_clock
from quayflow.operators.frames import union_by_name
from quayflow.operators.merge import upsert
from quayflow.plans.kpis import ARRIVAL_COLUMNS, Kpi, aggregate_arrivals
from quayflow.plans.star import STAR_COLUMNS, build_star_tables
from quayflow.scratch import temporary_steps
from quayflow.session import run_concurrently
from quayflow.warehouse import Warehouse


def refresh_gold(
    warehouse: Warehouse, now: datetime, since: date | None, with_star: bool = True
) -> None:
    """Concurrently refresh the KPI tables from ``since`` onward and rebuild the star schema."""
    steps = [
        partial(refresh_kpi, warehouse, kpi, now, since) for kpi in warehouse.kpis()
    ]
    if with_star:
        steps.append(partial(rebuild_star, warehouse))
    run_concurrently(warehouse.spark, lambda step: step(), steps)


def refresh_kpi(
    warehouse: Warehouse,
    kpi: Kpi,
    now: datetime,
    since: date | None,
    clean: Sequence[DataFrame] | None = None,
    null_safe: bool = True,
) -> None:
    """Recompute and upsert only the dates from ``since`` onward, with ``now`` as the update time.

    Runs a full refresh if ``since`` is ``None`` or the stored rows use a different event time
    column than the KPI. ``clean`` optionally supplies the input DataFrames for the KPI's feeds in
    place of the warehouse's clean tables. For ``null_safe``, see ``upsert``.
    """
    table = warehouse.tables[kpi.name]
    if table.version() and table.contents().note != kpi.dated_by:
        since = None
    if clean is None:
        clean = [read_kpi_input(warehouse, kpi, feed, since) for feed in kpi.feeds]
    kpi_df = kpi.compute(since, *clean).withColumn("last_updated_ts", wall_clock(now))
    if since is not None:
        in_refresh_window = F.col(kpi.day) >= since
        existing_df = (
            table.read().filter(~in_refresh_window)
            if kpi.days_can_empty
            else table.read()
        )
        kpi_df = upsert(
            existing_df, kpi_df.filter(in_refresh_window), kpi.keys, null_safe
        )
    table.replace(kpi_df, note=kpi.dated_by)


def read_kpi_input(
    warehouse: Warehouse, kpi: Kpi, feed: Feed, since: date | None
) -> DataFrame:
    """Read only the feed's clean rows needed to compute the KPI from ``since`` onward."""
    if since is not None and kpi.follows_days_of(feed):
        return warehouse.clean(feed).read_from("event_date", since)
    if since is not None and feed is MOVEMENTS and feed is not kpi.feeds[0]:
        return _read_arrivals(warehouse, since)
    return warehouse.clean(feed).read()


def _read_arrivals(warehouse: Warehouse, since: date) -> DataFrame:
    """Union the arrivals summary, rows from its cutoff date onward, and rows appended after it.

    Some rows may be duplicated, which does not affect the earliest or latest arrival.
    """
    clean_table = warehouse.clean(MOVEMENTS)
    version, cutoff_date = _get_summary_watermark(warehouse)
    if not version or cutoff_date > since:
        return clean_table.read()
    summary_df = warehouse.arrivals.read().withColumn(
        "event_date", truncate_to_day("arrival_time")
    )
    dfs = [
        summary_df,
        clean_table.read_from("event_date", cutoff_date),
        clean_table.read_appends(version + 1),
    ]
    return union_by_name(df.select(*ARRIVAL_COLUMNS, "event_date") for df in dfs)


def _get_summary_watermark(warehouse: Warehouse) -> tuple[int, date]:
    """Return the clean movements version and the exclusive cutoff date that the summary covers."""
    version, cutoff_date = (
        warehouse.arrivals.contents().note or f"0 {date.min}"
    ).split()
    if int(version) < warehouse.clean(MOVEMENTS).contents().replaced_at:
        return 0, date.min
    return int(version), date.fromisoformat(cutoff_date)


def summarise_arrivals(
    warehouse: Warehouse, cutoff_date: date, min_new_versions: int = 24
) -> None:
    """Pre-aggregate movements before ``cutoff_date`` once enough new table versions accumulate.

    The on-time and clearance KPI refreshes then read this summary instead of those movements.
    """
    version = warehouse.clean(MOVEMENTS).version()
    if version - _get_summary_watermark(warehouse)[0] >= min_new_versions:
        historical_df = _read_arrivals(warehouse, cutoff_date).filter(
            F.col("event_date") < cutoff_date
        )
        warehouse.arrivals.replace(
            aggregate_arrivals(historical_df), note=f"{version} {cutoff_date}"
        )


def rebuild_star(warehouse: Warehouse) -> None:
    """Rebuild any dimension or fact table not built from the current clean table versions."""
    spark, tables = warehouse.spark, warehouse.tables
    clean_tables = [warehouse.clean(feed) for feed in FEEDS]
    token = "from-" + "-".join(str(table.version()) for table in clean_tables)
    if stale_tables := [
        name for name in STAR_COLUMNS if not tables[name].has_stored(token)
    ]:
        with temporary_steps(spark):
            star_dfs = build_star_tables(*[table.read() for table in clean_tables])
            run_concurrently(
                spark,
                lambda name: tables[name].replace(star_dfs[name], token),
                stale_tables,
            )
