"""End-to-end pipeline runs, from an extract's files or raw tables to KPI tables and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayflow.jobs.cycle import PipelineCycle
from quayflow.jobs.migration import import_extract
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.plans import reports
from quayflow.plans.kpis import CLEARANCE, ON_TIME, THROUGHPUT, Kpi
from quayflow.plans.star import FACT_TABLE
from quayflow.queries.replay import (
    FINAL_RUN_TIME,
    CYCLE_RUN_TIMES,
    RunTimes,
    create_scratch_landing,
    create_scratch_warehouse,
    iter_landing_intervals,
    restore_landing,
)
from quayflow.sources.extracts import Extract


def port_full_cycle(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Run the full pipeline at each run time and return all table row counts after each cycle."""
    cycle = PipelineCycle(
        create_scratch_warehouse(spark), create_scratch_landing(spark)
    )
    landed_files = Extract(spark, data_dir).landed_files()
    row_counts = []
    for cycle_number, interval in enumerate(iter_landing_intervals(run_times), start=1):
        cycle.landing.restore(interval.new(landed_files))
        cycle.run(interval.clock)
        row_counts.append(with_labels(cycle.warehouse.row_counts(), cycle=cycle_number))
    return union_by_name(row_counts)


def movement_files_to_throughput(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Process movement files incrementally and return the daily throughput table."""
    return _run_kpi_pipeline(Extract(spark, data_dir), THROUGHPUT, run_times)


def shipment_files_to_on_time(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Process shipment and movement files incrementally and return the daily on-time table."""
    return _run_kpi_pipeline(Extract(spark, data_dir), ON_TIME, run_times)


def customs_files_to_clearance(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Process customs and movement files incrementally and return the daily clearance table."""
    return _run_kpi_pipeline(Extract(spark, data_dir), CLEARANCE, run_times)


def _run_kpi_pipeline(extract: Extract, kpi: Kpi, run_times: RunTimes) -> DataFrame:
    warehouse = create_scratch_warehouse(extract.spark, kpi.feeds)
    cycle = PipelineCycle(
        warehouse, create_scratch_landing(extract.spark), kpis=[kpi], with_star=False
    )
    for interval in iter_landing_intervals(run_times):
        cycle.landing.restore(interval.new(extract.landed_files()))
        cycle.run(interval.clock)
    return warehouse.tables[kpi.name].read()


def files_to_reports(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Load all landed files in one run, build the star schema and return the three reports."""
    warehouse = create_scratch_warehouse(spark)
    PipelineCycle(warehouse, restore_landing(Extract(spark, data_dir)), kpis=[]).run(
        now
    )
    return reports.build_all_reports(warehouse.tables[FACT_TABLE].read())


def table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = CLEARANCE.name,
    now: datetime = FINAL_RUN_TIME,
) -> DataFrame:
    """Import the extract's raw tables into a new warehouse and return the requested table."""
    warehouse = create_scratch_warehouse(spark)
    import_extract(warehouse, Extract(spark, data_dir), now)
    return warehouse.tables[table].read()
