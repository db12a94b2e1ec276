"""Queries that inspect the landing directory and load its files into bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS, Feed
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.queries.replay import (
    FINAL_RUN_TIME,
    CYCLE_RUN_TIMES,
    RunTimes,
    cycle_number,
    create_scratch_landing,
    create_scratch_warehouse,
    iter_landing_intervals,
    restore_landing,
)
from quayflow.scratch import cached, materialize
from quayflow.session import run_concurrently
from quayflow.sources.csv_format import NULL_TOKENS, parse_records
from quayflow.sources.extracts import Extract
from quayflow.streaming.hops import load_new_files
from quayflow.warehouse import Warehouse


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size and matching feeds, if any."""
    return restore_landing(Extract(spark, data_dir)).listing()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each file's record count or the reason it is malformed."""
    scans = _scan_feeds(Extract(spark, data_dir))
    return (
        union_by_name(with_labels(scan, feed=feed.name) for feed, scan in scans.items())
        .filter(F.isnotnull("record_count"))
        .select("feed", "source_file", F.col("record_count").cast("long"), "problem")
    )


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null token in the source files, per feed and column."""
    scans = _scan_feeds(Extract(spark, data_dir))
    fields = union_by_name(
        parse_records(scan.dropna(subset="record"), feed.raw_columns, null_tokens=("",))
        .fillna("", feed.raw_columns)
        .unpivot(
            F.lit(feed.name).alias("feed"), feed.raw_columns, "column_name", "token"
        )
        for feed, scan in scans.items()
    )
    null_fields = fields.filter(F.col("token").isin(*NULL_TOKENS))
    return null_fields.groupBy("feed", "column_name", "token").agg(
        F.count("*").alias("fields")
    )


def _scan_feeds(extract: Extract) -> dict[Feed, DataFrame]:
    landing = restore_landing(extract)
    landed_files = materialize(landing.files())
    return {feed: landing.scan(landed_files, feed) for feed in FEEDS}


def load_movement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed movement files and return the bronze table."""
    return _load(Extract(spark, data_dir), MOVEMENTS)


def load_shipment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed shipment files and return the bronze table."""
    return _load(Extract(spark, data_dir), SHIPMENTS)


def load_customs_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed customs files and return the bronze table."""
    return _load(Extract(spark, data_dir), CUSTOMS)


def _load(extract: Extract, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(extract.spark, [feed])
    load_new_files(warehouse, feed, restore_landing(extract), FINAL_RUN_TIME)
    return warehouse.raw(feed).read().select(*feed.raw_columns, "source_file")


def load_files_once(
    spark: SparkSession, data_dir: str, run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Load new files at each run time and return each file's load cycle and outcome."""
    landed_files = Extract(spark, data_dir).landed_files()
    warehouse = _load_uploads(
        [interval.new(landed_files) for interval in iter_landing_intervals(run_times)],
        run_times,
    )
    return _get_load_attempts(warehouse, run_times)


def load_with_corrections(
    uploads: Sequence[DataFrame], run_times: RunTimes = CYCLE_RUN_TIMES
) -> DataFrame:
    """Load the uploads and return every load attempt with its path's final bronze row count.

    One batch of ``uploads`` (``file_path``, ``content``) lands before each run time and may
    overwrite earlier files. A file is reloaded if and only if its content has changed, even if it
    was previously rejected.
    """
    warehouse = _load_uploads(uploads, run_times, reload_changed=True)
    bronze_tables = [
        with_labels(warehouse.raw(feed).read(), feed=feed.name) for feed in FEEDS
    ]
    row_counts = (
        union_by_name(bronze_tables)
        .groupBy("feed", F.col("source_file").alias("file_path"))
        .count()
    )
    attempts = _get_load_attempts(warehouse, run_times).join(
        row_counts, ["feed", "file_path"], "left"
    )
    return attempts.withColumn("bronze_rows", F.zeroifnull("count")).drop("count")


def _load_uploads(
    uploads: Sequence[DataFrame], run_times: RunTimes, reload_changed: bool = False
) -> Warehouse:
    spark = uploads[0].sparkSession
    root = create_scratch_warehouse(spark).root
    landing = create_scratch_landing(spark)
    for files, now in zip(uploads, run_times, strict=True):
        landing.restore(files)
        with cached(landing.files()) as landed_files:
            load_kwargs = {
                "landing": landing,
                "now": now,
                "reload_changed": reload_changed,
                "found": landed_files,
            }
            run_concurrently(
                spark,
                partial(load_new_files, Warehouse(spark, root), **load_kwargs),
                FEEDS,
            )
    return Warehouse(spark, root)


def _get_load_attempts(warehouse: Warehouse, run_times: RunTimes) -> DataFrame:
    history = warehouse.load_history().withColumnRenamed("source_file", "file_path")
    cycle = cycle_number("loaded_at", run_times)
    return history.select("feed", "file_path", cycle, "outcome", "rows_loaded")
