"""The three pipeline stages that turn a feed's landed files into clean and error rows.

Each stage has its own checkpoint. It processes only new data, writes it exactly once, and can be
stopped and restarted at any point.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import Feed
from quayflow.functions.times import truncate_to_day, wall_clock
from quayflow.operators.merge import max_per_key
from quayflow.operators.validation import error_reason
from quayflow.scratch import cached, temporary_steps
from quayflow.settings import BATCH_BYTES
from quayflow.sources.csv_format import parse_records
from quayflow.sources.landing import LandingFolder
from quayflow.sources.tables import Route, write_routes
from quayflow.warehouse import Warehouse


def load_new_files(
    warehouse: Warehouse,
    feed: Feed,
    landing: LandingFolder,
    now: datetime,
    reload_changed: bool = False,
    found: DataFrame | None = None,
) -> None:
    """Append records from the feed's new files to bronze and update the load history atomically.

    The history is this stage's checkpoint, so an interruption cannot leave the two inconsistent.
    Malformed and unreadable files load no rows and are recorded with their error. Unreadable files
    are retried on later runs.

    With ``reload_changed``, every file is read, and reloaded if its content changed since the last
    attempt; earlier rows are retained. Pass ``found`` to reuse a ``landing.files()`` listing.
    """
    history = warehouse.loaded_files(feed)
    routes = [
        Route(warehouse.raw(feed), F.isnotnull("record")),
        Route(history, F.isnotnull("rows_loaded")),
    ]
    pending_df = (landing.files() if found is None else found).filter(
        feed.takes(F.col("source_file"))
    )
    digests_df = None
    if history.version():
        # Per file, keep the digest of the last successful read, plus a null one if any read failed.
        attempts_df = history.read().withColumn("is_read", F.isnotnull("digest"))
        digests_df = max_per_key(
            attempts_df, ["source_file", "is_read"], ["load_number", "digest"]
        )
        if not reload_changed:
            pending_df = pending_df.join(
                attempts_df.filter("is_read"), "source_file", "left_anti"
            )
            digests_df = digests_df.filter("NOT is_read")

    with cached(pending_df), temporary_steps(warehouse.spark):
        num_files, total_bytes = pending_df.agg(
            F.count("*"), F.zeroifnull(F.sum(F.col("file_size") + 1))
        ).first()
        num_batches = min(
            num_files, math.ceil(total_bytes / BATCH_BYTES.of(warehouse.spark))
        )
        for batch_id in range(num_batches):
            files_df = pending_df.filter(
                F.pmod(F.xxhash64("source_file"), F.lit(num_batches)) == batch_id
            )
            audit_columns = {
                "loaded_at": wall_clock(now),
                "load_number": F.lit(history.version() + 1),
                "rows_loaded": F.col("record_count"),
            }
            records_df = parse_records(
                landing.scan(files_df, feed, digests_df), feed.raw_columns
            )
            write_routes(records_df.withColumns(audit_columns), routes)


def type_new_rows(warehouse: Warehouse, feed: Feed) -> None:
    """Parse the feed's new bronze rows and append them to its typed table."""
    reader = warehouse.reader(f"type_{feed.name}")
    typed_df = parse_with_lineage(feed, reader.stream(warehouse.raw(feed)))
    reader.catch_up(typed_df, warehouse.typed(feed).append)


def with_bronze_position(bronze_df: DataFrame) -> DataFrame:
    """Add the Parquet file name and row index, which identify even duplicate bronze rows."""
    return bronze_df.withColumns(
        {
            "bronze_file": F.col("_metadata.file_name"),
            "bronze_row": F.col("_metadata.row_index"),
        }
    )


def parse_with_lineage(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Return typed rows with lineage columns. The input must be read directly from Parquet."""
    return feed.typed(with_bronze_position(bronze_df))


def split_new_rows(warehouse: Warehouse, feed: Feed, now: datetime) -> None:
    """Validate the feed's new typed rows and append each to the clean or error table."""
    reader = warehouse.reader(f"split_{feed.name}")
    reader.catch_up(
        reader.stream(warehouse.typed(feed)),
        lambda typed_df, token: write_clean_and_errors(
            warehouse, feed, typed_df, wall_clock(now), token
        ),
    )


def write_clean_and_errors(
    warehouse: Warehouse,
    feed: Feed,
    typed_df: DataFrame,
    logged_at: Column,
    token: str | None = None,
    replace_errors: bool = False,
) -> None:
    """Write clean and error rows atomically, recording a timestamp and reason for each error."""
    validated_df = typed_df.withColumns(
        {
            "event_date": truncate_to_day(feed.event_time),
            "error_logged_time": logged_at,
            "error_reason": error_reason(feed.rules),
        }
    )
    is_valid = F.col("error_reason").isNull()
    routes = [
        Route(warehouse.clean(feed), is_valid),
        Route(warehouse.errors(feed), ~is_valid, whole=replace_errors),
    ]
    write_routes(validated_df, routes, token)


def run_feed_stages(
    warehouse: Warehouse, feed: Feed, landing: LandingFolder, now: datetime
) -> None:
    """Run the feed's load, type and split stages in order."""
    load_new_files(warehouse, feed, landing, now)
    type_new_rows(warehouse, feed)
    split_new_rows(warehouse, feed, now)


def pending_rows(warehouse: Warehouse, feed: Feed, stage: str) -> DataFrame:
    """Return a stage's unprocessed input: bronze rows for ``type``, typed rows for ``split``."""
    table = {"type": warehouse.raw, "split": warehouse.typed}[stage](feed)
    return warehouse.reader(f"{stage}_{feed.name}").pending_rows(table)
