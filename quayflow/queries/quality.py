"""Data quality queries: rejection reasons and issues in rows that pass validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS, Feed
from quayflow.jobs.audit import RuleViolationTables
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.operators.sampling import sample_per_group
from quayflow.plans import links, quality, sketches
from quayflow.queries.replay import create_scratch_warehouse
from quayflow.session import run_concurrently
from quayflow.sources.extracts import Extract


def _union_feed_reports(
    build_report: Callable[[Feed, DataFrame], DataFrame],
    read_feed: Callable[[Feed], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    return union_by_name(
        with_labels(build_report(feed, read_feed(feed)), feed=feed.name)
        for feed in feeds
    )


def error_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by feed, landing date and error reason."""
    return _union_feed_reports(
        quality.error_reasons_daily, Extract(spark, data_dir).raw
    )


def route_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each row to the table of every rule it violates, and count violations per rule."""
    extract = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def route_violations(feed: Feed) -> DataFrame:
        violation_tables = RuleViolationTables(warehouse, feed)
        violation_tables.add(feed.typed(extract.raw(feed)))
        return with_labels(violation_tables.summary(), feed=feed.name)

    return union_by_name(run_concurrently(spark, route_violations, FEEDS))


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 25
) -> DataFrame:
    """Return a reproducible random sample of raw rejected movements, stratified by error reason."""
    raw_df = Extract(spark, data_dir).raw(MOVEMENTS).drop("landed_at")
    sample_df = sample_per_group(
        MOVEMENTS.rejected_text(raw_df), "error_reason", sample_size
    )
    group_size = F.col("group_rows").alias("reason_rows")
    return sample_df.select("error_reason", "sample_no", group_size, *raw_df.columns)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: nulls, distinct values, longest and most frequent value."""
    return _union_feed_reports(quality.column_profile, Extract(spark, data_dir).raw)


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp and weight formats that silently parse to null."""
    return _union_feed_reports(quality.unparsed_shapes, Extract(spark, data_dir).raw)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose records were already loaded under another name and are double-counted."""
    return _union_feed_reports(quality.resent_files, Extract(spark, data_dir).raw)


def rows_missed_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find KPI dates with rows that landed after the date had left the lookback window."""
    return _union_feed_reports(
        quality.missed_by_lookback, Extract(spark, data_dir).clean, [MOVEMENTS, CUSTOMS]
    )


def conflicting_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with conflicting clean rows and list the columns that differ."""
    return quality.find_conflicting_shipments(Extract(spark, data_dir).clean(SHIPMENTS))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in one clean feed that have no match in the related feed."""
    return links.unmatched_references(*map(Extract(spark, data_dir).checked, FEEDS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminal, carrier, port and status spelling variants that split report groups."""
    columns_by_feed = {
        MOVEMENTS: ["terminal_id"],
        SHIPMENTS: ["carrier", "origin_port", "destination_port"],
        CUSTOMS: ["import_export", "clearance_status"],
    }
    return _union_feed_reports(
        lambda feed, df: quality.find_spelling_variants(df, columns_by_feed[feed]),
        Extract(spark, data_dir).clean,
    )


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean movements whose weight is an outlier."""
    return quality.weight_outliers(Extract(spark, data_dir).clean(MOVEMENTS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find container and shipment IDs that account for at least 0.5% of the movement feed."""
    raw_df = Extract(spark, data_dir).raw(MOVEMENTS)
    return sketches.find_heavy_hitters(raw_df, ["container_id", "shipment_id"])
