"""Per-feed data quality reports on rejected rows and issues that validation does not catch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayflow.feeds import Feed
from quayflow.functions.times import truncate_to_day
from quayflow.operators.frames import with_labels, values_to_df, union_by_name
from quayflow.operators.quantiles import exact_percentiles
from quayflow.operators.skew import skew_aware_lookup
from quayflow.plans.kpis import LOOKBACK_DAYS
from quayflow.plans.shipments import DETAIL_COLUMNS
from quayflow.scratch import materialize

_FINGERPRINT_WORDS = 3


def error_reasons_daily(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count rejected rows and their files by landing date and reason, with the daily error rate."""
    is_error = F.col("error_reason").isNotNull()
    daily_total = F.sum("error_rows").over(Window.partitionBy("landed_date"))
    return (
        feed.checked(raw)
        .groupBy(truncate_to_day("landed_at").alias("landed_date"), "error_reason")
        .agg(
            F.count("*").alias("error_rows"),
            F.count_distinct(F.when(is_error, F.col("source_file"))).alias("files"),
        )
        .withColumn("error_share", F.col("error_rows") / daily_total)
        .filter(is_error)
    )


def missed_by_lookback(
    feed: Feed, clean: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows per event date that landed too late for the KPI refresh and need a backfill."""
    lag_days = F.datediff(
        truncate_to_day("landed_at"), truncate_to_day(feed.event_time)
    )
    return clean.groupBy(truncate_to_day(feed.event_time).alias("event_date")).agg(
        F.count("*").alias("clean_rows"),
        F.count_if(lag_days > days).alias("missed_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )


def column_profile(feed: Feed, raw: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, max length and mode in one scan."""
    has_value = F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(has_value, F.struct((-F.col("rows")).alias("rarity"), "value"))
    )
    unpivoted = raw.unpivot([], feed.raw_columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    zero_counts = with_labels(
        values_to_df(raw.sparkSession, "column_name", feed.raw_columns), rows=0
    )
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(has_value, 0).otherwise(F.col("rows"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def unparsed_shapes(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count raw values that parse to null by pattern, masking digits as 9 and letters as A."""
    parsed_fields = [field for field in feed.fields if field.data_type != StringType()]
    unparsed_values = [
        F.when(field.typed().isNull(), F.col(field.raw_name)).alias(field.raw_name)
        for field in parsed_fields
    ]
    pattern = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Za-z]", "A")
    return (
        raw.select(*unparsed_values)
        .unpivot([], None, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", pattern.alias("shape"))
        .agg(F.count("*").alias("value_count"), F.min("value").alias("example"))
    )


def resent_files(feed: Feed, raw: DataFrame) -> DataFrame:
    """Find files that contain the same records, in any order, as a file that landed earlier.

    A file's fingerprint is the exact sum of 192-bit hashes of its records. Sums are independent
    of order and support partial aggregation, so no file has to be collected into one task.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in feed.raw_columns for expr in (F.isnull(name), F.col(name))
    ]
    hash_sums = {
        f"sum_{word}": F.sum(
            F.xxhash64(F.lit(word), *hash_inputs).cast("decimal(28,0)")
        )
        for word in range(_FINGERPRINT_WORDS)
    }
    files = raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("row_count"),
        *[total.alias(name) for name, total in hash_sums.items()],
    )
    fingerprint_cols = ["row_count", *hash_sums]
    landing_order = F.struct("landed_at", "source_file")
    original_files = files.groupBy(*fingerprint_cols).agg(
        F.min(landing_order).alias("first")
    )
    return (
        skew_aware_lookup(files, original_files, fingerprint_cols)
        .filter(~landing_order.eqNullSafe(F.col("first")))
        .select(
            "source_file",
            F.col("first.source_file").alias("original_file"),
            "row_count",
        )
    )


def find_conflicting_shipments(shipments: DataFrame) -> DataFrame:
    """Find columns that conflict across a shipment's clean rows. Null counts as a value."""
    variants = shipments.groupBy("shipment_id", *DETAIL_COLUMNS).agg(
        F.count("*").alias("rows")
    )
    has_conflict = (F.sum("rows") > F.max("rows")).alias("disagree")
    conflicting_ids = (
        variants.groupBy("shipment_id").agg(has_conflict).filter("disagree")
    )
    return (
        skew_aware_lookup(variants, conflicting_ids, ["shipment_id"], "inner")
        .select(
            "shipment_id",
            "rows",
            *[F.col(name).cast("string") for name in DETAIL_COLUMNS],
        )
        .unpivot(["shipment_id", "rows"], None, "column_name", "value")
        .groupBy("shipment_id", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("shipment_id", "column_name")
        .agg(
            F.count("*").alias("variants"),
            F.bool_or(F.isnull("value")).alias("has_null"),
            F.sum("rows").alias("shipment_rows"),
        )
        .filter(F.col("variants") > 1)
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent value only in case or surrounding spaces.

    All string comparisons are exact, so each variant forms a separate group in the reports.
    """
    variant_window = Window.partitionBy("column_name", F.upper(F.trim("variant")))
    frequency_window = variant_window.orderBy(F.desc("variant_rows"), "variant")
    return (
        df.unpivot([], list(columns), "column_name", "variant")
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("variant_rows"))
        .withColumn("usual", F.first("variant").over(frequency_window))
        .withColumn("usual_rows", F.first("variant_rows").over(frequency_window))
        .filter(F.col("variant") != F.col("usual"))
    )


def weight_outliers(
    movements: DataFrame, low_divisor: int = 10, high_factor: int = 3
) -> DataFrame:
    """Find movements whose weight is non-positive or far from their terminal's median."""
    with_weight = movements.filter(F.col("weight_kg").isNotNull()).select(
        "container_id", "shipment_id", "terminal_id", "arrival_time", "weight_kg"
    )
    medians = exact_percentiles(
        with_weight, ["terminal_id"], "weight_kg", {"median_kg": 50}
    )
    weight = F.col("weight_kg")
    median = F.col("median_kg")
    flag = (
        F.when(weight <= 0, "NOT_POSITIVE")
        .when(_exceeds_multiple(median, weight, low_divisor), "LOW")
        .when(_exceeds_multiple(weight, median, high_factor), "HIGH")
    )
    return (
        skew_aware_lookup(
            with_weight, materialize(medians.drop("value_count")), ["terminal_id"]
        )
        .withColumn("flag", flag)
        .filter(F.col("flag").isNotNull())
    )


def _exceeds_multiple(value: Column, base: Column, factor: int) -> Column:
    """Return whether ``value > base * factor``, even if the product overflows."""
    return F.coalesce(value > F.try_multiply(base, F.lit(factor)), base < 0)
