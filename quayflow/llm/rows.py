"""Helpers for repartitioning evenly and adding result columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quayflow.operators.skew import skew_aware_lookup
from quayflow.session import get_shuffle_partitions


def repartition_evenly(rows: DataFrame, column: str, num_groups: int) -> DataFrame:
    """Repartition by a ``column`` of zero-based ids for ``num_groups`` similarly sized groups.

    Hash partitioning on so few keys would give some tasks several times the work of others.
    """
    num_partitions = min(num_groups, 8 * get_shuffle_partitions(rows.sparkSession))
    return rows.repartitionById(num_partitions, column)


def join_details(rows: DataFrame, details: DataFrame, **keys: Column) -> DataFrame:
    """Add the non-key columns of ``details``, which has one row per join key, to ``rows``.

    Each keyword maps a join key column of ``details`` to an expression over ``rows``. The join is
    null-safe, and hot keys are split to avoid skew.
    """
    detail_cols = [name for name in details.columns if name not in keys]
    return unprefix_columns(
        skew_aware_lookup(prefix_columns(rows, **keys), details, list(keys)),
        *detail_cols,
    )


def prefix_columns(rows: DataFrame, **extra_cols: Column | str) -> DataFrame:
    """Prefix every column with ``row_`` to avoid name collisions, and append ``extra_cols``."""
    prefixed_names = [f"row_{name}" for name in rows.columns]
    return rows.select("*", *extra_cols.values()).toDF(*prefixed_names, *extra_cols)


def unprefix_columns(prefixed: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo ``prefix_columns``, keeping ``extra_cols``, which replace columns of the same name."""
    original_names = [
        name.removeprefix("row_")
        for name in prefixed.columns
        if name.startswith("row_")
    ]
    retained_names = [name for name in original_names if name.lower() not in extra_cols]
    quoted_names = [f"`row_{name.replace('`', '``')}`" for name in retained_names]
    return prefixed.select(*quoted_names, *extra_cols).toDF(
        *retained_names, *extra_cols
    )
