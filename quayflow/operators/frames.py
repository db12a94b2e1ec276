"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(rows: DataFrame, /, **labels: str | int) -> DataFrame:
    """Prepend literal columns to ``rows`` to identify them after a union."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as empty."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).limit(0)


def values_to_df(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Build a one-column DataFrame of a few values. Union it in to keep empty groups in a report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )
