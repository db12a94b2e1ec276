"""Upsert and per-key deduplication operators."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Upsert ``source`` into ``target``, updating matched rows and inserting new keys.

    With ``null_safe``, null keys match each other, which makes the upsert idempotent. Otherwise
    keys use SQL equality, so a source row with a null in its key is always inserted.

    Duplicate source keys that can match are ambiguous and raise when the result is evaluated.
    """
    row = F.struct(*target.columns)
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    never_matches = F.lit(False) if null_safe else has_null_key

    duplicate_error = F.raise_error(
        F.concat(F.lit("upsert source repeats the key "), F.to_json("_key"))
    )
    key = F.struct(*keys).alias("_key")
    updates = (
        source.filter(~never_matches)
        .groupBy(key)
        .agg(F.first(row).alias("_new"), F.count("*").alias("_copies"))
        .select(
            "_key",
            F.when(F.col("_copies") > 1, duplicate_error).otherwise(F.col("_new")),
        )
        .toDF("_key", "_new")
    )
    existing = target.filter(~never_matches).select(key, row.alias("_old"))
    merged = existing.join(updates, "_key", "full").select(
        F.inline(F.array(F.coalesce("_new", "_old")))
    )
    unmatched = target.unionByName(source.select(*target.columns)).filter(never_matches)
    return merged.unionByName(unmatched)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its maximum row. Nulls sort lowest.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_best"))
    return max_rows.select(*keys, "_best.*")
