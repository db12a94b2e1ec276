"""Aggregations over unions of sets, where one large set may belong to many groups.

A vessel call includes the containers of all its shipments. If a repositioning shipment with a
third of all containers is announced on every call, a plain join fans them out to every call.
Such a set is instead aggregated once, and only each group's remaining sets are expanded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.frames import union_by_name
from quayflow.operators.merge import max_per_key
from quayflow.operators.sizing import tasks_for
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize
from quayflow.settings import GROUPS_PER_SET


def split_shared_sets(
    links: DataFrame, members: DataFrame, set_key: str
) -> tuple[DataFrame | None, DataFrame]:
    """Split distinct ``links`` into each group's largest widely shared set and its remaining sets.

    ``set_key`` identifies a set in both DataFrames, and the other columns of ``links`` identify a
    group. If no set is widely shared, the first result is ``None`` and ``members`` is not read.
    """
    group_cols = [name for name in links.columns if name != set_key]
    links = materialize(links)
    shared_sets = (
        links.groupBy(set_key)
        .count()
        .filter(F.col("count") > GROUPS_PER_SET.of(links.sparkSession))
    )
    if shared_sets.isEmpty():
        return None, links
    set_sizes = (
        members.groupBy(set_key)
        .agg(F.count("*").alias("_size"))
        .join(shared_sets, set_key, "left_semi")
    )
    largest_sets = max_per_key(
        skew_aware_lookup(links, set_sizes, [set_key], "inner"),
        group_cols,
        ["_size", set_key],
    )
    shared_links = materialize(largest_sets.select(links.columns))
    return shared_links, skew_aware_lookup(
        links, shared_links, links.columns, "left_anti"
    )


def distinct_by_member(
    df: DataFrame, member_col: str, num_partitions: int
) -> DataFrame:
    """Deduplicate ``df`` and repartition it by ``member_col``.

    Distinct members can then be counted for any grouping without shuffling them again.
    Deduplicating first limits a frequent member to at most one row per group in its partition.
    """
    return (
        df.repartition(num_partitions, *df.columns)
        .distinct()
        .repartition(num_partitions, member_col)
    )


def count_distinct_members(
    links: DataFrame,
    members: DataFrame,
    set_key: str,
    member_col: str,
    output_col: str,
    expand_slices: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute the exact distinct count of ``member_col`` across each group's sets as ``output_col``.

    Additional columns of ``members`` define slices that are counted separately. ``expand_slices``
    may assign each row to several slices, such as subtotals, and is applied after the shuffles.
    """
    group_cols = [column for column in links.columns if column != set_key]
    slice_cols = [
        column
        for column in expand_slices(members).columns
        if column not in (set_key, member_col)
    ]
    distinct_count = F.count_distinct(member_col).alias(output_col)
    num_partitions = tasks_for(members.sparkSession, members.count())

    shared_links, other_links = split_shared_sets(links, members, set_key)
    group_members = skew_aware_lookup(members, other_links, [set_key], "inner").drop(
        set_key
    )
    group_members = expand_slices(
        distinct_by_member(group_members, member_col, num_partitions)
    )
    if shared_links is None:
        return group_members.groupBy(*group_cols, *slice_cols).agg(distinct_count)

    members = skew_aware_lookup(
        members, shared_links.select(set_key).distinct(), [set_key], "left_semi"
    )
    members = expand_slices(distinct_by_member(members, member_col, num_partitions))
    with_shared_key = skew_aware_lookup(
        group_members.distinct(), shared_links, group_cols
    )
    unshared_members = skew_aware_lookup(
        with_shared_key, members.distinct(), members.columns, "left_anti"
    )
    partial_counts = [
        skew_aware_lookup(
            shared_links,
            members.groupBy(set_key, *slice_cols).agg(distinct_count),
            [set_key],
            "inner",
        ),
        unshared_members.withColumn(output_col, F.lit(1)),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy(*group_cols, *slice_cols)
        .agg(F.sum(output_col).alias(output_col))
    )
