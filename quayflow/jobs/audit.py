"""Warehouse audits: cross-layer reconciliation, hop backlogs and validation rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.feeds import Feed
from quayflow.operators.frames import with_labels, values_to_df, no_rows, union_by_name
from quayflow.operators.sizing import tasks_for
from quayflow.operators.validation import count_violations, error_reason, is_clean
from quayflow.session import clone_session, run_concurrently
from quayflow.settings import ROWS_PER_TASK
from quayflow.sources.tables import Route, Table, write_routes
from quayflow.streaming.hops import pending_rows
from quayflow.warehouse import Warehouse, drop_metadata_columns

_LAYERS = ("raw", "typed", "clean", "error")

_CHANGES_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, "
    "rows_removed bigint, rows_added bigint"
)
# Without this, a finished query's shuffle files stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Count rows per source file in each layer. With no backlog, raw = typed = clean + error."""
    layers_df = union_by_name(
        with_labels(
            warehouse.tables[f"{feed.name}_{layer}"].read().select("source_file"),
            feed=feed.name,
            layer=layer,
        )
        for feed in warehouse.feeds
        for layer in _LAYERS
    )
    counts = [
        F.count_if(F.col("layer") == layer).alias(f"{layer}_rows") for layer in _LAYERS
    ]
    return layers_df.groupBy("feed", "source_file").agg(*counts)


def backlog(warehouse: Warehouse) -> DataFrame:
    """Return the pending row count and oldest landing time for each hop that has a backlog."""
    pending_df = union_by_name(
        with_labels(
            pending_rows(warehouse, feed, hop).select("landed_at"),
            feed=feed.name,
            hop=hop,
        )
        for feed in warehouse.feeds
        for hop in ("type", "split")
    )
    return pending_df.groupBy("feed", "hop").agg(
        F.count("*").alias("pending_rows"), F.min("landed_at").alias("oldest_landed_at")
    )


def count_row_changes(
    warehouse: Warehouse, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff each table against its earlier snapshot, counting rows before, after, removed and added.

    Rows are compared by value, ignoring audit columns. Large tables run sequentially, and Spark
    cleans up each one's shuffle files before the next starts, limiting disk usage to one shuffle.
    """
    spark = warehouse.spark
    cleanup_session = clone_session(spark, _SHUFFLE_CLEANUP_CONF)

    def union_versions(name: str) -> DataFrame:
        current_df = warehouse.tables[name].read()
        df = union_by_name(
            [
                with_labels(snapshots[name], _is_after=False),
                with_labels(current_df, _is_after=True),
            ]
        )
        df = drop_metadata_columns(name, df).drop(
            "error_logged_time", "last_updated_ts"
        )
        # A union runs in the session of its first DataFrame.
        return union_by_name([no_rows(cleanup_session, df.schema), df])

    versions_by_table = {name: union_versions(name) for name in snapshots}
    names_df = union_by_name(
        df.select(F.lit(name).alias("name")) for name, df in versions_by_table.items()
    )
    row_counts = dict.fromkeys(snapshots, 0) | dict(
        names_df.groupBy("name").count().collect()
    )

    def diff_table(name: str) -> tuple:
        return name, *_count_changes(
            versions_by_table[name], tasks_for(spark, row_counts[name])
        )

    small_tables = [
        name for name, count in row_counts.items() if count <= ROWS_PER_TASK.of(spark)
    ]
    changes = run_concurrently(spark, diff_table, small_tables)
    changes += [diff_table(name) for name in row_counts if name not in small_tables]
    return spark.createDataFrame(changes, _CHANGES_SCHEMA)


def _count_changes(
    versions_df: DataFrame, num_partitions: int
) -> tuple[int, int, int, int]:
    """Return the row counts as ``(before, after, removed, added)``.

    Nearly all rows in a version are distinct, so map-side partial aggregation would only spill.
    """
    value_columns = [name for name in versions_df.columns if name != "_is_after"]
    is_after = F.col("_is_after")
    delta = F.col("_after") - F.col("_before")
    metrics = [
        "_before",
        "_after",
        F.greatest(-delta, F.lit(0)),
        F.greatest(delta, F.lit(0)),
    ]
    (totals,) = (
        versions_df.repartition(num_partitions, *value_columns)
        .groupBy(*value_columns)
        .agg(
            F.count_if(~is_after).alias("_before"), F.count_if(is_after).alias("_after")
        )
        .agg(*[F.zeroifnull(F.sum(metric)) for metric in metrics])
        .collect()
    )
    return tuple(totals)


def profile_columns(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Compute row, null and distinct counts for each column of the given catalog views.

    Every cell is hashed and many are shuffled, so each unpivoted row holds only a column index and
    the value in its native type. Columns of the same type are aggregated together.
    """
    unpivoted_by_type, qualified_names = {}, []
    for view in view_names:
        database, name = view.split(".")
        df, indices_by_type = drop_metadata_columns(name, spark.table(view)), {}
        start_index = len(qualified_names)
        qualified_names += [
            f"{database.rpartition('_')[2]}.{name}.{column}" for column in df.columns
        ]
        indexed_df = df.toDF(*map(str, range(start_index, len(qualified_names))))
        for index, dtype in indexed_df.dtypes:
            indices_by_type.setdefault(dtype, []).append(index)
        for dtype, indices in indices_by_type.items():
            unpivoted_by_type.setdefault(dtype, []).append(
                indexed_df.unpivot([], indices, "number", "value")
            )

    metrics = {
        "row_count": F.sum("count"),
        "null_rows": F.sum(F.when(F.isnull("value"), F.col("count"))),
        "distinct_values": F.count("value"),
    }
    profile_dfs = [
        union_by_name(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        for unpivoted_dfs in unpivoted_by_type.values()
    ]
    name_parts = F.split(F.lit(qualified_names)[F.col("number").cast("int")], r"\.")
    group_keys = ("layer", "table_name", "column_name")
    return (
        union_by_name(
            [
                *profile_dfs,
                values_to_df(spark, "number", map(str, range(len(qualified_names)))),
            ]
        )
        .groupBy(*[name_parts[i].alias(key) for i, key in enumerate(group_keys)])
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in metrics])
    )


class RuleViolationTables:
    """One table per validation rule, holding every row that violates it.

    The error table records only a row's first error reason, which hides its other violations.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.spark = warehouse.spark
        self.feed = feed
        path = f"{warehouse.root}/silver/{feed.name}_rule_failures"
        violation_schema = StructType.fromDDL("first_reason string, broken_rules int")
        schema = StructType([*feed.schema, *violation_schema])
        self.tables = {
            rule.reason: Table(self.spark, path, schema, rule.reason)
            for rule in feed.rules
        }

    def add(self, typed_df: DataFrame, token: str | None = None) -> None:
        """Append each typed row to the table of every rule it violates, in a single write."""
        rules = self.feed.rules
        invalid_df = typed_df.filter(~is_clean(rules)).withColumns(
            {
                "first_reason": error_reason(rules),
                "broken_rules": count_violations(rules),
            }
        )
        routes = [Route(self.tables[rule.reason], rule.broken()) for rule in rules]
        write_routes(invalid_df, routes, token)

    def summary(self) -> DataFrame:
        """Count the rows that fail each rule, that fail it first, and that fail only that rule."""
        violation_dfs = [
            with_labels(table.read(), rule_name=name)
            for name, table in self.tables.items()
        ]
        return (
            union_by_name(
                [values_to_df(self.spark, "rule_name", self.tables), *violation_dfs]
            )
            .groupBy("rule_name")
            .agg(
                F.count("first_reason").alias("failed_rows"),
                F.count_if(F.col("first_reason") == F.col("rule_name")).alias(
                    "first_rows"
                ),
                F.count_if(F.col("broken_rules") == 1).alias("only_rows"),
            )
        )
