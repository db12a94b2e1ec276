"""Test that table writes are atomic, and idempotent for a given token."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.sources import tables
from quayflow.sources.folders import Folder
from quayflow.sources.keyed import KeyedTable
from quayflow.sources.tables import Route, Table, write_routes
from quayflow.streaming.runner import IncrementalReader, catch_up
from tests.support import (
    advance_table_version,
    assert_same_rows,
    make_df,
    get_physical_plan,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory for tables that share one directory."""
    return lambda name="rows", schema=SCHEMA: Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(schema), name
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def make_failing_df(spark):
    value = F.when(F.col("id") == 7, F.raise_error("planned failure")).otherwise(
        F.col("id")
    )
    return spark.range(8, numPartitions=8).select(
        F.lit("z").alias("key"), value.alias("value")
    )


def test_new_table_is_empty_and_enforces_schema(table):
    table().create()
    table().create()
    assert table().read().dtypes == [("key", "string"), ("value", "bigint")]
    assert table().read().isEmpty()
    with pytest.raises(ValueError, match="holds struct<key:string,value:bigint>"):
        table(schema="key string").create()


def test_append_keeps_duplicates_but_is_idempotent_per_token(table, rows):
    table().append(rows(("a", 1)).select("value", "key"), "batch-1")
    table().append(rows(("b", 2)), "batch-1")
    table().insert(rows(("a", 1)).toDF("by", "position"), "batch-11")
    assert_same_rows(table().read(), [("a", 1), ("a", 1)])


def test_replace_preserves_earlier_snapshots_and_versions(table, rows):
    table().append(rows(("a", 1)))
    snapshot_df = table().read()
    table().replace(snapshot_df.withColumn("value", F.col("value") + 1), by="key")
    table().append(rows((None, None)))
    assert_same_rows(table().read(), [("a", 2), (None, None)])
    assert_same_rows(table().read(version=2), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    table().replace(rows(), by="key")
    assert table().read().isEmpty()


def test_failed_write_leaves_tables_unchanged(spark, table, rows):
    table().append(rows(("a", 1)))
    routes = [
        Route(table(), F.lit(True), whole=True),
        Route(table("other"), F.lit(True)),
    ]
    for write in (table().append, table().replace, lambda df: write_routes(df, routes)):
        with pytest.raises(Exception, match="planned failure"):
            write(make_failing_df(spark))
    assert_same_rows(table().read(), [("a", 1)])
    assert table("other").read().isEmpty()


def test_rows_are_routed_to_every_matching_table(table, rows):
    small_table = table("small")
    odd_table = table("odd", "value bigint")
    no_match_table = table("none")
    no_match_table.append(rows(("old", 0)))
    value = F.col("value")
    routes = [
        Route(small_table, value < 3),
        Route(odd_table, value % 2 == 1),
        Route(no_match_table, value > 9, whole=True),
    ]
    write_routes(rows(("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", None)), routes)
    assert_same_rows(small_table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(odd_table.read(), [(1,), (3,)])
    assert no_match_table.read().isEmpty()


def test_discards_only_versions_written_by_same_instance(table, rows, tmp_path):
    table().replace(rows(("earlier run", 0)))
    writer = table()
    for i in range(3):
        writer.replace(rows(("mine", i)))
    writer.discard_own_old_versions(keep=1)
    assert sorted(
        int(path.parent.name) for path in tmp_path.glob("table/*/part=*")
    ) == [1, 4]
    assert_same_rows(writer.read(), [("mine", 2)])


def test_pending_rows_match_next_incremental_run(spark, table, rows, tmp_path):
    checkpoint_dir = str(tmp_path / "progress")
    consumed_rows = []

    def fail_batch(batch_df, token):
        raise RuntimeError("planned failure")

    def run_stream(process_batch):
        reader = IncrementalReader(spark, checkpoint_dir)
        reader.catch_up(reader.stream(table()), process_batch)

    def get_pending_rows():
        return IncrementalReader(spark, checkpoint_dir).pending_rows(table())

    assert get_pending_rows().isEmpty()
    table().append(rows(("a", 1)))
    assert_same_rows(get_pending_rows(), [("a", 1)])
    run_stream(lambda batch_df, token: None)

    table().append(rows(("a", 1), ("b", 2)))
    table().replace(table().read())
    with pytest.raises(Exception, match="planned failure"):
        run_stream(fail_batch)
    for _ in range(2):
        assert_same_rows(get_pending_rows(), [("a", 1), ("b", 2)])
    run_stream(lambda batch_df, token: consumed_rows.extend(batch_df.collect()))
    assert_same_rows(consumed_rows, [("a", 1), ("b", 2)])
    assert get_pending_rows().isEmpty()


def test_compaction_preserves_rows_and_enables_partition_pruning(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    schema = "day date, value bigint"
    daily_table = table(schema=schema)
    days = [
        date(2024, 2, 29),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2031, 1, 1),
        None,
    ]
    records = [(days[i % 5], i) for i in range(11)]
    for record in records:
        daily_table.append(make_df(spark, [record], schema))
        daily_table.merge_parts(by="day")
    assert [part.tier for part in daily_table.contents().parts] == [3, 1, 0]
    for df in (
        daily_table.read(),
        daily_table.read_appends(),
        spark.sql(daily_table.as_sql()),
    ):
        assert_same_rows(df, records)

    recent_df = daily_table.read_from("day", date(2024, 3, 10))
    assert_same_rows(recent_df.select("value"), zip([2, 3, 7, 8]))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(recent_df)
    assert len([name for name in recent_df.inputFiles() if "merged" in name]) == 3


def test_long_version_history_needs_few_filesystem_calls(spark, table, rows, tmp_path):
    def consume_new_rows():
        reader = IncrementalReader(spark, str(tmp_path / "progress"))
        consumed_rows = []
        reader.catch_up(
            reader.stream(table()),
            lambda batch_df, token: consumed_rows.extend(batch_df.collect()),
        )
        return consumed_rows

    table().append(rows(("a", 1)))
    advance_table_version(table().path, 5_000)
    assert consume_new_rows() == [("a", 1)]
    with mock.patch.object(
        Folder, "_at", autospec=True, side_effect=Folder._at
    ) as filesystem_spy:
        table().append(rows(("b", 2)), "batch-7")
        assert_same_rows(table().read(), [("a", 1), ("b", 2)])
    assert table().version() == 5_002 and filesystem_spy.call_count < 80
    assert consume_new_rows() == [("b", 2)]


def test_stream_with_lost_checkpoint_is_rejected(table, rows, tmp_path):
    table().append(rows(("a", 1)))
    catch_up(table().stream(), str(tmp_path / "progress"), table("copy").append)
    with pytest.raises(Exception, match="progress is gone"):
        catch_up(table().stream(), str(tmp_path / "new progress"), table("copy").append)
    assert_same_rows(table("copy").read(), [("a", 1)])


def test_keyed_table_keeps_latest_row_across_compactions(spark, rows, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], fold_after=2
    )
    keyed_table.upsert(rows(("a", 9), ("b", 9), (None, 9)), "first")
    keyed_table.upsert(rows(("a", None), (None, 2)), "second")
    keyed_table.upsert(rows(("a", 9)), "first")
    keyed_table.upsert(rows(("b", 3), ("c", 3)), "third")
    assert keyed_table.changes.append_count() == 1
    assert_same_rows(keyed_table.read(), [("a", None), ("b", 3), ("c", 3), (None, 2)])
