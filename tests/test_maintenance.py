"""Tests for extract import, quarantine replay, compaction and file withdrawal."""

from __future__ import annotations

from datetime import date

import pytest

from quayflow import cli
from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS
from quayflow.functions.times import wall_clock
from quayflow.jobs.audit import count_row_changes
from quayflow.jobs.gold import refresh_gold
from quayflow.plans.kpis import CLEARANCE, ON_TIME, THROUGHPUT
from quayflow.queries.silver import compact_clean_movements
from quayflow.sources import tables
from quayflow.streaming import hops
from quayflow.streaming.runner import catch_up
from quayflow.warehouse import Warehouse
from tests.drops import NOW
from tests.made_up import make_raw_df, row, write_extract
from tests.support import assert_same_rows, fetch_sql_rows, stopping_after_each_write


@pytest.fixture
def warehouse(spark, tmp_path):
    """Load two valid movements and four rejected ones, three of them identical after casting."""
    arrivals = [
        "2024-03-01 08:00:00",
        "2024-02-01 08:00:00",
        "soon",
        *["2024-03-01T09:00:00"] * 2,
    ]
    rows = [row(MOVEMENTS, arrival_time=arrival) for arrival in arrivals]
    rows.append(row(MOVEMENTS, arrival_time="2024-03-09 08:00:00.5"))
    warehouse = Warehouse(spark, str(tmp_path), [MOVEMENTS])
    warehouse.raw(MOVEMENTS).append(make_raw_df(spark, MOVEMENTS, rows))
    hops.type_new_rows(warehouse, MOVEMENTS)
    hops.split_new_rows(warehouse, MOVEMENTS, NOW)
    return warehouse


def test_backfill_includes_rows_replayed_from_quarantine(spark, warehouse, capsys):
    for command in (["replay", "movements"], ["compact", "movements"], ["backfill"]):
        cli.main([*command, "--root", warehouse.root], spark)
    throughput_df = (
        warehouse.tables[THROUGHPUT.name].read().select("event_date", "container_count")
    )
    assert_same_rows(throughput_df, [(date(2024, 2, 1), 1), (date(2024, 3, 1), 3)])

    capsys.readouterr()
    cli.main(["live", "unique_movements", "--root", warehouse.root], spark)
    assert capsys.readouterr().out.count("C1") == 3


def test_rerun_completes_interrupted_withdrawal(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    bad_row = row(MOVEMENTS, source_file="bad.csv", terminal_id="T9")
    retained_rows = [row(MOVEMENTS), row(MOVEMENTS, container_id=None)]
    for batch in (
        [*retained_rows, bad_row, bad_row | {"arrival_time": "soon"}],
        [bad_row, row(MOVEMENTS)],
    ):
        hops.type_new_rows(warehouse, MOVEMENTS)
        hops.split_new_rows(warehouse, MOVEMENTS, NOW)
        warehouse.raw(MOVEMENTS).append(make_raw_df(spark, MOVEMENTS, batch))
    refresh_gold(warehouse, NOW, since=None)
    snapshots = {name: table.read() for name, table in warehouse.tables.items()}

    command = ["withdraw", "movements", "bad.csv", "--root", warehouse.root]
    for _ in range(5):
        with stopping_after_each_write(), pytest.raises(
            Exception, match="planned stop"
        ):
            cli.main(command, spark)
    cli.main(command, spark)
    hops.type_new_rows(warehouse, MOVEMENTS)
    hops.split_new_rows(warehouse, MOVEMENTS, NOW)
    changes = {
        name: tuple(counts)
        for name, *counts in count_row_changes(warehouse, snapshots).collect()
    }
    assert {name: counts for name, counts in changes.items() if any(counts)} == {
        "movements_raw": (6, 3, 3, 0),
        "movements_typed": (4, 3, 2, 1),
        "movements_clean": (2, 2, 1, 1),
        "movements_error": (2, 1, 1, 0),
        "dim_container": (1, 1, 0, 0),
        "dim_terminal": (2, 1, 1, 0),
        "fact_container_movement": (2, 2, 1, 1),
        THROUGHPUT.name: (2, 1, 2, 1),
    }


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, awkward_extract):
    expected = fetch_sql_rows(
        awkward_extract,
        """SELECT arrival_time::DATE, count(*), count(DISTINCT container_id), sum(dwell_hours), 1
           FROM movements GROUP BY ALL""",
    )
    assert_same_rows(compact_clean_movements(spark, awkward_extract), expected)


def test_import_backfills_history_and_is_idempotent(spark, tmp_path):
    rows_by_feed = {feed.name: [row(feed)] for feed in (MOVEMENTS, SHIPMENTS, CUSTOMS)}
    root = str(tmp_path / "warehouse")
    extract_dir = write_extract(tmp_path, **rows_by_feed)
    for _ in range(2):
        cli.main(
            ["import", "--root", root, "--extract", extract_dir, "--now", "2030-01-01"],
            spark,
        )
    warehouse = Warehouse(spark, root)
    row_counts = dict(warehouse.row_counts().collect())
    assert row_counts == {
        name: 0 if name.endswith("_error") else 1 for name in warehouse.tables
    }
    assert warehouse.tables[THROUGHPUT.name].read().first().event_date == date(
        2024, 3, 1
    )
