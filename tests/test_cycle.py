"""End-to-end pipeline tests comparing hand-written input files with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest

from quayflow import cli
from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS
from quayflow.jobs.audit import profile_columns
from quayflow.jobs.cycle import PipelineCycle
from quayflow.jobs.gold import refresh_kpi
from quayflow.jobs.run_log import filter_task_history
from quayflow.plans import reports
from quayflow.plans.kpis import CLEARANCE, ON_TIME, THROUGHPUT
from quayflow.plans.star import FACT_TABLE
from quayflow.sources.landing import LandingFolder
from quayflow.streaming import hops
from quayflow.warehouse import Warehouse
from tests.drops import FIRST_DROP, NOW, SECOND_DROP
from tests.made_up import make_raw_df, row
from tests.support import assert_same_rows, stopping_after_each_write, write_files

LATER = NOW + timedelta(minutes=2)
MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)


@pytest.fixture(scope="module")
def port(spark, tmp_path_factory):
    """Populate a warehouse with two pipeline runs and snapshot its tables after each."""
    landing_dir = tmp_path_factory.mktemp("landing")
    root = str(tmp_path_factory.mktemp("warehouse"))

    def run_pipeline(files, now):
        write_files(landing_dir, files)
        cli.main(
            ["run", "--root", root, "--landing", str(landing_dir), "--now", str(now)],
            spark,
        )
        return {
            name: table.read() for name, table in Warehouse(spark, root).tables.items()
        }

    truncated_file = {
        "customs_data_cut_off.csv": "header\nC1,IMPORT,HOLD,2024-03-01 12:00:00,O1,01\nC1,I"
    }
    first = run_pipeline(FIRST_DROP | truncated_file, NOW)
    second = run_pipeline(SECOND_DROP, LATER)
    return SimpleNamespace(root=root, run=run_pipeline, first=first, second=second)


def test_movements_are_typed_and_validated(port):
    clean_df = port.first["movements_clean"]
    assert sorted(
        clean_df.select("container_id", "status", "weight_kg", "dwell_hours").collect()
    ) == [
        ("C1", "DEPARTED", 1201, 1),
        ("C2", "IN_YARD", 900, 26),
        ("C3", "DEPARTED", None, 0),
        ("C4", None, None, 5),
        ("C5", "DEPARTED", 700, 3),
        ("C6", "DEPARTED", 650, 4),
    ]


@pytest.mark.parametrize(
    ("feed", "ids_in_rule_order"),
    [
        (MOVEMENTS, [None, "C8", "C9", "C10", "C7"]),
        (SHIPMENTS, [None, "S6", "S7", "S9"]),
        (CUSTOMS, [None, "C4", "C5", "C6"]),
    ],
    ids=[feed.name for feed in FEEDS],
)
def test_each_rule_quarantines_invalid_row(port, feed, ids_in_rule_order):
    errors_df = port.second[f"{feed.name}_error"]
    expected = [
        (record_id, NOW, rule.reason)
        for record_id, rule in zip(ids_in_rule_order, feed.rules)
    ]
    assert_same_rows(
        errors_df.select(feed.columns[0], "error_logged_time", "error_reason"), expected
    )
    assert "error_reason" not in port.second[f"{feed.name}_clean"].columns


def test_malformed_file_is_reported_only_by_the_run_that_rejected_it(spark, port):
    warehouse = Warehouse(spark, port.root)
    expected = [("customs", "customs_data_cut_off.csv", "WRONG_FIELD_COUNT")]
    assert_same_rows(warehouse.rejected_files(NOW), expected)
    assert warehouse.rejected_files(LATER).isEmpty()


def test_star_schema_stays_in_sync_with_clean_tables(port):
    star_tables = ["dim_container", "dim_shipment", "dim_terminal", FACT_TABLE]
    assert len(port.first) == 19
    assert [port.first[name].count() for name in star_tables] == [6, 4, 3, 7]
    assert [port.second[name].count() for name in star_tables] == [9, 4, 4, 10]


def test_business_reports(port):
    fact_df = port.first[FACT_TABLE]
    assert dict(reports.containers_per_terminal(fact_df).collect()) == {
        "T1": 4,
        "T2": 2,
        None: 1,
    }
    assert dict(reports.avg_dwell_by_carrier(fact_df).collect()) == {
        "NORTH": 8,
        "SOUTH": 1.5,
        None: 5,
    }
    status_counts = {"CLEARED": 1, "cleared": 1, "HOLD": 1, "SCAN_REQUIRED": 1, None: 3}
    assert dict(reports.clearance_status_counts(fact_df).collect()) == status_counts


def test_kpis_after_initial_load(port):
    throughput = [
        ("T1", MARCH_1, 3, NOW),
        ("T2", MARCH_1, 1, NOW),
        (None, MARCH_2, 1, NOW),
    ]
    assert_same_rows(port.first[THROUGHPUT.name], throughput)
    assert_same_rows(port.first[ON_TIME.name], [(MARCH_1, 3, 2, 1, 67, NOW)])
    clearance = [(MARCH_1, 3, 3, 0, NOW), (MARCH_2, 2, 25, 1, NOW)]
    assert_same_rows(port.first[CLEARANCE.name], clearance)


def test_late_rows_update_only_days_in_lookback_window(port):
    counts = [
        ("T1", MARCH_1, 4),
        ("T2", MARCH_1, 1),
        (None, MARCH_2, 1),
        ("T3", MARCH_2, 1),
    ]
    assert_same_rows(
        port.second[THROUGHPUT.name], [(*count, LATER) for count in counts]
    )
    assert_same_rows(port.second[ON_TIME.name], [(MARCH_1, 3, 3, 0, 100, LATER)])


def test_rerunning_latest_cycle_is_idempotent(port):
    for name, df in port.run({}, LATER).items():
        assert_same_rows(df, port.second[name])


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["sql", "SELECT sum(rows_loaded) FROM load_history"], [(31,)]),
        (["sql", "SELECT count(*) FROM movements_error"], [(5,)]),
        (
            ["sql", "SELECT count(DISTINCT task), count(error) FROM run_history"],
            [(6, 0)],
        ),
        (
            ["report", "containers_per_terminal"],
            [("T1", 5), ("T2", 3), ("T3", 1), (None, 1)],
        ),
        (["backlog"], []),
        (["pending", "customs", "split"], []),
        (["reconcile"], []),
        (
            ["drift", THROUGHPUT.name],
            [
                ("T2", date(2024, 2, day), "container_count", None, 1)
                for day in (28, 29)
            ],
        ),
    ],
    ids=[
        "history",
        "errors",
        "runs",
        "report",
        "backlog",
        "pending",
        "reconcile",
        "drift",
    ],
)
def test_cli_inspection_commands(spark, port, tmp_path, command, expected):
    cli.main(
        [*command, "--root", port.root, "--output", str(tmp_path / "result")], spark
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_rows_are_written_exactly_once_despite_failure_after_any_write(spark, tmp_path):
    write_files(tmp_path / "in", FIRST_DROP)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [MOVEMENTS])
    landing = LandingFolder(spark, str(tmp_path / "in"))
    for _ in ("load", "type", "split"):
        with stopping_after_each_write(), pytest.raises(
            Exception, match="planned stop"
        ):
            hops.run_feed_stages(warehouse, MOVEMENTS, landing, NOW)
    write_files(tmp_path / "in", SECOND_DROP)
    hops.run_feed_stages(warehouse, MOVEMENTS, landing, LATER)
    row_counts = dict(warehouse.row_counts().collect())
    layers = ["raw", "typed", "clean", "error"]
    assert [row_counts[f"movements_{layer}"] for layer in layers] == [14, 14, 9, 5]


def test_failed_run_skips_gold_and_loop_continues(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [MOVEMENTS])
    runs = iter([({}, NOW), (FIRST_DROP, LATER)])

    def clock() -> datetime:
        files, now = next(runs)
        write_files(tmp_path / "in", files)
        return now

    cycle = PipelineCycle(
        warehouse, LandingFolder(spark, str(tmp_path / "in")), [THROUGHPUT], False
    )
    cycle.keep_running(interval_seconds=0, clock=clock, cycles=2)
    (entry,) = [
        run
        for run in warehouse.run_history.read().collect()
        if run.scheduled_time == NOW
    ]
    assert (entry.feed, entry.task, entry.state) == ("movements", "load", "FAILED")
    assert "No such file" in entry.error
    later_tasks_df = filter_task_history(
        warehouse.run_history, "movements", start=LATER
    )
    expected = [("load", 11, 0), ("type", 11, 0), ("split", 11, 5), ("kpi", 3, 0)]
    assert_same_rows(
        later_tasks_df.select("task", "rows_written", "error_rows"), expected
    )


def test_suspended_feed_catches_up_when_resumed(spark, tmp_path):
    write_files(tmp_path / "in", FIRST_DROP)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [MOVEMENTS, CUSTOMS])
    cycle = PipelineCycle(
        warehouse, LandingFolder(spark, str(tmp_path / "in")), [CLEARANCE], False
    )
    for command, now in (("suspend", NOW), ("resume", LATER)):
        cli.main([command, "customs", "--root", warehouse.root], spark)
        cycle.run(now)
    split_tasks_df = filter_task_history(warehouse.run_history, task="split").orderBy(
        "feed", "scheduled_time"
    )
    expected = [("SUSPENDED", 0), ("SUCCEEDED", 9), ("SUCCEEDED", 11), ("SUCCEEDED", 0)]
    assert split_tasks_df.select("state", "rows_written").collect() == expected


def test_throughput_time_change_is_visible_to_other_session_via_catalog(
    spark, tmp_path
):
    write_files(tmp_path / "in", FIRST_DROP | SECOND_DROP)
    root = str(tmp_path / "ware house")
    landing = LandingFolder(spark, str(tmp_path / "in"))
    other_session = spark.newSession()
    published_names = Warehouse(spark, root).publish("harbour_")
    throughput_table = f"harbour_gold.{THROUGHPUT.name}"
    daily_counts_sql = (
        f"SELECT event_date, sum(container_count) FROM {throughput_table} GROUP BY 1"
    )
    assert len(published_names) == 19 and other_session.sql(daily_counts_sql).isEmpty()

    expected = {
        "arrival_time": {MARCH_1: 5, MARCH_2: 2},
        "departure_time": {date(2024, 2, 28): 1, MARCH_1: 5, MARCH_2: 3},
    }
    for time_col, counts in expected.items():
        warehouse = Warehouse(spark, root, [MOVEMENTS])
        PipelineCycle(
            warehouse, landing, [THROUGHPUT], with_star=False, throughput_time=time_col
        ).run(NOW)
        assert dict(other_session.sql(daily_counts_sql).collect()) == counts
    tables = ["harbour_silver.movements_clean", "harbour_gold.dim_terminal"]
    profile_df = profile_columns(other_session, tables)
    assert_same_rows(
        profile_df.filter("column_name = 'terminal_id'").drop("column_name"),
        [("silver", "movements_clean", 9, 1, 3), ("gold", "dim_terminal", 0, 0, 0)],
    )


def test_kpi_refresh_deletes_day_with_no_remaining_shipments(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    shipments_df = SHIPMENTS.clean(make_raw_df(spark, SHIPMENTS, [row(SHIPMENTS)]))
    arrivals = [
        row(MOVEMENTS, arrival_time=f"2024-03-0{day} 08:00:00") for day in (2, 1)
    ]
    for num_arrivals, expected in (
        (1, (MARCH_2, 1, 0, 1, 0, NOW)),
        (2, (MARCH_1, 1, 1, 0, 100, NOW)),
    ):
        movements_df = MOVEMENTS.clean(
            make_raw_df(spark, MOVEMENTS, arrivals[:num_arrivals])
        )
        refresh_kpi(warehouse, ON_TIME, NOW, MARCH_1, [shipments_df, movements_df])
        assert_same_rows(warehouse.tables[ON_TIME.name].read(), [expected])


def test_running_cycle_ingests_new_files_and_prunes_old_versions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [MOVEMENTS])
    file_drops = iter([FIRST_DROP, {}, SECOND_DROP])

    def clock() -> datetime:
        write_files(tmp_path / "in", next(file_drops))
        return NOW

    landing = LandingFolder(spark, str(tmp_path / "in"))
    cycle = PipelineCycle(warehouse, landing, [THROUGHPUT], with_star=False)
    cycle.keep_running(interval_seconds=0, clock=clock, cycles=3)
    assert warehouse.tables[THROUGHPUT.name].read().count() == 4
    assert len(list(tmp_path.glob(f"warehouse/gold/{THROUGHPUT.name}/0*/part=*"))) == 2
