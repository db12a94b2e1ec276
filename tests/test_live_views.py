"""Tests for live views across micro-batches: late data, duplicates, failures and timed alerts."""

from __future__ import annotations

import time
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS
from quayflow.functions.times import wall_clock
from quayflow.plans.star import movement_fact
from quayflow.streaming.aggregates import CustomsState
from quayflow.streaming.dedup import LiveDimensions, UniqueMovements
from quayflow.streaming.hops import write_clean_and_errors
from quayflow.streaming.joins import LiveFact, StayDecisions
from quayflow.streaming.overdue_holds import OverdueHolds
from quayflow.warehouse import Warehouse
from tests.drops import NOW
from tests.made_up import make_raw_df, row
from tests.support import assert_same_rows, get_physical_plan, stopping_after_each_write

HOLD_DECISION = {"clearance_status": "hold", "clearance_time": "2024-03-01 10:59:00"}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def append_silver_rows(warehouse, feed, *overrides):
    """Append one row per dict of column overrides to a feed's silver tables."""
    raw_df = make_raw_df(
        warehouse.spark, feed, [row(feed, **values) for values in overrides]
    )
    typed_df = feed.typed(raw_df).withColumns(
        dict.fromkeys(["bronze_file", "bronze_row"], F.lit(None))
    )
    write_clean_and_errors(warehouse, feed, typed_df, wall_clock(NOW))


def fail_before_checkpoint(view):
    with stopping_after_each_write(), pytest.raises(Exception, match="planned stop"):
        view.update(NOW)


def test_live_fact_matches_full_rebuild_after_every_batch(warehouse):
    batches = [
        (MOVEMENTS, {}, {}, {"container_id": "C2", "shipment_id": "S2"}),
        (CUSTOMS, HOLD_DECISION, {}),
        (SHIPMENTS, {"carrier": None}),
        (SHIPMENTS, {}, {"shipment_id": "S2"}),
    ]
    for feed, *overrides in batches:
        append_silver_rows(warehouse, feed, *overrides)
        view = LiveFact(warehouse)
        view.fold_after = 2
        if feed is CUSTOMS:
            fail_before_checkpoint(view)
        view.update(NOW)
        rebuilt_df = movement_fact(*[warehouse.clean(feed).read() for feed in FEEDS])
        assert_same_rows(view.read(), rebuilt_df)


def test_live_fact_read_needs_no_join_without_late_matches(warehouse):
    append_silver_rows(warehouse, MOVEMENTS, {}, {"container_id": "C2"})
    append_silver_rows(warehouse, SHIPMENTS, {})
    append_silver_rows(warehouse, CUSTOMS, {})
    view = LiveFact(warehouse)
    view.update(NOW)
    fact_df = view.read().select("container_id", "clearance_status")
    assert_same_rows(fact_df, [("C1", "CLEARED"), ("C2", None)])
    assert "Join" not in get_physical_plan(fact_df)


def test_mid_batch_failure_commits_nothing(warehouse):
    append_silver_rows(warehouse, MOVEMENTS, {})
    failing_apply = mock.patch.object(
        LiveFact, "_apply", side_effect=RuntimeError("planned stop")
    )
    with failing_apply, pytest.raises(Exception, match="planned stop"):
        LiveFact(warehouse).update(NOW)
    append_silver_rows(warehouse, CUSTOMS, {})
    view = LiveFact(warehouse)
    view.update(NOW)
    assert_same_rows(
        view.read().select("container_id", "clearance_status"), [("C1", "CLEARED")]
    )


def test_joined_row_is_appended_once_when_either_side_is_late(warehouse):
    append_silver_rows(warehouse, MOVEMENTS, {}, {"container_id": "C2"})
    append_silver_rows(warehouse, CUSTOMS, {}, {"container_id": "C3"})
    fail_before_checkpoint(StayDecisions(warehouse))
    append_silver_rows(warehouse, MOVEMENTS, {"container_id": "C3"})
    append_silver_rows(warehouse, CUSTOMS, {"container_id": "C2"})
    view = StayDecisions(warehouse)
    view.update(NOW)
    assert_same_rows(view.read().select("container_id"), zip(["C1", "C2", "C3"]))


def test_pending_rows_are_tracked_per_feed(warehouse):
    view = StayDecisions(warehouse)
    append_silver_rows(warehouse, CUSTOMS, {})
    view.update(NOW)
    append_silver_rows(warehouse, MOVEMENTS, {})
    fail_before_checkpoint(view)
    pending_counts = [
        view.reader().pending_rows(warehouse.clean(feed)).count() for feed in view.feeds
    ]
    assert pending_counts == [1, 0]


def test_drops_duplicates_and_keeps_corrections(warehouse):
    append_silver_rows(warehouse, MOVEMENTS, {"status": "out"}, {"status": "OUT"})
    fail_before_checkpoint(UniqueMovements(warehouse))
    append_silver_rows(
        warehouse,
        MOVEMENTS,
        {"status": "Out", "weight": "2e4"},
        {"status": "out", "weight": "1"},
    )
    view = UniqueMovements(warehouse)
    view.update(NOW)
    assert_same_rows(
        view.read().select("status", "weight_kg"), [("OUT", 20000), ("OUT", 1)]
    )


def test_dimensions_insert_only_new_values(warehouse):
    append_silver_rows(warehouse, MOVEMENTS, {}, {"terminal_id": None})
    fail_before_checkpoint(LiveDimensions(warehouse))
    append_silver_rows(
        warehouse, MOVEMENTS, {"container_id": "C2", "terminal_id": None}
    )
    append_silver_rows(warehouse, SHIPMENTS, {}, {})
    LiveDimensions(warehouse).update(NOW)
    assert_same_rows(warehouse.tables["dim_container"].read(), zip(["C1", "C2"]))
    assert_same_rows(warehouse.tables["dim_terminal"].read(), zip(["T1", None]))
    assert warehouse.tables["dim_shipment"].read().count() == 1


def test_streaming_aggregate_resumes_and_keeps_latest_status_by_event_time(warehouse):
    append_silver_rows(warehouse, CUSTOMS, {})
    fail_before_checkpoint(CustomsState(warehouse))
    view = CustomsState(warehouse)
    query = view.start("1 second")
    try:
        query.processAllAvailable()
        append_silver_rows(warehouse, CUSTOMS, HOLD_DECISION)
        query.processAllAvailable()
    finally:
        query.stop()
    state_df = view.read().select("current_status", "decisions", "ever_held")
    assert_same_rows(state_df, [("CLEARED", 2, True)])


def test_elapsed_time_triggers_alert_and_late_release_retracts_it(warehouse):
    view = OverdueHolds(warehouse)

    def update_and_get_alert_hours(now):
        view.update(now)
        return [alert.hours_waited for alert in view.read().collect()]

    append_silver_rows(warehouse, CUSTOMS, HOLD_DECISION, HOLD_DECISION)
    assert update_and_get_alert_hours(datetime(2024, 3, 2, 10, 59, 59)) == []
    assert update_and_get_alert_hours(datetime(2024, 3, 2, 11)) == [25]
    append_silver_rows(warehouse, CUSTOMS, {"clearance_time": "2024-03-02 13:00:00"})
    assert update_and_get_alert_hours(datetime(2024, 3, 9)) == [27]
    append_silver_rows(warehouse, CUSTOMS, {"clearance_time": "2024-03-02 10:00:00"})
    assert update_and_get_alert_hours(datetime(2024, 3, 9)) == []


def test_streaming_alerts_advance_with_clock_without_new_data(warehouse):
    append_silver_rows(warehouse, CUSTOMS, HOLD_DECISION)
    timestamps = iter([datetime(2024, 3, 1, 12)])
    view = OverdueHolds(warehouse)
    query = view.start("1 second", clock=lambda: next(timestamps, NOW))
    try:
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and len(query.recentProgress) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert_same_rows(view.read().select("hours_waited"), [(26,)])
