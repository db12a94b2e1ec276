"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayflow.cli import get_predefined_queries
from quayflow.feeds import FEEDS
from tests.made_up import row, write_extract
from tests.support import assert_same_rows

QUERIES = get_predefined_queries()


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, second)


def make_stay(
    arrival: datetime, departure: datetime = at(20), **overrides: object
) -> dict:
    return {"arrival_time": str(arrival), "departure_time": str(departure), **overrides}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes each feed's rows as overrides of its default row."""

    def run_query(query: str, columns: str = "*", **overrides: list[dict]):
        rows = {
            f.name: [row(f, **values) for values in overrides.get(f.name, [])]
            for f in FEEDS
        }
        return QUERIES[query](spark, write_extract(tmp_path, **rows)).select(
            *columns.split()
        )

    return run_query


def test_fact_row_uses_latest_shipment_and_customs_decision_as_of_departure(run):
    shipments = [
        {"carrier": "OLD", "vessel_name": "Z", "landed_at": at(1)},
        {"carrier": "ZULU"},
    ]
    shipments.append({"carrier": "ALFA", "vessel_name": "A"})
    decisions = [("HOLD", at(2, 8)), ("cleared", at(2, 8)), ("HOLD", at(2, 8, 0, 1))]
    result_df = run(
        "fact_one_row_per_movement",
        "container_id carrier clearance_status",
        movements=[{}, {}, {"container_id": "C2", "shipment_id": "S2"}],
        shipments=shipments,
        customs=[
            {"clearance_status": status, "clearance_time": str(ts)}
            for status, ts in decisions
        ],
    )
    assert_same_rows(result_df, [("C1", "ALFA", "cleared")] * 2 + [("C2", None, None)])


def test_reverting_to_earlier_values_creates_new_version(run):
    revisions = [("A", 1), ("A", 2), ("B", 3), (None, 3), ("A", 4)]
    shipments = [
        {"carrier": carrier, "landed_at": at(day)} for carrier, day in revisions
    ]
    result_df = run(
        "shipment_versions", "carrier version valid_from valid_to", shipments=shipments
    )
    assert_same_rows(
        result_df,
        [("A", 1, at(1), at(3)), ("B", 2, at(3), at(4)), ("A", 3, at(4), None)],
    )


def test_shipment_merge_overwrites_all_columns_and_ignores_invalid_rows(run):
    shipments = [{}, {"shipment_id": "S2"}, {"carrier": None, "landed_at": at(30, 12)}]
    shipments.append(
        {"shipment_id": "S2", "carrier": "X", "eta": "soon", "landed_at": at(31)}
    )
    columns = "shipment_id carrier last_updated_ts"
    result_df = run("merge_current_shipments", columns, shipments=shipments)
    assert_same_rows(result_df, [("S1", None, at(30, 12)), ("S2", "NORTH", at(29, 12))])


def test_yard_occupancy_includes_arrival_and_excludes_departure(run):
    movements = [make_stay(at(1, 8), at(1, 10)), make_stay(at(1, 8, 30), at(1, 9, 30))]
    movements.append(make_stay(at(1, 8, 0, 1), at(1, 10, 0, 1), container_id="C2"))
    result_df = run("yard_occupancy_hourly", "at_hour containers", movements=movements)
    assert_same_rows(result_df, [(at(1, 8), 1), (at(1, 9), 2), (at(1, 10), 1)])


def test_crane_sessions_span_midnight_and_split_on_gaps_over_thirty_minutes(run):
    lifts = [at(1, 23, 45), at(1, 23, 45), at(2, 0, 15), at(2, 0, 45, 1)]
    movements = [make_stay(lift, crane_id="K1") for lift in lifts] + [
        make_stay(at(2, 0, 30))
    ]
    result_df = run(
        "crane_work_spells", "spell_start lifts lifts_per_hour", movements=movements
    )
    assert_same_rows(result_df, [(lifts[0], 2, 4.0), (lifts[3], 1, None)])


def test_peak_hour_ties_resolve_to_earliest_hour(run):
    departures = [at(2, 7), at(2, 9, 59), at(2, 9), at(2, 15), at(2, 15), at(3)]
    result_df = run(
        "gate_peak_hours",
        movements=[make_stay(at(1), departure) for departure in departures],
    )
    daily_peaks = [(date(2024, 3, 2), 5, 9, 2), (date(2024, 3, 3), 1, 0, 1)]
    assert_same_rows(result_df, [("T1", None, *peak) for peak in daily_peaks])


def test_throughput_trend_uses_calendar_day_windows(run):
    result_df = run(
        "throughput_trend", movements=[make_stay(at(day)) for day in (1, 1, 7, 8, 8, 8)]
    )
    daily_counts = {1: (2, 2, 0, 2), 7: (1, 3, 0, 3), 8: (3, 4, 2, 6)}
    assert_same_rows(
        result_df,
        [("T1", date(2024, 3, day), *counts) for day, counts in daily_counts.items()],
    )


def test_equally_punctual_carriers_share_a_rank(run):
    carrier_etas = [("A", 8), (None, 9), ("B", 8), ("B", 7), ("B", 4)]
    shipments = [
        {"carrier": carrier, "eta": str(at(1, hour))} for carrier, hour in carrier_etas
    ]
    result_df = run(
        "carrier_punctuality",
        "carrier total_shipments on_time_percentage avg_delay_hours carrier_rank",
        shipments=[*shipments, {"shipment_id": "never arrives"}],
        movements=[make_stay(at(1, 8)), make_stay(at(9))],
    )
    expected = [
        ("A", 1, 100, None, 1),
        (None, 1, 100, None, 1),
        ("B", 3, Decimal("33.33"), 2.5, 3),
    ]
    assert_same_rows(result_df, expected)


def test_resent_files_match_on_records_and_duplicate_counts(run):
    files = {
        "b": ("xxy", 1),
        "a": ("yxx", 2),
        "c": ("xyx", 1),
        "d": ("xyy", 3),
        "e": ("xy", 3),
    }
    customs = [
        {"container_id": record, "source_file": name, "landed_at": at(day)}
        for name, (records, day) in files.items()
        for record in records
    ]
    result_df = run("resent_files", customs=customs)
    assert_same_rows(result_df, [("customs", "a", "b", 3), ("customs", "c", "b", 3)])


def test_unmatched_references_distinguish_rejected_from_missing_rows(run):
    result_df = run(
        "unmatched_references",
        movements=[{}, {}],
        shipments=[{"eta": "soon"}, {"shipment_id": "s1"}],
        customs=[{}, {"container_id": "C9"}],
    )
    expected = [
        ("MOVEMENT_WITHOUT_SHIPMENT", "S1", 2, True),
        ("SHIPMENT_WITHOUT_MOVEMENT", "s1", 1, False),
        ("CUSTOMS_WITHOUT_MOVEMENT", "C9", 1, False),
    ]
    assert_same_rows(result_df, expected)


def test_error_rate_counts_each_row_in_three_sliding_windows(run):
    customs = [
        {"landed_at": at(2, 9, 59, 59)},
        {"landed_at": at(2, 10), "container_id": None},
    ]
    result_df = run(
        "stream_error_rate", "window_start total_rows error_rate", customs=customs
    )
    rates = {4: (1, 0.0), 6: (2, 0.5), 8: (2, 0.5), 10: (1, 1.0)}
    assert_same_rows(result_df, [(at(2, hour), *rate) for hour, rate in rates.items()])


def test_late_eta_revision_marks_shipment_delayed(run):
    revision = {"eta": str(at(1, 7, 59, 59)), "landed_at": at(31)}
    result_df = run(
        "stream_shipment_progress",
        "shipment_id movements state",
        shipments=[
            {},
            revision,
            {"shipment_id": "S2"},
            {"shipment_id": "S4", "eta": str(at(1, 8))},
        ],
        movements=[
            {},
            {},
            {"shipment_id": "S3"},
            {"shipment_id": "S4", "landed_at": at(30)},
        ],
    )
    states = [(2, "DELAYED"), (0, "EXPECTED"), (1, "UNANNOUNCED"), (1, "ON_TIME")]
    assert_same_rows(
        result_df, [(f"S{i}", *state) for i, state in enumerate(states, 1)]
    )


def test_late_open_report_does_not_reopen_closed_stay(run):
    open_report = {"departure_time": None, "landed_at": at(31)}
    movements = [
        {},
        {"weight": None, "landed_at": at(30)},
        open_report,
        make_stay(at(1, 8), at(1, 2)),
    ]
    movements += [open_report | {"container_id": "C2"}]
    columns = "container_id weight_kg dwell_hours open_reports closed_reports corrected"
    result_df = run("consolidate_stays", columns, movements=movements)
    assert_same_rows(
        result_df, [("C1", None, 24, 1, 2, True), ("C2", 20000, None, 1, 0, False)]
    )


def test_on_time_drift_reports_overcount_and_undercount_from_late_data(run):
    result_df = run(
        "on_time_drift",
        shipments=[{}],
        movements=[make_stay(at(2)), {"landed_at": at(31)}],
    )
    undercounted = (0, 0, 0, None, 1, 1, 0, 100)
    overcounted = (1, 0, 1, 0, 0, 0, 0, None)
    assert_same_rows(
        result_df, [(date(2024, 3, 1), *undercounted), (date(2024, 3, 2), *overcounted)]
    )


def test_clearance_drift_reports_wait_time_from_late_data(run):
    result_df = run("clearance_drift", customs=[{}], movements=[{"landed_at": at(31)}])
    assert_same_rows(result_df, [(date(2024, 3, 1), 1, None, 0, 1, 4, 0)])


def test_lane_total_is_unaffected_by_partial_sum_overflow(run):
    max_decimal = 10**38 - 1
    weights = {
        "fits": [max_decimal, max_decimal, -max_decimal, -max_decimal, 5],
        "just": [max_decimal, max_decimal, -(10**38 - 10**19), -(10**19 - 1)],
        "overflows": [-max_decimal, -1],
        "unweighed": ["heavy"],
    }
    result_df = run(
        "trade_lane_volume",
        "origin_port total_weight_kg",
        shipments=[
            {"shipment_id": lane + suffix, "origin_port": lane}
            for lane in weights
            for suffix in "ab"
        ],
        movements=[
            {"shipment_id": lane + "ab"[i > 1], "weight": str(weight)}
            for lane, lane_weights in weights.items()
            for i, weight in enumerate(lane_weights)
        ],
    )
    assert_same_rows(result_df, zip(weights, [5, max_decimal, None, None]))


def test_grand_total_row_is_returned_when_there_are_no_containers(run):
    result_df = run("approx_distinct_containers", movements=[{"container_id": None}])
    assert_same_rows(result_df, [("all", None, None, 0, 0)])
