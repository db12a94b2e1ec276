"""Tests that approximate aggregates stay within error bounds and samples match their input."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quayflow.queries.customs import approx_clearance_quantiles
from quayflow.queries.quality import approx_heavy_keys, quarantine_review_sample
from quayflow.queries.yard import approx_distinct_containers
from tests.support import to_multiset, get_data_dir, fetch_sql_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_extract):
    return (
        awkward_extract if request.param == "awkward" else get_data_dir(request.param)
    )


def test_approx_distinct_containers_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT ['terminal_month', 'terminal', NULL, 'all'][grouping(terminal_id, month) + 1],
                  terminal_id, month, count(*), count(DISTINCT container_id)
           FROM (SELECT *, date_trunc('month', arrival_time)::DATE AS month FROM movements)
           GROUP BY ROLLUP (terminal_id, month)""",
    )
    actual = {
        row[:4]: row[4] for row in approx_distinct_containers(spark, folder).collect()
    }
    assert actual == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT clearance_time::DATE, list(clearance_hours ORDER BY clearance_hours)
           FROM waits WHERE clearance_hours IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        day: stats
        for day, *stats in approx_clearance_quantiles(spark, folder).collect()
    }
    assert len(actual) == len(exact)
    for day, sorted_hours in exact:
        row_count, *estimates = actual[day]
        assert row_count == len(sorted_hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row_count), row_count)
            assert sorted_hours[min_rank - 1] <= estimate <= sorted_hours[max_rank - 1]


def test_all_heavy_hitters_are_detected_within_error_bounds(spark, folder):
    rows = fetch_sql_rows(folder, "SELECT container_id, shipment_id FROM movements_raw")
    columns = ("container_id", "shipment_id")
    exact_counts = Counter(
        key for row in rows for key in zip(columns, row) if key[1] is not None
    )
    actual = {row[:2]: row[2:] for row in approx_heavy_keys(spark, folder).collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == len(rows)
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_quarantine_sample_has_unmodified_rows_for_every_reason(spark, folder):
    rejected = fetch_sql_rows(
        folder,
        "SELECT reasons[1], unnest(raw) FROM movements_checked WHERE len(reasons) > 0",
    )
    reason_counts = Counter(row[0] for row in rejected)
    sample = quarantine_review_sample(spark, folder).collect()
    expected = [
        (reason, n + 1, count)
        for reason, count in reason_counts.items()
        for n in range(min(count, 25))
    ]
    assert to_multiset(row[:3] for row in sample) == to_multiset(expected)
    assert to_multiset((row[0], *row[3:]) for row in sample) <= to_multiset(
        row[:-1] for row in rejected
    )
