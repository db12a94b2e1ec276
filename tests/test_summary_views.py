"""Test restart recovery for views with unbounded key cardinality."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayflow.feeds import MOVEMENTS
from quayflow.streaming.aggregates import CurrentStays
from quayflow.warehouse import Warehouse
from tests.drops import NOW
from tests.made_up import make_raw_df, row
from tests.support import assert_same_rows, stopping_after_each_write


def test_current_stays_resumes_from_table_without_state_store(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [MOVEMENTS])

    def append_movements(*overrides):
        raw_df = make_raw_df(
            spark, MOVEMENTS, [row(MOVEMENTS, **values) for values in overrides]
        )
        lineage_columns = dict.fromkeys(["bronze_file", "bronze_row"], F.lit(None))
        warehouse.typed(MOVEMENTS).append(
            MOVEMENTS.typed(raw_df).withColumns(lineage_columns)
        )

    append_movements({}, {"container_id": "C2"}, {"container_id": "C2", "weight": "1"})
    CurrentStays(warehouse).update(NOW)
    landed_later = {"landed_at": datetime(2024, 3, 9)}
    append_movements(
        landed_later | {"weight": "5"},
        landed_later | {"departure_time": None},
        {"container_id": "C2"},
    )
    with stopping_after_each_write(), pytest.raises(Exception, match="planned stop"):
        CurrentStays(warehouse).update(NOW)
    view = CurrentStays(warehouse)
    view.update(NOW)

    columns = [
        "container_id",
        "weight_kg",
        "open_reports",
        "closed_reports",
        "corrected",
    ]
    expected = [("C1", 5, 1, 2, True), ("C2", 20000, 0, 3, True)]
    assert_same_rows(view.read().select(columns), expected)
    assert not list(tmp_path.glob("progress/*/state"))
