"""Tests for column profiling of published tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayflow.feeds import MOVEMENTS
from quayflow.jobs.audit import profile_columns
from quayflow.warehouse import Warehouse
from tests.made_up import make_raw_df, row
from tests.support import get_physical_plan


def test_counts_values_without_casting_to_string(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [MOVEMENTS])
    rows = [
        row(MOVEMENTS),
        row(MOVEMENTS, weight="9" * 38),
        row(MOVEMENTS, departure_time=None),
    ]
    typed_df = MOVEMENTS.typed(make_raw_df(spark, MOVEMENTS, rows))
    lineage_columns = dict.fromkeys(["bronze_file", "bronze_row"], F.lit(None))
    warehouse.typed(MOVEMENTS).append(typed_df.withColumns(lineage_columns))
    warehouse.publish("profiled_")

    profile_df = profile_columns(spark, ["profiled_silver.movements_typed"])
    stats_by_column = {
        record.column_name: record[3:] for record in profile_df.collect()
    }
    expected = {
        "weight_kg": (3, 0, 2),
        "departure_time": (3, 1, 1),
        "gate_id": (3, 3, 0),
    }
    assert expected.items() <= stats_by_column.items() and len(stats_by_column) == len(
        MOVEMENTS.columns
    )
    assert " as string)" not in get_physical_plan(profile_df)
