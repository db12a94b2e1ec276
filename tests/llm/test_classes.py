"""Tests for assigning IDs to connected components."""

from __future__ import annotations

from quayflow.llm.classes import assign_component_ids
from tests.support import assert_same_rows, make_df, get_physical_plan


def test_assigns_component_ids_without_broadcast(spark):
    nodes_df = make_df(spark, [(1, 30), (2, 20), (3, 10)], "node long, first_id long")
    result_df = assign_component_ids(
        nodes_df, make_df(spark, [(1, 2)], "src long, dst long")
    ).drop("component")
    assert_same_rows(result_df, [(1, 20), (2, 20), (3, 10)])
    assert "Broadcast" not in get_physical_plan(result_df)
