"""Tests that the partition count for the cube's distinct counts scales with input size."""

from __future__ import annotations

import re

from quayflow.feeds import MOVEMENTS
from quayflow.queries.star import fact_cube
from quayflow.settings import ROWS_PER_TASK
from tests.made_up import row, write_extract
from tests.support import assert_same_rows, get_physical_plan, settings


def test_distinct_container_count_respects_rows_per_task(spark, tmp_path):
    movements = [row(MOVEMENTS, container_id=f"C{i % 100}") for i in range(130)]
    with settings(spark, {ROWS_PER_TASK.name: 10}):
        cube_df = fact_cube(spark, write_extract(tmp_path, movements=movements))
        cells = [
            (cell.rolled_up, cell.fact_rows, cell.containers)
            for cell in cube_df.collect()
        ]
    assert_same_rows(cells, [(grouping_id, 130, 100) for grouping_id in range(8)])
    shuffles = re.findall(
        r"hashpartitioning\((.*container_id.*), (\d+)\), [A-Z]",
        get_physical_plan(cube_df),
    )
    assert {num_partitions for _, num_partitions in shuffles} == {"13"}
    assert not any("rolled_up" in partition_keys for partition_keys, _ in shuffles)
