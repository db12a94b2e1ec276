"""Test row-level diffs between warehouse tables and their earlier versions."""

from __future__ import annotations

import time
from contextlib import suppress
from pathlib import Path

from quayflow.jobs.audit import count_row_changes
from quayflow.settings import ROWS_PER_TASK
from quayflow.warehouse import Warehouse
from tests.support import assert_same_rows, settings


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def test_count_row_changes_cleans_up_shuffle_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.tables["dim_container"]
    table.replace(spark.range(20_000).selectExpr("md5(string(id)) AS container_id"))
    snapshots = {
        name: warehouse.tables[name].read()
        for name in ("dim_container", "dim_terminal")
    }
    table.replace(spark.range(3, 20_001).selectExpr("md5(string(id)) AS container_id"))
    existing_files = get_shuffle_file_sizes(spark)

    def get_new_shuffle_bytes() -> int:
        return sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )

    with settings(spark, {ROWS_PER_TASK.name: 10_000}):
        changes = count_row_changes(warehouse, snapshots)
        expected = [
            ("dim_container", 20_000, 19_998, 3, 1),
            ("dim_terminal", 0, 0, 0, 0),
        ]
        assert_same_rows(changes, expected)
    deadline = time.monotonic() + 5
    while get_new_shuffle_bytes() > 100_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes() <= 100_000
