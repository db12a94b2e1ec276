"""Shared test helpers."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayflow import settings as limits
from quayflow.queries.sql import with_shared_ctes
from quayflow.sources.folders import Folder

EXTRACT_TABLES = ("movements_raw", "shipments_raw", "customs_raw", "landing_files")

# Thresholds low enough for small inputs to exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    limits.HOT_KEY_ROWS.name: 10,
    limits.GROUPS_PER_SET.name: 0,
    limits.KEY_FILTER_WORDS.name: 1,
    limits.FAN_OUT_ROWS.name: 3,
    limits.EDGES_PER_TASK.name: 4,
    limits.WHOLE_FILE_BYTES.name: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_data_dir(scale: str) -> str:
    """Return the directory of the provided extract for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as disjoint sets of nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@contextmanager
def _open_extract_database(data_dir: str) -> Iterator:
    with duckdb.connect() as conn:
        for table in EXTRACT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        yield conn


def fetch_sql_rows(data_dir: str, query: str, from_files: bool = False) -> list[tuple]:
    """Run a DuckDB query against an extract's typed and cleaned CTEs and return its rows."""
    with _open_extract_database(data_dir) as conn:
        return conn.sql(with_shared_ctes(query, from_files)).fetchall()


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    """Assert that the schema and row multiset match ``query``, to 11 significant digits for floats."""
    with _open_extract_database(data_dir) as conn:
        conn.register("actual", actual)
        conn.execute(f"CREATE TABLE expected AS {query}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema
        select_list = ", ".join(
            f"printf('%.11g', \"{name}\")" if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in expected_schema
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            unmatched_rows = conn.sql(diff_query).limit(5).fetchall()
            assert not unmatched_rows, f"only {left}: {unmatched_rows}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_files(directory: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())


def advance_table_version(table_dir: str, num_commits: int) -> None:
    """Advance a table's version by simulating ``num_commits`` commits that add no rows."""
    *_, latest_dir = sorted(Path(table_dir).glob("0*"))
    manifest = (latest_dir / "_contents.json").read_text()
    versions = range(int(latest_dir.name) + 1, int(latest_dir.name) + 1 + num_commits)
    write_files(
        latest_dir.parent,
        {f"{version:010d}/_contents.json": manifest for version in versions},
    )


@contextmanager
def stopping_after_each_write() -> Iterator[None]:
    """Fail any job right after it commits a write, before it can checkpoint its progress."""
    original_rename = Folder.rename

    def rename_then_fail(folder: Folder, staging_name: str, name: str) -> None:
        original_rename(folder, staging_name, name)
        if Path(folder.path, name).is_dir():
            raise RuntimeError("planned stop")

    with mock.patch.object(Folder, "rename", rename_then_fail):
        yield
