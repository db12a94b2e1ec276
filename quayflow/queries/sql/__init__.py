"""Independent DuckDB SQL reference implementations that give the tests their expected results.

There is one file per query. The statements read an extract's tables as views of the same names,
and build on the common table expressions in ``shared``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__name__)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Queries whose bronze rows come from the archived files instead of the raw tables.
_FILE_BASED_QUERIES = {
    "csv_null_tokens",
    "csv_scan",
    "customs_files_to_clearance",
    "files_to_reports",
    "load_customs_files",
    "load_files_once",
    "load_movement_files",
    "load_shipment_files",
    "movement_files_to_throughput",
    "port_full_cycle",
    "shipment_files_to_on_time",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(query_name: str) -> str:
    """Return the complete SQL statement for a query."""
    select_sql = (_SQL_DIR / f"{query_name}.sql").read_text("utf-8")
    return with_shared_ctes(select_sql, from_files=query_name in _FILE_BASED_QUERIES)


def with_shared_ctes(select_sql: str, from_files: bool = False) -> str:
    """Prepend the shared CTEs to ``select_sql``."""
    cte_files = [
        "landed_records" if from_files else "raw_tables",
        "silver_rows",
        "kpi_cycles",
    ]
    shared_ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8") for name in cte_files
    )
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{select_sql}\n)".replace(
        "{time_layout}", _TIMESTAMP_PATTERN
    )
