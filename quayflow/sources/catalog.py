"""Publish stored tables as permanent catalog views, so other sessions can query them by name."""

from __future__ import annotations

from threading import Lock

from quayflow.sources.tables import Table

# Tables are written concurrently, and two threads must not race to create the same database.
_catalog_lock = Lock()


def publish_view(table: Table, database: str, name: str, database_path: str) -> str:
    """Atomically point a view at the table's current snapshot and return its qualified name."""
    spark = table.spark
    view = f"`{database}`.`{name}`"
    escaped_path = database_path.replace("\\", "\\\\").replace("'", "\\'")
    with _catalog_lock:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{escaped_path}'"
        )
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {table.as_sql()}")
    return f"{database}.{name}"
