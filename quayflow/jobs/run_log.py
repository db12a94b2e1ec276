"""Run history: the state, row counts, duration and error of each task in each cycle."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import wall_clock
from quayflow.operators.frames import union_by_name
from quayflow.sources.tables import Table

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SUSPENDED = "SUSPENDED"


class RunLog:
    """Buffers a run's task entries, from any thread, and appends them to the history on exit."""

    def __init__(self, history: Table, now: datetime):
        self._history = history
        self._now = now
        self._entries: list[tuple[dict, list[DataFrame]]] = []

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._entries:
            self._count_written_rows()
            entries = pa.Table.from_pylist([entry for entry, _ in self._entries])
            entries = entries.select(self._history.schema.fieldNames())
            entries_df = self._history.spark.createDataFrame(
                entries, self._history.schema
            )
            self._history.append(entries_df.coalesce(1))

    @contextmanager
    def task(
        self, feed: str | None, task: str, state: str = SUCCEEDED
    ) -> Iterator[list[DataFrame]]:
        """Record the outcome and duration of the task run in the ``with`` block.

        Yields a list to which the caller appends the DataFrames it wrote. Exceptions are recorded
        and re-raised.
        """
        entry = {
            "scheduled_time": self._now,
            "feed": feed,
            "task": task,
            "state": state,
        }
        entry |= {
            "rows_written": 0,
            "error_rows": 0,
            "started_at": datetime.now(),
            "error": None,
        }
        start_time, written_dfs = time.monotonic(), []
        try:
            yield written_dfs
        except BaseException as exc:
            entry |= {"state": FAILED, "error": f"{type(exc).__name__}: {exc}"}
            raise
        finally:
            self._entries.append(
                (entry | {"run_seconds": time.monotonic() - start_time}, written_dfs)
            )

    def skip(self, feed: str, task: str) -> None:
        """Record that a suspended task was skipped."""
        with self.task(feed, task, SUSPENDED):
            pass

    def _count_written_rows(self) -> None:
        """Count all tasks' written rows in one job. Rows with ``error_reason`` were quarantined."""
        tagged_dfs = [
            df.selectExpr(
                f"{index} AS entry", f"{'error_reason' in df.columns} AS is_error"
            )
            for index, (_, written_dfs) in enumerate(self._entries)
            for df in written_dfs
        ]
        counts = (
            union_by_name(tagged_dfs).groupBy("entry", "is_error").count().collect()
            if tagged_dfs
            else []
        )
        for index, is_error, count in counts:
            entry, _ = self._entries[index]
            entry["rows_written"] += count
            entry["error_rows"] += count if is_error else 0


def filter_task_history(
    history: Table,
    feed: str | None = None,
    task: str | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Return the run history, optionally filtered by feed, task and earliest scheduled time."""
    runs = history.read()
    for column, value in (("feed", feed), ("task", task)):
        runs = runs.filter(F.col(column) == value) if value else runs
    return runs.filter(F.col("scheduled_time") >= wall_clock(start)) if start else runs
