"""Live views: materialized results maintained by streaming from the warehouse's silver tables.

Records arrive days late and some have an incorrect year, so no view uses a watermark. Every row is
processed, and results are independent of row order and micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayflow.feeds import Feed, build_typed_schema
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import temporary_steps
from quayflow.sources.keyed import KeyedTable
from quayflow.sources.tables import StagedWrite, Route, Table, write_transaction
from quayflow.streaming.runner import IncrementalReader, start_stream
from quayflow.warehouse import Warehouse


class LiveView(ABC):
    """A materialized view stored under ``live/<name>`` that resumes from its checkpoint.

    Processed rows cannot be retracted. After files are withdrawn, the view is therefore rebuilt in
    a new directory by replaying the silver tables from the start, excluding those files' rows.
    """

    name: str
    feeds: tuple[Feed, ...]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._withdrawals = warehouse.withdrawn.version()
        self._declare_tables()

    @property
    def path(self) -> str:
        """The directory that holds the materialized result."""
        return f"{self.warehouse.root}/live/{self._edition}"

    @property
    def _edition(self) -> str:
        return f"{self.name}-{self._withdrawals}" if self._withdrawals else self.name

    def reader(self) -> IncrementalReader:
        """Return this view's incremental reader for the silver tables."""
        return self.warehouse.reader(f"live_{self._edition}")

    def update(self, now: datetime) -> None:
        """Process all new rows, then stop. ``now`` is used by time-dependent views."""
        self._heed_withdrawals()
        reader = self.reader()
        reader.catch_up(self._stream(reader), self._store)

    def start(self, interval: str = "2 minutes") -> StreamingQuery:
        """Start a long-running query that loads its state only once. Stop it to withdraw files."""
        self._heed_withdrawals()
        reader = self.reader()
        return start_stream(
            self._stream(reader), reader.progress, self._store, processingTime=interval
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the materialized result."""

    @abstractmethod
    def _stream(self, reader: IncrementalReader) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_store``."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_token: str) -> None:
        """Apply one micro-batch to the materialized result."""

    def _declare_tables(self) -> None:
        """Declare the view's backing tables under ``path``, if it has any."""

    def _heed_withdrawals(self) -> None:
        if (
            withdrawn_version := self.warehouse.withdrawn.version()
        ) != self._withdrawals:
            self._withdrawals = withdrawn_version
            self._declare_tables()

    def _silver_stream(self, reader: IncrementalReader, table: Table) -> DataFrame:
        stream_df = reader.stream(table)
        if not self._withdrawals:
            return stream_df
        withdrawn_df = self.warehouse.withdrawn.read(self._withdrawals)
        return skew_aware_lookup(
            stream_df, withdrawn_df, withdrawn_df.columns, "left_anti"
        )

    def _typed_streams(self, reader: IncrementalReader) -> list[DataFrame]:
        return [
            self._silver_stream(reader, self.warehouse.typed(feed))
            for feed in self.feeds
        ]

    def _clean_streams(self, reader: IncrementalReader) -> list[DataFrame]:
        return [
            self._silver_stream(reader, self.warehouse.clean(feed))
            for feed in self.feeds
        ]


class AggregateView(LiveView):
    """A streaming aggregation. Spark manages the state, and each batch upserts its changed keys."""

    schema: str
    keys: tuple[str, ...]

    def _declare_tables(self) -> None:
        self._table = KeyedTable(
            self.spark, self.path, StructType.fromDDL(self.schema), self.keys
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_token: str) -> None:
        # A replayed batch must run again for Spark to commit its state. The upsert is idempotent.
        self._table.upsert(batch_df)


class JoinView(LiveView):
    """A view that joins each micro-batch with all previously read rows.

    Without a watermark, a stream-stream join would hold the full history in its state store. This
    view stores the history as Parquet instead, with only the ``inputs`` columns. A batch is appended
    to the history in the same transaction as its results, so a replayed batch never joins with
    itself. Each join reads the batch back from the staged write, limited to the feed and columns
    that it needs.
    """

    inputs: Mapping[Feed, Sequence[str]]

    def _declare_tables(self) -> None:
        self._tables: list[Table] = []
        self._history = {
            feed: self._table(feed.name, build_typed_schema(self.inputs[feed]))
            for feed in self.feeds
        }

    @abstractmethod
    def _apply(self, new_dfs: Mapping[Feed, DataFrame], staged: StagedWrite) -> None:
        """Compute the changes caused by each feed's new rows and add them to ``staged``."""

    def _table(self, name: str, schema: StructType) -> Table:
        self._tables.append(Table(self.spark, self.path, schema, name))
        return self._tables[-1]

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        return union_by_name(
            with_labels(df.select(*self.inputs[feed]), feed=feed.name)
            for feed, df in zip(self.feeds, self._clean_streams(reader))
        )

    def _store(self, batch_df: DataFrame, batch_token: str) -> None:
        # One concurrent writer per table avoids sorting rows by table. The stream has its own
        # session, so this setting does not affect other jobs.
        session = batch_df.sparkSession
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(self._tables))

        def stage_batch(staged: StagedWrite) -> None:
            history = self._history.items()
            staged.add(
                batch_df,
                *[Route(table, F.col("feed") == feed.name) for feed, table in history],
            )
            self._apply(
                {feed: staged.added(table, session) for feed, table in history}, staged
            )

        with temporary_steps(self.spark):
            write_transaction(self._tables[0], stage_batch, batch_token)
        for table in self._tables:
            table.merge_parts()
            table.discard_own_old_versions()

    def _old(self, feed: Feed) -> DataFrame:
        return self._history[feed].read()
