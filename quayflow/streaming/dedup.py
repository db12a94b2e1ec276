"""Streaming deduplication of movements and dimension values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from quayflow.feeds import MOVEMENTS, SHIPMENTS
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.operators.skew import skew_aware_lookup, prune_by_bloom_filter
from quayflow.plans.star import build_dimension
from quayflow.scratch import cached
from quayflow.sources.tables import Table
from quayflow.streaming.runner import IncrementalReader
from quayflow.streaming.views import LiveView


class UniqueMovements(LiveView):
    """Clean movements, deduplicated no matter how often or how late they are redelivered.

    A streaming ``dropDuplicates`` would keep a second copy of all rows in its state store, so this
    anti-joins against the target table instead. A duplicate has the same ``event_date`` as its
    original, so each batch needs to read only the dates it contains.
    """

    name = "unique_movements"
    feeds = (MOVEMENTS,)

    def _declare_tables(self) -> None:
        self._table = Table(
            self.spark, self.path, MOVEMENTS.schema.add("event_date", DateType())
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        (movements_df,) = self._clean_streams(reader)
        return movements_df.select(*MOVEMENTS.columns, "event_date")

    def _store(self, batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            # Safe to broadcast: four-digit years allow fewer than four million distinct dates.
            dates_df = F.broadcast(batch_df.select("event_date").dropna().distinct())
            existing_df = self._table.read().join(dates_df, "event_date", "left_semi")
            candidates_df = prune_by_bloom_filter(
                batch_df, existing_df, ["container_id", "arrival_time"]
            )
            new_df = skew_aware_lookup(
                batch_df.distinct(), candidates_df, batch_df.columns, "left_anti"
            )
            self._table.append(new_df, token)
        self._table.merge_parts(by="event_date")
        self._table.discard_own_old_versions()


class LiveDimensions(LiveView):
    """Appends new values to the warehouse's three dimension tables instead of rebuilding them."""

    name = "dimensions"
    feeds = (MOVEMENTS, SHIPMENTS)
    sources = {
        "dim_container": MOVEMENTS,
        "dim_shipment": SHIPMENTS,
        "dim_terminal": MOVEMENTS,
    }

    def read(self) -> DataFrame:
        tables = self.warehouse.tables
        return union_by_name(
            with_labels(tables[name].read(), dimension=name) for name in self.sources
        )

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        streams = zip(self.feeds, self._clean_streams(reader))
        return union_by_name(with_labels(df, feed=feed.name) for feed, df in streams)

    def _store(self, batch_df: DataFrame, token: str) -> None:
        """Append new values. The anti-join makes retries idempotent, so no token is needed."""
        with cached(batch_df):
            for name, feed in self.sources.items():
                table = self.warehouse.tables[name]
                dim_df = build_dimension(
                    name, batch_df.filter(F.col("feed") == feed.name)
                )
                existing_df = prune_by_bloom_filter(
                    dim_df, table.read(), dim_df.columns
                )
                table.append(
                    skew_aware_lookup(dim_df, existing_df, dim_df.columns, "left_anti")
                )
