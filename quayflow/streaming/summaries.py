"""Live views that aggregate over an unbounded key space, such as containers or their stays."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, GroupedData

from quayflow.operators.frames import union_by_name
from quayflow.operators.sizing import tasks_for
from quayflow.streaming.views import AggregateView


class SummaryView(AggregateView):
    """An aggregate view that keeps all its state in its target table.

    Spark's state store has a fixed partition count, and each partition loads all its keys on every
    restart. Instead, ``_stream`` maps each input row to a single-row summary matching ``schema``.
    Each batch merges these with the stored summaries for its keys, using a shuffle partition count
    scaled to the batch size.
    """

    @property
    def _edition(self) -> str:
        # A checkpoint from a stateful query cannot be resumed by a stateless one.
        return f"{super()._edition}_summaries"

    @abstractmethod
    def _merge(self, summaries: GroupedData) -> DataFrame:
        """Merge into one summary per key. A key with a single summary must remain unchanged."""

    def _store(self, batch_df: DataFrame, token: str) -> None:
        # Each stream has its own session, so this setting does not affect other jobs.
        num_partitions = tasks_for(self.spark, batch_df.count())
        batch_df.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)
        summaries_df = union_by_name([batch_df, self._table.read_near(batch_df)])
        self._table.upsert(self._merge(summaries_df.groupBy(*self.keys)), token)
