"""A stored table with one row per key, for tables too large to rewrite on every upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayflow.operators.merge import max_per_key
from quayflow.operators.sizing import tasks_for
from quayflow.operators.skew import prune_by_bloom_filter
from quayflow.sources.tables import Table


class KeyedTable:
    """A merge-on-read table: upserts append changed rows, and reads return the latest row per key.

    The changes are compacted into a single snapshot after every ``fold_after`` upserts. Key
    comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 30,
    ):
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        self.fold_after = fold_after
        versioned_schema = StructType([*schema, StructField("_version", LongType())])
        self.changes = Table(spark, path, versioned_schema)

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Insert or overwrite rows by key. ``df`` must not contain duplicate keys."""
        self.changes.append(
            df.withColumn("_version", F.lit(self.changes.version() + 1)), token
        )
        if self.changes.append_count() >= self.fold_after:
            self.changes.replace(self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().select(*self.columns)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, plus Bloom filter false positives."""
        if not self.changes.version():
            return self.changes.read().select(*self.columns)
        candidates = prune_by_bloom_filter(keys_df, self.changes.read(), self.keys)
        return self._latest_of(candidates).select(*self.columns)

    def _latest(self) -> DataFrame:
        changes = self.changes.read()
        num_partitions = tasks_for(changes.sparkSession, changes.count())
        return self._latest_of(changes.repartition(num_partitions, *self.keys))

    def _latest_of(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        return max_per_key(changes, self.keys, ["_version", *value_columns])
