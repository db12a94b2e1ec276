"""Size thresholds that affect execution strategy, not results. Set them like any Spark config."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer session config with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Hot key threshold. A key with at most this many rows is never worth splitting.
HOT_KEY_ROWS = IntSetting("spark.quayflow.crowdedKeyRows", 20_000)

# Broadcast Bloom filter size in 64-bit words. It stays selective up to about ten keys per word.
KEY_FILTER_WORDS = IntSetting("spark.quayflow.keyFilterWords", 2**20)

# Maximum number of groups for which a set, such as a shipment's containers, is expanded per group.
GROUPS_PER_SET = IntSetting("spark.quayflow.groupsPerSet", 8)

# Maximum size of a CSV file read whole by one task. Larger files are split into blocks this size.
WHOLE_FILE_BYTES = IntSetting("spark.quayflow.wholeFileBytes", 32 * 2**20)

# Approximate maximum bytes of new files per batch, for both loads and streams.
BATCH_BYTES = IntSetting("spark.quayflow.batchBytes", 256 * 2**30)

# A join key with more rows than this on the detail side is split across several buckets.
FAN_OUT_ROWS = IntSetting("spark.quayflow.fanOutRows", 500)

# Maximum number of graph edges that one task holds in memory at a time.
EDGES_PER_TASK = IntSetting("spark.quayflow.edgesPerTask", 500_000)

# Approximate maximum rows per task when grouping by a nearly unique key.
ROWS_PER_TASK = IntSetting("spark.quayflow.rowsPerTask", 250_000)
