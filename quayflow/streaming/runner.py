"""Helpers for writing streams to tables and inspecting their checkpoints."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayflow.operators.frames import no_rows, union_by_name
from quayflow.sources.folders import Folder, escape_glob
from quayflow.sources.tables import Table

Store = Callable[[DataFrame, str], None]


def start_stream(
    stream_df: DataFrame, checkpoint_path: str, sink: Store, **trigger: str | bool
) -> StreamingQuery:
    """Start a query that sends ``sink`` the rows or aggregates changed since the checkpoint.

    ``sink`` receives each micro-batch with an idempotency token. After a failure, Spark replays the
    unfinished batch with the same rows and token, so a table given the token writes it only once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(stream_df.sparkSession, checkpoint_path).read_text("metadata")
        )["id"]
        sink(batch_df, f"batch-{batch_id}.{query_id[:8]}")

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def catch_up(stream_df: DataFrame, checkpoint_path: str, sink: Store) -> None:
    """Run a stream until all currently available data has been written."""
    start_stream(stream_df, checkpoint_path, sink, availableNow=True).awaitTermination()


class IncrementalReader:
    """Reads table appends incrementally for a single consumer.

    The Spark checkpoint ensures that each row is consumed once. In addition, a bookmark records
    each table's fully consumed version as of the last catch-up. Later runs list only the commits
    after the bookmark, so startup cost does not grow with table history.
    """

    def __init__(self, spark: SparkSession, checkpoint_path: str):
        self.progress = checkpoint_path
        self._bookmarks = Folder(spark, f"{checkpoint_path}_bookmarks")
        self._count = self._bookmarks.last_number(str)
        bookmark_json = (
            self._bookmarks.read_text(str(self._count)) if self._count else "{}"
        )
        self._taken: dict[str, int] = json.loads(bookmark_json)
        self._offered: dict[str, int] = {}

    def stream(self, table: Table) -> DataFrame:
        """Return a stream of the table's appends, starting after this consumer's bookmark."""
        self._offered[_key(table)] = table.version()
        return table.stream(self._first_version(table))

    def pending_rows(self, table: Table) -> DataFrame:
        """Return the table's unconsumed rows without advancing the checkpoint."""
        file_name = F.substring_index("uri", "/", -1).alias("file_name")
        consumed_df = _get_consumed_files(table.spark, self.progress).select(file_name)
        df = table.read_appends(self._first_version(table)).select(
            "*", "_metadata.file_name"
        )
        return df.join(consumed_df, "file_name", "left_anti").drop("file_name")

    def catch_up(self, stream_df: DataFrame, sink: Store) -> None:
        """Write all available data from a stream built with this reader's ``stream`` method."""
        if self._offered.items() - self._taken.items():
            catch_up(stream_df, self.progress, sink)
            self._count, self._taken = self._count + 1, self._taken | self._offered
            self._bookmarks.publish_text(str(self._count), json.dumps(self._taken))

    def _first_version(self, table: Table) -> int:
        return self._taken.get(_key(table), 0) + 1


def _key(table: Table) -> str:
    return "/".join([*table.path.split("/")[-2:], table.name])


def _get_consumed_files(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Return the ``uri`` of every file in a stream's committed batches, across all its sources."""
    folder = Folder(spark, checkpoint_path)
    last_batch_id = max(map(int, folder.names("commits/[0-9]*")), default=None)
    # After two header lines, each source has a line with its offset, or a dash if it has none.
    offsets = (
        []
        if last_batch_id is None
        else folder.read_text(f"offsets/{last_batch_id}").splitlines()[2:]
    )
    file_dfs = [
        _get_files_through_offset(
            spark,
            Folder(spark, f"{checkpoint_path}/sources/{source_id}"),
            json.loads(offset),
        )
        for source_id, offset in enumerate(offsets)
        if offset != "-"
    ]
    return union_by_name([no_rows(spark, StructType().add("uri", "string")), *file_dfs])


def _get_files_through_offset(
    spark: SparkSession, source_log: Folder, offset: dict
) -> DataFrame:
    log_files = {
        int(name.partition(".")[0]): name for name in source_log.names("[0-9]*")
    }
    # A compacted log file includes all earlier entries.
    start_batch_id = max(
        (batch_id for batch_id, name in log_files.items() if not name.isdigit()),
        default=0,
    )
    file_names = [
        name for batch_id, name in log_files.items() if batch_id >= start_batch_id
    ]
    return (
        _read_log(spark, source_log, file_names)
        .filter(F.col("batch") <= offset["logOffset"])
        .select("uri")
    )


def _read_log(
    spark: SparkSession, source_log: Folder, file_names: list[str]
) -> DataFrame:
    """Read a checkpoint's file source log as JSON Lines. The version header parses as nulls."""
    paths = [escape_glob(f"{source_log.path}/{name}") for name in file_names]
    return spark.read.json(paths, "path string, batchId long").toDF("uri", "batch")
