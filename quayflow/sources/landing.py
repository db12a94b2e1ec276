"""The landing folder, where senders deliver the CSV files for all feeds.

Files must appear atomically and must not change while they are being loaded. A sender can upload
under a name that matches no feed, such as one that ends in ``.tmp``, and rename the file when done.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayflow.feeds import FEEDS, Feed
from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize
from quayflow.settings import WHOLE_FILE_BYTES
from quayflow.sources import csv_format, files
from quayflow.sources.folders import Folder

UNREADABLE = "UNREADABLE"

# Estimated cost of opening a file, in equivalent bytes read, and the minimum work per task.
_FILE_OPEN_COST_BYTES = 16 * 2**10
_MIN_TASK_BYTES = 2**20


class LandingFolder:
    """A folder tree of feed files, on any storage that both Hadoop and Arrow support."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    @cached_property
    def _store(self) -> files.Store:
        filesystem, root = arrow_fs.FileSystem.from_uri(self._folder.arrow_uri())
        return files.Store(filesystem, root.rstrip("/"))

    def files(self) -> DataFrame:
        """List ``source_file``, ``file_size`` and ``landed_at`` for all files of any name or size.

        One task streams the root folder's entries. A second stage walks the subfolders, and a third
        fetches sizes and modification times. No file is opened.
        """
        root = self.spark.range(1, numPartitions=1).select(F.lit(""), F.lit(True))
        paths = _map_in_arrow(
            root, partial(self._store.open_folders, recursive=False), files.ENTRY_SCHEMA
        )
        walk = partial(self._store.open_folders, recursive=True)
        paths = _map_in_arrow(
            paths.repartition("source_file"), walk, files.ENTRY_SCHEMA
        ).select("source_file")
        files_df = _map_in_arrow(
            paths.repartition("source_file"),
            self._store.describe,
            files.METADATA_SCHEMA,
        )
        landed_at = F.col("modified").cast("timestamp_ntz").alias("landed_at")
        return files_df.select("source_file", "file_size", landed_at)

    def listing(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """List every file with its size, modification time and a pattern-match flag per feed."""
        df = self.files().toDF("file_path", "size_bytes", "modified_at")
        return df.withColumns(
            {f"is_{feed.name}": feed.takes(df.file_path) for feed in feeds}
        )

    def scan(
        self, files_df: DataFrame, feed: Feed, processed: DataFrame | None = None
    ) -> DataFrame:
        """Scan the feed's files into records and validation results, as defined in ``csv_format``.

        Each validation result also has the content ``digest``. If reading fails, the digest is null
        and the problem is ``UNREADABLE``. Files whose ``source_file`` and ``digest`` appear in
        ``processed`` are skipped. ``files_df`` is read several times, so it should be materialized.
        """
        files_df = files_df.where(feed.takes(F.col("source_file")))
        width = len(feed.fields)
        block_size = WHOLE_FILE_BYTES.of(self.spark)
        is_small = F.col("file_size") <= block_size
        cost = F.zeroifnull(
            F.sum(F.when(is_small, F.col("file_size") + _FILE_OPEN_COST_BYTES))
        )
        small_bytes, large_file_count = files_df.agg(
            cost, F.count_if(~is_small)
        ).first()

        def filter_new(df: DataFrame) -> DataFrame:
            if processed is None:
                return df
            return skew_aware_lookup(
                df, processed, ["source_file", "digest"], "left_anti"
            )

        small_df = files_df.where(is_small).repartition(
            self._tasks_for(small_bytes), "source_file"
        )
        scans = [self._scan_whole(small_df, filter_new, width)]
        if large_file_count:
            scans.append(
                self._scan_blocks(
                    files_df.where(~is_small), filter_new, width, block_size
                )
            )
        is_unreadable = F.isnotnull("record_count") & F.isnull("digest")
        problem = F.when(is_unreadable, UNREADABLE).otherwise(F.col("problem"))
        return union_by_name(scans).withColumn("problem", problem)

    def _tasks_for(self, total_bytes: int) -> int:
        bytes_per_core = total_bytes / self.spark.sparkContext.defaultParallelism
        bytes_per_task = max(
            min(bytes_per_core, WHOLE_FILE_BYTES.of(self.spark)), _MIN_TASK_BYTES
        )
        return max(math.ceil(total_bytes / bytes_per_task), 1)

    def _scan_whole(
        self, files_df: DataFrame, filter_new: Callable, width: int
    ) -> DataFrame:
        paths = files_df.select("source_file", "landed_at")
        contents = _map_in_arrow(paths, self._store.read_whole, files.CONTENT_SCHEMA)
        decoded = filter_new(contents).withColumn(
            "text", F.col("content").cast("string")
        )
        return csv_format.scan_texts(decoded.drop("content"), width)

    def _scan_blocks(
        self, files_df: DataFrame, filter_new: Callable, width: int, block_size: int
    ) -> DataFrame:
        num_partitions = self._tasks_for(files_df.agg(F.sum("file_size")).first()[0])

        def split_into_blocks(df: DataFrame, *columns: str) -> DataFrame:
            starts = F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(block_size))
            end = F.least(F.col("start") + block_size, "file_size")
            blocks = df.withColumn("start", F.explode(starts)).select(
                *columns, "start", end
            )
            return blocks.repartition(num_partitions, "source_file", "start")

        digests = _map_in_arrow(
            split_into_blocks(files_df, "source_file"),
            self._store.digest_blocks,
            files.DIGEST_SCHEMA,
        )
        digest = F.when(F.count("digest") == F.count("*"), F.bit_xor("digest")).alias(
            "digest"
        )
        digests = materialize(filter_new(digests.groupBy("source_file").agg(digest)))
        readable_df = files_df.join(digests.dropna(), "source_file")
        metadata_columns = ["source_file", "landed_at", "file_size"]
        lines = _map_in_arrow(
            split_into_blocks(readable_df, *metadata_columns),
            self._store.read_lines,
            files.LINES_SCHEMA,
        )
        lines = lines.withColumn(
            "line", F.explode(F.col("lines").cast("array<string>"))
        )
        records, validation_results = csv_format.scan_lines(lines.drop("lines"), width)
        validation_results = digests.join(
            validation_results, "source_file", "left"
        ).fillna(0, "record_count")
        return union_by_name([records, validation_results])

    def restore(self, archive: DataFrame) -> None:
        """Restore archived files (``file_path``, ``content``) to the folder in parallel.

        Task retries are idempotent. Must not run concurrently with a load.
        """
        self._folder.make()
        contents = archive.select("file_path", F.col("content").cast("binary"))
        _map_in_arrow(contents, self._store.write, files.ENTRY_SCHEMA).write.format(
            "noop"
        ).mode("append").save()


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema, prefer_timestamp_ntz=True))
