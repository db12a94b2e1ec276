"""Reader for extracts: folders of historical feed data in Parquet, for analysis and replays.

An extract contains ``<feed>_raw.parquet`` for each feed, with the feed's columns as strings plus
``source_file`` and ``landed_at``, and ``landing_files.parquet``, an archive of whole landed files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayflow.feeds import Feed
from quayflow.sources.folders import escape_glob


class Extract:
    """Reads an extract's tables with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze rows."""
        schema = feed.raw_schema.add("source_file", "string").add(
            "landed_at", "timestamp_ntz"
        )
        return self._read(f"{feed.name}_raw.parquet", schema)

    def checked(self, feed: Feed) -> DataFrame:
        """Return all of the feed's rows, typed and annotated with ``error_reason``."""
        return feed.checked(self.raw(feed))

    def clean(self, feed: Feed, since: date | None = None) -> DataFrame:
        """Return the feed's valid typed rows, optionally only those dated on or after ``since``.

        Valid timestamps sort correctly as strings, so the filter can be pushed down to the scan.
        """
        raw = self.raw(feed)
        return feed.clean(
            raw.filter(raw[feed.event_time] >= since.isoformat()) if since else raw
        )

    def landed_files(self) -> DataFrame:
        """Read the archived files, with paths relative to the landing folder."""
        schema = "file_path string, landed_at timestamp_ntz, content string"
        return self._read("landing_files.parquet", schema)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{name}")
        )
