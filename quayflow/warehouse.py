"""The warehouse: all bronze, silver and gold tables under one root directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.feeds import FEEDS, Feed, build_typed_schema
from quayflow.functions.times import wall_clock
from quayflow.operators.frames import with_labels, values_to_df, union_by_name
from quayflow.plans.kpis import (
    ARRIVAL_COLUMNS,
    KPIS,
    THROUGHPUT,
    Kpi,
    build_throughput_kpi,
)
from quayflow.plans.star import STAR_COLUMNS
from quayflow.sources.catalog import publish_view
from quayflow.sources.folders import Folder
from quayflow.sources.tables import Table
from quayflow.streaming.runner import IncrementalReader

# Metadata columns that the layers store alongside a feed's data columns.
_LANDING_SCHEMA = "source_file string, landed_at timestamp_ntz"
_BRONZE_POSITION_SCHEMA = "bronze_file string, bronze_row bigint"
_EVENT_DATE_SCHEMA = "event_date date"
_AUDIT_SCHEMA = "error_logged_time timestamp_ntz, error_reason string"

_LOAD_HISTORY_SCHEMA = (
    "source_file string, loaded_at timestamp_ntz, rows_loaded bigint, problem string, "
    "load_number bigint, digest bigint"
)
_RUN_HISTORY_SCHEMA = (
    "scheduled_time timestamp_ntz, feed string, task string, state string, rows_written bigint, "
    "error_rows bigint, started_at timestamp_ntz, run_seconds double, error string"
)

# Withdrawals are also keyed by bronze file, because a source file name may be loaded again.
_WITHDRAWN_SCHEMA = "source_file string, bronze_file string"

# Marker file in the root that flags the tables as published and stores the database prefix.
_PUBLISHED = "_published"


def drop_metadata_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Drop the lineage columns, and also ``event_date`` for clean tables."""
    df = df.drop("source_file", "landed_at", "bronze_file", "bronze_row")
    return df.drop("event_date") if table_name.endswith("_clean") else df


class Warehouse:
    """Registry of the tables and of the checkpoints of the jobs that populate them.

    Bronze stores each feed as raw strings. Silver stores it typed, and also split into clean and
    error rows. Gold holds the star schema and the daily KPIs. Silver rows carry lineage to their
    source file and bronze row.
    """

    def __init__(self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = tuple(feeds)
        self.tables: dict[str, Table] = {}
        self._load_histories: dict[str, Table] = {}
        for feed in self.feeds:
            self._declare_feed(feed)

        gold_schemas = {
            name: build_typed_schema(columns) for name, columns in STAR_COLUMNS.items()
        }
        gold_schemas |= {
            kpi.name: StructType.fromDDL(kpi.stored_schema) for kpi in KPIS
        }
        for name, schema in gold_schemas.items():
            self.tables[name] = Table(spark, f"{self.root}/gold/{name}", schema)
        self.run_history = Table(
            spark, f"{self.root}/runs", StructType.fromDDL(_RUN_HISTORY_SCHEMA)
        )
        self.arrivals = Table(
            spark, f"{self.root}/silver/arrivals", build_typed_schema(ARRIVAL_COLUMNS)
        )
        self.withdrawn = Table(
            spark, f"{self.root}/withdrawn", StructType.fromDDL(_WITHDRAWN_SCHEMA)
        )
        self._suspended = Table(
            spark, f"{self.root}/suspended", StructType().add("feed", "string")
        )
        for name, table in self.tables.items():
            table.after_write = partial(self._update_views, [name])

    def _declare_feed(self, feed: Feed) -> None:
        def build_table(
            folder: str, part: str, base_schema: StructType, *extra_ddl: str
        ) -> Table:
            schema = StructType(
                [*base_schema, *StructType.fromDDL(", ".join(extra_ddl))]
            )
            return Table(self.spark, f"{self.root}/{folder}", schema, part)

        name = feed.name
        lineage = (_LANDING_SCHEMA, _BRONZE_POSITION_SCHEMA)
        bronze_dir = f"bronze/{name}"
        validated_dir = f"silver/{name}_validated"
        self._load_histories[name] = build_table(
            bronze_dir, "files", StructType(), _LOAD_HISTORY_SCHEMA
        )
        self.tables |= {
            f"{name}_raw": build_table(
                bronze_dir, "rows", feed.raw_schema, _LANDING_SCHEMA
            ),
            f"{name}_typed": build_table(
                f"silver/{name}_typed", "rows", feed.schema, *lineage
            ),
            f"{name}_clean": build_table(
                validated_dir, "clean", feed.schema, *lineage, _EVENT_DATE_SCHEMA
            ),
            f"{name}_error": build_table(
                validated_dir, "error", feed.schema, *lineage, _AUDIT_SCHEMA
            ),
        }

    def raw(self, feed: Feed) -> Table:
        return self.tables[f"{feed.name}_raw"]

    def typed(self, feed: Feed) -> Table:
        return self.tables[f"{feed.name}_typed"]

    def clean(self, feed: Feed) -> Table:
        return self.tables[f"{feed.name}_clean"]

    def errors(self, feed: Feed) -> Table:
        return self.tables[f"{feed.name}_error"]

    def loaded_files(self, feed: Feed) -> Table:
        return self._load_histories[feed.name]

    def reader(self, job_name: str) -> IncrementalReader:
        """Return an incremental reader that resumes from the streaming job's checkpoint."""
        return IncrementalReader(self.spark, f"{self.root}/progress/{job_name}")

    def kpis(self) -> list[Kpi]:
        """Return the KPI definitions, with throughput using the date basis of its stored table."""
        dated_by = self.tables[THROUGHPUT.name].contents().note or THROUGHPUT.dated_by
        return [
            build_throughput_kpi(dated_by) if kpi is THROUGHPUT else kpi for kpi in KPIS
        ]

    def suspended_feeds(self) -> set[str]:
        """Return the names of the feeds that pipeline cycles currently skip."""
        return {row.feed for row in self._suspended.read().collect()}

    def suspend(self, feed: Feed) -> None:
        """Skip this feed in all pipeline cycles, including those of a loop already running."""
        self._suspended.append(values_to_df(self.spark, "feed", [feed.name]))

    def resume(self, feed: Feed) -> None:
        """Resume a suspended feed so that the next cycle processes its backlog."""
        self._suspended.replace(
            self._suspended.read().filter(F.col("feed") != feed.name)
        )

    def publish(self, prefix: str = "") -> list[str]:
        """Publish the tables as views for every session that shares this session's catalog.

        Returns the view names, in the ``bronze``, ``silver`` and ``gold`` databases prefixed with
        ``prefix``. Once published, every write to a table refreshes its view. Publishing again
        repairs a stale view whose job stopped between the write and the refresh.
        """
        if not self._root_folder.exists(_PUBLISHED):
            self._root_folder.publish_text(_PUBLISHED, prefix)
        elif (existing_prefix := self._root_folder.read_text(_PUBLISHED)) != prefix:
            raise ValueError(
                f"{self.root} is already published with the prefix {existing_prefix!r}"
            )
        return self._update_views(self.tables)

    def _update_views(self, table_names: Iterable[str]) -> list[str]:
        if not self._root_folder.exists(_PUBLISHED):
            return []
        prefix = self._root_folder.read_text(_PUBLISHED)
        views = []
        for name in table_names:
            layer = (
                self.tables[name].path.removeprefix(f"{self.root}/").partition("/")[0]
            )
            db_location = f"{self._root_folder.full_path()}/catalog/{layer}"
            views.append(
                publish_view(self.tables[name], prefix + layer, name, db_location)
            )
        return views

    @cached_property
    def _root_folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def all_tables(self) -> list[Table]:
        """Return the bronze, silver and gold tables, plus the jobs' internal tables."""
        internal_tables = [
            *self._load_histories.values(),
            self.run_history,
            self.arrivals,
        ]
        return [*self.tables.values(), *internal_tables]

    def create(self) -> None:
        """Create missing tables and validate existing ones against their declared schemas."""
        for table in (*self.tables.values(), *self._load_histories.values()):
            table.create()

    def load_history(self) -> DataFrame:
        """Return the outcome of every file load attempt, with the rejection reason if any."""
        outcome = F.when(F.col("problem").isNull(), "LOADED").otherwise("REJECTED")
        history_dfs = [
            with_labels(table.read(), feed=name)
            for name, table in self._load_histories.items()
        ]
        return union_by_name(history_dfs).withColumn("outcome", outcome)

    def rejected_files(self, now: datetime) -> DataFrame:
        """Return the malformed files rejected by the run with timestamp ``now``."""
        is_rejected = F.isnotnull("problem") & (F.col("loaded_at") == wall_clock(now))
        return (
            self.load_history()
            .filter(is_rejected)
            .select("feed", "source_file", "problem")
        )

    def register_views(self) -> None:
        """Register temp views over current snapshots of all tables and the load and run history."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        self.load_history().createOrReplaceTempView("load_history")
        self.run_history.read().createOrReplaceTempView("run_history")

    def row_counts(self) -> DataFrame:
        """Return the current row count of every table without reading any columns."""
        marker_dfs = [
            table.read().select(
                F.lit(name).alias("table_name"), F.lit(True).alias("is_row")
            )
            for name, table in self.tables.items()
        ]
        names_df = values_to_df(self.spark, "table_name", self.tables)
        return (
            union_by_name([names_df, *marker_dfs])
            .groupBy("table_name")
            .agg(F.count("is_row").alias("row_count"))
        )
