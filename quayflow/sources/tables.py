"""Versioned Parquet tables with atomic commits.

Each write is staged in a hidden directory, which is then renamed to the table's next version::

    movements_validated/0000000001/part=clean/...          rows appended to "clean"
                        0000000001/part=error/...          and to "error", in the same commit
                        0000000002/part=clean.whole/...    full overwrite of "clean"
                        0000000002/_contents.json          manifest of each table's segments

A read needs only the latest manifest, regardless of the number of earlier commits. Files are
immutable: a job can read the table it is overwriting, and a job that fails midway changes nothing.
This requires a single writer per directory and a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.operators.frames import no_rows, union_by_name
from quayflow.session import get_streaming_session
from quayflow.settings import BATCH_BYTES
from quayflow.sources.folders import Folder, escape_glob, build_lower_bound_glob

# Number of segments in a tier that triggers compaction into the next tier, up to _MAX_TIER.
PARTS_PER_MERGE = 8
_MAX_TIER = 3

_MANIFEST_FILE = "_contents.json"


class Segment(NamedTuple):
    """A directory of data files, optionally partitioned ``by`` one column. Appends are tier 0."""

    folder: str
    tier: int
    by: str | None = None


class Snapshot(NamedTuple):
    """A table's segments at one version, with the version and note of its latest overwrite."""

    parts: Sequence[Segment] = ()
    replaced_at: int = 0
    note: str | None = None


class Table:
    """A table with a declared schema. Tables that must be committed together share a ``path``.

    A write may carry an idempotency ``token`` identifying its batch. A second write with the same
    token is a no-op, so retries are safe. The token may include a source ID after a dot. The same
    batch ID from a different source is rejected: a stream that lost its checkpoint restarts at
    batch 0, and its rows would otherwise be dropped or duplicated.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, name: str = "rows"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.name = name
        self.after_write: Callable[[], None] = lambda: None
        self._known_version = 0
        self._own_copies: set[str] = set()
        self._outdated: list[set[str]] = []

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if none exists; raise if the stored schema differs."""
        schema_file = f"_{self.name}.schema"
        declared_schema = self.schema.simpleString()
        if not self._folder.exists(schema_file):
            self._folder.publish_text(schema_file, declared_schema)
        elif (stored_schema := self._folder.read_text(schema_file)) != declared_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {declared_schema}"
            )

    def version(self) -> int:
        """Return the latest version committed to the table's directory, or 0 if there is none."""
        self._known_version = self._folder.last_number(
            _format_version, self._known_version
        )
        return self._known_version

    def contents(self, version: int | None = None) -> Snapshot:
        """Return the table's snapshot at ``version``, defaulting to the latest."""
        snapshots = self._stored(self.version() if version is None else version)[
            "tables"
        ]
        segments, *metadata = snapshots.get(self.name, Snapshot())
        return Snapshot([Segment(*segment) for segment in segments], *metadata)

    def _stored(self, version: int) -> dict:
        if not version:
            return {"token": None, "tables": {}}
        return json.loads(
            self._folder.read_text(f"{_format_version(version)}/{_MANIFEST_FILE}")
        )

    def append_count(self) -> int:
        """Return the number of segments appended since the last overwrite or compaction."""
        return sum(segment.tier == 0 for segment in self.contents().parts)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one at ``version``. Later writes do not affect it."""
        return self._scan(self.contents(version).parts)

    def read_from(self, column: str, first: date) -> DataFrame:
        """Read rows dated ``first`` or later, pruning earlier partitions without listing them."""
        segments = []
        partition_glob = f"{column}={build_lower_bound_glob(str(first))}"
        for segment in self.contents().parts:
            if segment.by != column:
                segments.append(segment)
            elif any(self._folder.names(f"{segment.folder}/{partition_glob}")):
                segments.append(
                    segment._replace(folder=f"{segment.folder}/{partition_glob}")
                )
        return self._scan(segments).filter(F.col(column) >= first)

    def as_sql(self) -> str:
        """Return SQL that reads the current snapshot from any session, without this library."""
        path = escape_glob(self._folder.full_path()).replace("`", "``")
        selects = []
        for folders in _group_scan_paths(self.contents().parts):
            relation = f"parquet.`{path}/{{{','.join(folders)}}}`"
            selects.append(
                f"SELECT {', '.join(_build_cast_expressions([self]))} FROM {relation}"
            )
        nulls = [
            f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
            for field in self.schema
        ]
        return " UNION ALL ".join(selects) or f"SELECT {', '.join(nulls)} WHERE false"

    def _scan(self, parts: Sequence[Segment]) -> DataFrame:
        dfs = []
        for partition_col in dict.fromkeys(segment.by for segment in parts):
            reader = self.spark.read.schema(self.schema)
            if partition_col:
                # Spark needs these options to discover partitions under multiple parent paths.
                reader = reader.options(
                    basePath=self.path, ignoreInvalidPartitionPaths=True
                )
            paths = [
                self._glob(segment.folder)
                for segment in parts
                if segment.by == partition_col
            ]
            dfs.append(reader.parquet(*paths))
        return union_by_name(dfs or [no_rows(self.spark, self.schema)]).select(
            self.schema.fieldNames()
        )

    def _glob(self, pattern: str) -> str:
        return f"{escape_glob(self.path)}/{pattern}"

    def read_appends(self, first_version: int = 1) -> DataFrame:
        """Read rows appended from ``first_version`` onward; the batch equivalent of ``stream``."""
        version_dirs = map(_format_version, range(first_version, self.version() + 1))
        paths = filter(
            self._folder.exists,
            (f"{version_dir}/part={self.name}" for version_dir in version_dirs),
        )
        return self.spark.read.schema(self.schema).parquet(*map(self._glob, paths))

    def stream(self, first_version: int = 1) -> DataFrame:
        """Read appended rows as a stream. Overwrites and compactions emit no rows."""
        reader = get_streaming_session(self.spark).readStream.schema(self.schema)
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(self.spark))
        version_glob = build_lower_bound_glob(_format_version(first_version))
        return reader.parquet(self._glob(f"{version_glob}/part={self.name}"))

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append ``rows`` without deduplicating. Columns are resolved by name."""
        self._write(rows, _TableChange(self), token)

    def insert(self, rows: DataFrame, token: str | None = None) -> None:
        """Append ``rows``, resolving columns by position like SQL ``INSERT``."""
        self.append(rows.toDF(*self.schema.fieldNames()), token)

    def replace(
        self,
        rows: DataFrame,
        token: str | None = None,
        by: str | None = None,
        note: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. An optional ``note`` records how they were built."""
        self._write(rows, _TableChange(self, "whole", _MAX_TIER, by, note=note), token)

    def merge_parts(self, by: str | None = None) -> None:
        """Compact small segments into larger ones, optionally partitioned ``by`` a column.

        The data is unchanged. Each row is rewritten at most three times, and roughly 500 appends
        end up in one segment, so this is cheap enough to call after every append.
        """
        for tier in range(_MAX_TIER):
            segments = [
                segment for segment in self.contents().parts if segment.tier == tier
            ]
            if len(segments) < PARTS_PER_MERGE:
                return
            df = self._scan(segments).hint("rebalance", *filter(None, [by]))
            self._write(
                df,
                _TableChange(self, "merged", tier + 1, by, instead_of=segments),
                None,
            )

    def discard_own_old_versions(self, keep: int = 2) -> None:
        """Delete segments this instance rewrote once ``keep`` rewrites have superseded them."""
        while len(self._outdated) >= max(keep, 1):
            for folder in self._outdated.pop(0):
                self._folder.remove(folder)

    def _note_rewrite(self, folder: str, snapshot: Snapshot) -> None:
        active_dirs = {segment.folder for segment in snapshot.parts}
        if stale_dirs := self._own_copies - active_dirs:
            self._outdated.append(stale_dirs)
        self._own_copies = self._own_copies & active_dirs | {folder}

    def _write(self, rows: DataFrame, change: _TableChange, token: str | None) -> None:
        writer = rows.selectExpr(*_build_cast_expressions([self])).write
        writer = writer.partitionBy(*filter(None, [change.by]))
        self._publish(
            lambda staging_dir: writer.parquet(f"{staging_dir}/part={change.part}"),
            [change],
            token,
        )

    def _publish(
        self,
        write_fn: Callable[[str], None],
        changes: Sequence[_TableChange],
        token: str | None,
    ) -> None:
        """Stage segments with ``write_fn``, add the manifest, and commit with an atomic rename."""
        if token and self.has_stored(token):
            return
        version = self.version()
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_dir}")

        version_dir = _format_version(version + 1)
        snapshots = self._stored(version)["tables"]
        for change in changes:
            has_files = any(
                self._folder.names(f"{staging_dir}/part={change.part}/[!_.]*")
            )
            snapshots[change.table.name] = change.applied(version, has_files)
        manifest = json.dumps({"token": token, "tables": snapshots})
        self._folder.write_text(f"{staging_dir}/{_MANIFEST_FILE}", manifest)
        if token:
            self._folder.make(f"_tokens/{token.partition('.')[0]}/{version_dir}")
        if self.version() != version:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; nothing was stored"
            )
        self._folder.rename(staging_dir, version_dir)

        for change in changes:
            if change.kind:
                change.table._note_rewrite(
                    f"{version_dir}/part={change.part}", snapshots[change.table.name]
                )
            change.table.after_write()

    def has_stored(self, token: str) -> bool:
        """Return whether ``token`` was committed, checking the version recorded by each attempt."""
        batch_id = token.partition(".")[0]
        latest_version = self.version()
        attempts = map(int, self._folder.names(f"_tokens/{escape_glob(batch_id)}/*"))
        tokens = {
            self._stored(version)["token"] or ""
            for version in attempts
            if version <= latest_version
        }
        if token not in tokens and any(
            other.partition(".")[0] == batch_id for other in tokens
        ):
            raise RuntimeError(
                f"{self.path} has {batch_id} from a stream whose progress is gone"
            )
        return token in tokens


class _TableChange(NamedTuple):
    """A change to one table: an append, an overwrite (``whole``) or a compaction (``merged``)."""

    table: Table
    kind: str = ""
    tier: int = 0
    by: str | None = None
    instead_of: Sequence[Segment] = ()
    note: str | None = None

    @property
    def part(self) -> str:
        return f"{self.table.name}.{self.kind}" if self.kind else self.table.name

    def applied(self, version: int, has_files: bool) -> Snapshot:
        """Return the snapshot produced by applying this change on top of ``version``."""
        folder = f"{_format_version(version + 1)}/part={self.part}"
        new_segments = [Segment(folder, self.tier, self.by)] if has_files else []
        if self.kind == "whole":
            return Snapshot(new_segments, version + 1, self.note)
        snapshot = self.table.contents(version)
        retained_segments = [
            segment for segment in snapshot.parts if segment not in self.instead_of
        ]
        return snapshot._replace(parts=retained_segments + new_segments)


class Route(NamedTuple):
    """Rows matching ``condition`` are appended to ``table``, or overwrite it if ``whole``."""

    table: Table
    condition: Column
    whole: bool = False


def write_routes(
    rows: DataFrame, routes: Sequence[Route], token: str | None = None
) -> None:
    """Atomically write each row to every table whose condition it matches, in a single scan.

    The files contain the columns of all target tables, and each table reads only its own.
    """
    write_transaction(
        routes[0].table, lambda staged_write: staged_write.add(rows, *routes), token
    )


def write_transaction(
    table: Table, write_fn: Callable[[StagedWrite], None], token: str | None = None
) -> None:
    """Atomically commit what ``write_fn`` stages for ``table`` and the tables sharing its path."""
    changes: list[_TableChange] = []
    table._publish(
        lambda folder: write_fn(StagedWrite(table.path, folder, changes)),
        changes,
        token,
    )


class StagedWrite(NamedTuple):
    """An uncommitted write to the tables at ``path``, in a ``folder`` hidden from readers."""

    path: str
    folder: str
    changes: list[_TableChange]

    def add(self, rows: DataFrame, *routes: Route) -> None:
        """Stage each row for every table whose condition it matches, in a single scan."""
        tables = [route.table for route in routes]
        if any(table.path != self.path for table in tables):
            raise ValueError("tables that are written together must share a path")
        changes = [
            (
                _TableChange(route.table, "whole", _MAX_TIER)
                if route.whole
                else _TableChange(route.table)
            )
            for route in routes
        ]
        targets = [
            F.when(route.condition, change.part)
            for route, change in zip(routes, changes)
        ]
        routed_df = rows.withColumn("part", F.explode(F.array(*targets))).filter(
            "part IS NOT NULL"
        )
        writer = routed_df.selectExpr(
            *_build_cast_expressions(tables), "part"
        ).write.partitionBy("part")
        writer.parquet(self.folder, mode="append")
        self.changes.extend(changes)

    def added(self, table: Table, spark: SparkSession) -> DataFrame:
        """Read the appends staged for ``table`` so far, using the given ``spark`` session."""
        segment_dir = f"part={table.name}"
        if not Folder(spark, self.folder).exists(segment_dir):
            return no_rows(spark, table.schema)
        return spark.read.schema(table.schema).parquet(
            escape_glob(f"{self.folder}/{segment_dir}")
        )


def _group_scan_paths(parts: Sequence[Segment]) -> list[list[str]]:
    """Group segment paths into SQL scans. Partition discovery supports only one root per scan."""
    unpartitioned = [segment.folder for segment in parts if not segment.by]
    return [[segment.folder] for segment in parts if segment.by] + (
        [unpartitioned] if unpartitioned else []
    )


def _format_version(version: int) -> str:
    return f"{version:010d}"


def _build_cast_expressions(tables: Sequence[Table]) -> list[str]:
    types = {field.name: field.dataType for table in tables for field in table.schema}
    return [
        f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`"
        for name, dtype in types.items()
    ]
