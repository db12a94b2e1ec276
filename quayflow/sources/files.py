"""List and read files on executors using Arrow file systems.

Spark's built-in file sources list on one machine, skip empty files and names that begin with ``_``
or ``.``, and fail on colons. Senders may deliver any of these. Each operation here maps input record
batches to output record batches, with ``source_file`` relative to the store's root.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyarrow import fs as arrow_fs

from quayflow.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema({"source_file": pa.string(), "is_folder": pa.bool_()})
METADATA_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "file_size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)
_LINEAGE_FIELDS = {"source_file": pa.string(), "landed_at": pa.timestamp("us")}
CONTENT_SCHEMA = pa.schema(
    _LINEAGE_FIELDS | {"digest": pa.int64(), "content": pa.binary()}
)
DIGEST_SCHEMA = pa.schema({"source_file": pa.string(), "digest": pa.int64()})
LINES_SCHEMA = pa.schema(
    _LINEAGE_FIELDS
    | {
        "file_size": pa.int64(),
        "block_start": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }
)

ROWS_PER_BATCH = 4_096
_BYTES_PER_BATCH = 8 * 2**20
_DIGEST_CHUNK_BYTES = 2**20


class Store(NamedTuple):
    """A root folder on an Arrow file system."""

    files: arrow_fs.FileSystem
    root: str

    def open_folders(self, batches: Batches, recursive: bool) -> Batches:
        """Expand each folder in ``ENTRY_SCHEMA`` batches into its entries; files pass through."""

        def expand(name: str, is_folder: bool) -> Iterator[tuple]:
            for child, child_is_folder in (
                self._entries(name) if is_folder else [(name, False)]
            ):
                if child_is_folder and recursive:
                    yield from expand(child, True)
                else:
                    yield child, child_is_folder

        return _to_record_batches(
            (entry for row in _rows(batches) for entry in expand(*row)), ENTRY_SCHEMA
        )

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield a folder's entries. Arrow lists eagerly, so local ones stream via ``scandir``."""
        prefix = folder and f"{folder}/"
        if isinstance(self.files, arrow_fs.LocalFileSystem):
            with os.scandir(f"{self.root}/{folder}") as entries:
                for entry in entries:
                    name = os.fsencode(entry.name).decode(errors="replace")
                    yield prefix + name, name == entry.name and entry.is_dir()
        else:
            infos = self.files.get_file_info(
                arrow_fs.FileSelector(f"{self.root}/{folder}")
            )
            yield from ((prefix + info.base_name, not info.is_file) for info in infos)

    def describe(self, batches: Batches) -> Batches:
        """Return ``METADATA_SCHEMA`` batches for the named files that still exist.

        A non-UTF-8 name no longer resolves once decoded. It is kept, to be reported as unreadable.
        """
        infos = (
            (name, self.files.get_file_info(self._path(name)))
            for (name,) in _rows(batches)
        )
        file_infos = (
            (name, info) for name, info in infos if info.is_file or "\ufffd" in name
        )
        metadata = ((name, info.size or 0, info.mtime) for name, info in file_infos)
        return _to_record_batches(metadata, METADATA_SCHEMA)

    def read_whole(self, batches: Batches) -> Batches:
        """Read (name, landed_at) files into ``CONTENT_SCHEMA`` rows, with nulls if unreadable."""
        buffer, buffered_bytes = [], 0
        for name, landed_at in _rows(batches):
            try:
                with self.files.open_input_file(self._path(name)) as file:
                    content = file.read()
                digest = _compute_block_digest(io.BytesIO(content), 0, len(content))
                buffer.append((name, landed_at, digest, content))
                buffered_bytes += len(content)
            except OSError:
                buffer.append((name, landed_at, None, None))
            if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= ROWS_PER_BATCH:
                yield from _to_record_batches(buffer, CONTENT_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield from _to_record_batches(buffer, CONTENT_SCHEMA)

    def digest_blocks(self, batches: Batches) -> Batches:
        """Hash (name, start, end) blocks into ``DIGEST_SCHEMA`` rows, with null if unreadable."""

        def hash_block(name: str, start: int, end: int) -> tuple:
            try:
                with self.files.open_input_file(self._path(name)) as file:
                    return name, _compute_block_digest(file, start, end)
            except OSError:
                return name, None

        return _to_record_batches(
            (hash_block(*row) for row in _rows(batches)), DIGEST_SCHEMA
        )

    def read_lines(self, batches: Batches) -> Batches:
        """Read the lines that start within each input block into ``LINES_SCHEMA`` rows."""
        for name, landed_at, size, start, end in _rows(batches):
            with io.BufferedReader(
                self.files.open_input_file(self._path(name)), 2**20
            ) as file:
                file.seek(max(start - 1, 0))
                offset = start - 1 + len(file.readline(end - start + 1)) if start else 0
                while offset < end and (
                    chunk := file.read(min(end - offset, _BYTES_PER_BATCH))
                ):
                    chunk += b"" if chunk.endswith(b"\n") else file.readline()
                    offset += len(chunk)
                    lines = chunk.removesuffix(b"\n").split(b"\n")
                    yield from _to_record_batches(
                        [(name, landed_at, size, start, lines)], LINES_SCHEMA
                    )

    def write(self, batches: Batches) -> Batches:
        """Write a file for each (name, content) row and return no rows."""
        for name, content in _rows(batches):
            if ".." in name.split("/"):
                raise ValueError(f"{name} lies outside the landing folder")
            self.files.create_dir(self._path(name).rpartition("/")[0])
            with self.files.open_output_stream(
                self._path(name), compression=None
            ) as file:
                file.write(content)
        return iter(())

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _compute_block_digest(file: io.IOBase | pa.NativeFile, start: int, end: int) -> int:
    """Hash the fixed-size chunks that start in a block. Block digests XOR to the file's digest."""
    digest = 0
    for offset in range(
        -(-start // _DIGEST_CHUNK_BYTES) * _DIGEST_CHUNK_BYTES, end, _DIGEST_CHUNK_BYTES
    ):
        file.seek(offset)
        digest ^= xxhash.xxh3_64_intdigest(file.read(_DIGEST_CHUNK_BYTES), seed=offset)
    return digest >> 1


def _rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)
