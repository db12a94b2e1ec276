"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, because Spark's readers treat paths as patterns."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def build_lower_bound_glob(lower_bound: str) -> str:
    """Build a glob for ``lower_bound`` and all greater names with digits in the same positions."""
    greater_patterns = [
        f"{lower_bound[:index]}[{int(digit) + 1}-9]{'?' * (len(lower_bound) - index - 1)}"
        for index, digit in enumerate(lower_bound)
        if digit in "012345678"
    ]
    return "{" + ",".join([lower_bound, *greater_patterns]) + "}"


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._at("")).toString().rstrip("/")

    def arrow_uri(self) -> str:
        """Return the folder's Arrow-compatible URI, for use inside Python tasks."""
        uri = self._files.makeQualified(self._at("")).toUri()
        if uri.getScheme() == "file":
            return uri.getPath()
        return uri.toASCIIString().replace("s3a://", "s3://", 1)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names that match a glob in descending order, fetched lazily from the JVM."""
        statuses = self._files.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return (status.getPath().getName() for status in reversed(statuses or []))

    def last_number(
        self, format_name: Callable[[int], str], last_known: int = 0
    ) -> int:
        """Find the highest entry number without listing. Numbers must be consecutive from 1."""
        step = 1
        while self.exists(format_name(last_known + step)):
            last_known, step = last_known + step, 2 * step
        while step := step // 2:
            last_known += step * self.exists(format_name(last_known + step))
        return last_known

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Like ``write_text``, but atomic: write a temporary file, then rename it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
