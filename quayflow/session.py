"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.utils import get_active_spark_context

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_STREAMING_DEFAULTS = {
    # Late rows are never dropped, so state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Landed files are small; the default 4 MiB open cost would yield one output file per 32 inputs.
    "spark.sql.files.openCostInBytes": str(16 * 2**10),
}
_LOCAL_STREAMING_DEFAULTS = {
    # On a local disk, the default manager spawns a dozen shell commands per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("quayflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a clone of the session with streaming defaults. User settings take precedence."""
    return _clone_streaming_session(spark, frozenset(spark.conf.getAll.items()))


@lru_cache(maxsize=4)
def _clone_streaming_session(
    spark: SparkSession, chosen: frozenset[tuple[str, str]]
) -> SparkSession:
    cores = str(spark.sparkContext.defaultParallelism)
    # Cap the listing parallelism; otherwise Spark launches one task per new file.
    defaults = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    defaults |= _STREAMING_DEFAULTS
    if is_local(spark):
        defaults |= _LOCAL_STREAMING_DEFAULTS | {"spark.sql.shuffle.partitions": cores}
    return clone_session(spark, defaults | dict(chosen))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply config ``overrides``, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, but the clone inherits them anyway.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module or package by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the expressions that ``build`` returns, per active Spark context.

    Every Column operation makes several calls into the JVM. Rebuilding the same expressions for
    each batch of each feed takes longer than processing a small batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(get_active_spark_context(), *args))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently; wait for all, then raise the first failure if any."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
