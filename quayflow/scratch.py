"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayflow.session import is_local
from quayflow.sources.folders import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary folder. The setting is required on a cluster,
    where a temporary folder would exist on only one node.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayflow-"))
    return spark.sparkContext.getCheckpointDir()


def _unique_name(label: str) -> str:
    return f"quayflow-{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = f"{_steps_folder.get() or get_shared_folder(spark)}/{_unique_name('step')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results this thread materialized within the block."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    subfolder_name = _unique_name("steps")
    reset_token = _steps_folder.set(f"{shared_folder.path}/{subfolder_name}")
    try:
        yield
    finally:
        _steps_folder.reset(reset_token)
        shared_folder.remove(subfolder_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
