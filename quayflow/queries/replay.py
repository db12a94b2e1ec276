"""Helpers for replaying an extract's rows and files through a job in landing order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.feeds import FEEDS, Feed
from quayflow.functions.times import wall_clock
from quayflow.scratch import new_scratch_path
from quayflow.sources.extracts import Extract
from quayflow.sources.landing import LandingFolder
from quayflow.sources.tables import Table
from quayflow.warehouse import Warehouse

# Default run times for queries: noon on the last three days of Q1 2024.
CYCLE_RUN_TIMES = (
    datetime(2024, 3, 29, 12),
    datetime(2024, 3, 30, 12),
    datetime(2024, 3, 31, 12),
)
FINAL_RUN_TIME = CYCLE_RUN_TIMES[-1]

RunTimes = Sequence[datetime]


class LandingInterval(NamedTuple):
    """The landing time range ``(after, through]`` for one run; ``None`` means unbounded."""

    clock: datetime
    after: datetime | None
    through: datetime | None

    def so_far(self, df: DataFrame) -> DataFrame:
        """Return all rows that landed by the end of the interval."""
        if self.through is None:
            return df
        return df.filter(F.col("landed_at") <= wall_clock(self.through))

    def new(self, df: DataFrame) -> DataFrame:
        """Return the rows that landed within the interval."""
        if self.after is None:
            return self.so_far(df)
        return self.so_far(df).filter(F.col("landed_at") > wall_clock(self.after))


def iter_landing_intervals(run_times: RunTimes) -> Iterator[LandingInterval]:
    """Return one interval per run time. The last has no upper bound, so every row is covered."""
    cutoffs = list(run_times[:-1])
    return map(LandingInterval, run_times, [None, *cutoffs], [*cutoffs, None])


def cycle_number(run_time_column: str, run_times: RunTimes) -> Column:
    """Return the 1-based position of the column's value in ``run_times``, aliased as ``cycle``."""
    position = F.array_position(
        F.array(*map(wall_clock, run_times)), F.col(run_time_column)
    )
    return position.cast("int").alias("cycle")


def create_scratch_warehouse(
    spark: SparkSession, feeds: Sequence[Feed] = FEEDS
) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), feeds)


def create_scratch_landing(spark: SparkSession) -> LandingFolder:
    """Create an empty landing folder in the shared folder."""
    return LandingFolder(spark, new_scratch_path(spark, "landing"))


def restore_landing(extract: Extract) -> LandingFolder:
    """Restore all of the extract's archived files into a new landing folder."""
    landing = create_scratch_landing(extract.spark)
    landing.restore(extract.landed_files())
    return landing


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back."""
    table = Table(
        df.sparkSession, new_scratch_path(df.sparkSession, "table"), df.schema
    )
    table.replace(df)
    return table.read()
