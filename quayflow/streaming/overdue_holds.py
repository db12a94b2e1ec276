"""Alerts on customs holds and scan orders that are not released in time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayflow.feeds import CUSTOMS, Feed
from quayflow.functions.times import hours_between, wall_clock
from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import flag_by_bloom_filter, prune_by_bloom_filter
from quayflow.plans.customs import get_releases, stops, with_release
from quayflow.sources.tables import StagedWrite, Route, Table
from quayflow.streaming.runner import start_stream
from quayflow.streaming.views import JoinView

_HOLD_SCHEMA = "container_id string, held_at timestamp_ntz, stop_status string, released_at timestamp_ntz"


class OverdueHolds(JoinView):
    """Holds and scan orders that waited, or are still waiting, over ``limit_hours`` for release.

    Each batch recomputes the holds of its containers, so a late-arriving release retracts or
    shortens an alert. A release time can only move earlier, so holds released in time are dropped
    permanently and only the rest are tracked. Every update ends by checking those against the
    current time, so alerts are raised even when no new rows arrive.
    """

    name = "overdue_holds"
    inputs = {CUSTOMS: ("container_id", "clearance_status", "clearance_time")}
    feeds = tuple(inputs)
    limit_hours = 24

    def _declare_tables(self) -> None:
        super()._declare_tables()
        self._watched = self._table("watched", StructType.fromDDL(_HOLD_SCHEMA))
        alert_schema = StructType.fromDDL(f"{_HOLD_SCHEMA}, hours_waited bigint")
        self._alerts = Table(self.spark, f"{self.path}_alerts", alert_schema)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def update(self, now: datetime) -> None:
        super().update(now)
        hours_waited = hours_between(
            "held_at", F.coalesce("released_at", wall_clock(now))
        )
        holds_df = self._watched.read().withColumn("hours_waited", hours_waited)
        self._alerts.replace(holds_df.filter(F.col("hours_waited") > self.limit_hours))
        self._alerts.discard_own_old_versions()

    def start(
        self, interval: str = "2 minutes", clock: Callable[[], datetime] = datetime.now
    ) -> StreamingQuery:
        """Trigger updates from a rate source, since an idle file source runs no batches."""
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        checkpoint_path = f"{self.reader().progress}_ticks"
        return start_stream(
            rate_df,
            checkpoint_path,
            lambda *_: self.update(clock()),
            processingTime=interval,
        )

    def _apply(
        self, new_rows: Mapping[Feed, DataFrame], staged_write: StagedWrite
    ) -> None:
        batch_df = new_rows[CUSTOMS]
        old_decisions_df = prune_by_bloom_filter(
            batch_df, self._old(CUSTOMS), ["container_id"]
        )
        decisions_df = union_by_name([old_decisions_df, batch_df])
        is_released_late = hours_between("held_at", "released_at") > self.limit_hours
        recomputed_df = with_release(stops(decisions_df), get_releases(decisions_df))
        existing_df = flag_by_bloom_filter(
            batch_df, self._watched.read(), ["container_id"], "renewed"
        )
        open_or_late_df = recomputed_df.filter(
            F.isnull("released_at") | is_released_late
        )
        watched_df = union_by_name([open_or_late_df, existing_df.filter("NOT renewed")])
        staged_write.add(watched_df, Route(self._watched, F.lit(True), whole=True))
