"""Pipeline cycle: ingest newly landed files, then refresh the KPIs and the star schema."""

from __future__ import annotations

import itertools
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import MOVEMENTS, Feed
from quayflow.functions.times import wall_clock
from quayflow.jobs import gold, maintenance
from quayflow.jobs.run_log import RunLog
from quayflow.plans.kpis import (
    KPIS,
    LOOKBACK_DAYS,
    THROUGHPUT,
    Kpi,
    lookback_start,
    build_throughput_kpi,
)
from quayflow.scratch import cached
from quayflow.session import run_concurrently
from quayflow.sources.landing import LandingFolder
from quayflow.streaming import hops
from quayflow.streaming.views import LiveView
from quayflow.warehouse import Warehouse

INTERVAL_SECONDS = 120

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineCycle:
    """Processes the warehouse's feeds through all layers.

    All progress is persisted with the tables, so a later run in any process resumes where the last
    one ended or failed. Rerunning with the same timestamp and no new files is idempotent.

    ``throughput_time`` is the event time column for the throughput table; changing it recomputes
    all dates. With ``reload_changed``, files modified in place are reloaded. The star schema is
    rebuilt from all clean rows, so prefer incremental live ``views`` when the history is long.
    """

    warehouse: Warehouse
    landing: LandingFolder
    kpis: Sequence[Kpi] = KPIS
    with_star: bool = True
    lookback_days: int = LOOKBACK_DAYS
    throughput_time: str = MOVEMENTS.event_time
    reload_changed: bool = False
    views: Sequence[LiveView] = ()

    def run(self, now: datetime) -> None:
        """Run one cycle. ``now`` sets the rows' audit timestamps and the KPI lookback window."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        warehouse.create()
        suspended = warehouse.suspended_feeds()
        with RunLog(warehouse.run_history, now) as run_log, cached(
            self.landing.files()
        ) as files_df:
            run_concurrently(
                spark,
                partial(self._carry, run_log, now, files_df, suspended),
                warehouse.feeds,
            )
            # Gold tables depend on multiple feeds, so refresh them only after all feeds finish.
            steps = [
                partial(self._refresh, run_log, now, suspended, kpi)
                for kpi in self.kpis
            ]
            jobs = {view.name: partial(view.update, now) for view in self.views}
            if self.with_star:
                jobs["star"] = partial(gold.rebuild_star, warehouse)
            steps += [run_log.task(None, name)(job) for name, job in jobs.items()]
            run_concurrently(spark, lambda step: step(), steps)
            with run_log.task(None, "upkeep"):
                maintenance.tidy_up(warehouse, lookback_start(now, self.lookback_days))

    def _carry(
        self,
        run_log: RunLog,
        now: datetime,
        files_df: DataFrame,
        suspended: set[str],
        feed: Feed,
    ) -> None:
        warehouse = self.warehouse
        load = partial(
            hops.load_new_files, warehouse, feed, self.landing, now, self.reload_changed
        )
        split = partial(hops.split_new_rows, warehouse, feed, now)
        tasks = {
            "load": (partial(load, files_df), [warehouse.raw(feed)]),
            "type": (
                partial(hops.type_new_rows, warehouse, feed),
                [warehouse.typed(feed)],
            ),
            "split": (split, [warehouse.clean(feed), warehouse.errors(feed)]),
        }
        for task_name, (run_hop, target_tables) in tasks.items():
            if feed.name in suspended:
                run_log.skip(feed.name, task_name)
                continue
            with run_log.task(feed.name, task_name) as written_dfs:
                next_version = target_tables[0].version() + 1
                run_hop()
                written_dfs += [
                    table.read_appends(next_version) for table in target_tables
                ]

    def _refresh(
        self, run_log: RunLog, now: datetime, suspended: set[str], kpi: Kpi
    ) -> None:
        kpi = build_throughput_kpi(self.throughput_time) if kpi is THROUGHPUT else kpi
        feed_name = kpi.feeds[0].name
        if feed_name in suspended:
            run_log.skip(feed_name, "kpi")
            return
        with run_log.task(feed_name, "kpi") as written_dfs:
            gold.refresh_kpi(
                self.warehouse, kpi, now, lookback_start(now, self.lookback_days)
            )
            kpi_df = self.warehouse.tables[kpi.name].read()
            written_dfs.append(
                kpi_df.filter(F.col("last_updated_ts") == wall_clock(now))
            )

    def keep_running(
        self,
        interval_seconds: float = INTERVAL_SECONDS,
        clock: Callable[[], datetime] = datetime.now,
        cycles: int | None = None,
    ) -> None:
        """Run every interval (immediately after an overrun), indefinitely or ``cycles`` times.

        A failed run is logged and recorded in the run history, and the next run resumes its work.
        Table versions that this loop wrote and has since superseded twice are deleted.
        """
        for cycle_number in itertools.count(1):
            start_time = time.monotonic()
            try:
                self.run(clock())
                for table in self.warehouse.all_tables():
                    table.discard_own_old_versions()
            except Exception:
                log.exception("cycle %d failed", cycle_number)
            elapsed = time.monotonic() - start_time
            log.info("cycle %d took %.1f s", cycle_number, elapsed)
            if cycle_number == cycles:
                return
            time.sleep(max(interval_seconds - elapsed, 0))
