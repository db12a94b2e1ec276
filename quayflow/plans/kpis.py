"""The three daily KPIs: container throughput, on-time shipments and customs clearance."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS, Feed
from quayflow.functions.numbers import percentage, to_whole
from quayflow.functions.times import truncate_to_day
from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import prune_by_bloom_filter
from quayflow.plans.customs import with_arrival
from quayflow.plans.shipments import is_on_time, with_actual_arrival

LOOKBACK_DAYS = 1
CLEARANCE_LIMIT_HOURS = 24

# The only movement columns required by the on-time and clearance KPIs.
ARRIVAL_COLUMNS = ("shipment_id", "container_id", "arrival_time")


def lookback_start(now: datetime, days: int = LOOKBACK_DAYS) -> date:
    """Return the first date covered by a refresh at ``now`` (yesterday by default)."""
    return now.date() - timedelta(days=days)


def filter_since(clean_df: DataFrame, feed: Feed, since: date | None) -> DataFrame:
    """Return a feed's clean rows on or after ``since``, or all rows if it is ``None``.

    Stored clean rows include ``event_date``, which enables partition pruning and file skipping.
    """
    if since is None:
        return clean_df
    event_date = (
        F.col("event_date")
        if "event_date" in clean_df.columns
        else truncate_to_day(feed.event_time)
    )
    return clean_df.filter(event_date >= since)


def daily_throughput(
    movements: DataFrame, time_column: str = "arrival_time"
) -> DataFrame:
    """Count movements per terminal and day, including duplicates."""
    return movements.groupBy(
        "terminal_id", truncate_to_day(time_column).alias("event_date")
    ).agg(F.count("*").alias("container_count"))


def daily_on_time(arrivals: DataFrame) -> DataFrame:
    """Count shipment rows per ``actual_eta`` date, and how many met their ``planned_eta``."""
    total = F.count("*")
    on_time = F.count_if(is_on_time())
    return arrivals.groupBy(truncate_to_day("actual_eta").alias("shipment_date")).agg(
        total.alias("total_shipments"),
        on_time.alias("on_time_shipments"),
        (total - on_time).alias("delayed_shipments"),
        percentage(on_time, total).alias("on_time_percentage"),
    )


def daily_clearance(
    decisions: DataFrame, limit_hours: int = CLEARANCE_LIMIT_HOURS
) -> DataFrame:
    """Aggregate customs decisions by day. Rows with null ``clearance_hours`` only add to the total."""
    return decisions.groupBy(
        truncate_to_day("clearance_time").alias("clearance_date")
    ).agg(
        F.count("*").alias("total_containers"),
        F.avg("clearance_hours").alias("avg_clearance_hours"),
        F.count_if(F.col("clearance_hours") > limit_hours).alias("delayed_containers"),
    )


def aggregate_arrivals(movements: DataFrame) -> DataFrame:
    """Return the first arrival per shipment and the last per container, with one ID set per row.

    This summary can replace the movements when computing KPIs for dates after all of them.
    """
    agg_by_key = {"shipment_id": F.min, "container_id": F.max}
    return union_by_name(
        movements.dropna(subset=key)
        .groupBy(key)
        .agg(agg_fn("arrival_time").alias("arrival_time"))
        for key, agg_fn in agg_by_key.items()
    )


def _throughput_since(
    time_column: str, since: date | None, movements: DataFrame
) -> DataFrame:
    if time_column == MOVEMENTS.event_time:
        movements = filter_since(movements, MOVEMENTS, since)
    elif since is not None:
        movements = movements.filter(
            F.col(time_column) >= F.lit(since).cast("timestamp_ntz")
        )
    return daily_throughput(movements, time_column)


def _on_time_since(
    since: date | None, shipments: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute the on-time KPI from the full history of shipments with a recent movement."""
    if since is not None:
        recent_movements = filter_since(movements, MOVEMENTS, since)
        shipments = prune_by_bloom_filter(recent_movements, shipments, ["shipment_id"])
        movements = prune_by_bloom_filter(recent_movements, movements, ["shipment_id"])
    daily_metrics = daily_on_time(with_actual_arrival(shipments, movements))
    return daily_metrics.withColumn(
        "on_time_percentage", to_whole("on_time_percentage")
    )


def _clearance_since(
    since: date | None, customs: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute the clearance KPI from recent decisions and their containers' full arrival history."""
    if since is not None:
        customs = filter_since(customs, CUSTOMS, since)
        movements = prune_by_bloom_filter(customs, movements, ["container_id"])
    daily_metrics = daily_clearance(with_arrival(customs, movements))
    return daily_metrics.withColumn(
        "avg_clearance_hours", to_whole("avg_clearance_hours")
    )


@dataclass(frozen=True)
class Kpi:
    """Definition of a stored daily KPI table with integer metrics.

    ``compute`` takes a start date, or ``None`` for all dates, and the clean rows of ``feeds``. Its
    result is valid from that date onward. ``days_can_empty`` means late-arriving data can move rows
    to an earlier date, so a stored date may need to be deleted. ``dated_by`` names the timestamp
    column of the first feed that determines a row's date, if there is one.
    """

    name: str
    stored_schema: str
    keys: tuple[str, ...]
    feeds: tuple[Feed, ...]
    compute: Callable[..., DataFrame]
    days_can_empty: bool = False
    dated_by: str | None = None

    @property
    def day(self) -> str:
        return self.keys[-1]

    def follows_days_of(self, feed: Feed) -> bool:
        """Return whether the feed's rows affect the KPI only on their own event date."""
        return feed is self.feeds[0] and self.dated_by == feed.event_time

    def drift(self, stored: DataFrame, *clean_dfs: DataFrame) -> DataFrame:
        """Return the metrics a backfill would change, with ``stored`` and ``correct`` values."""
        recomputed = self.compute(None, *clean_dfs)
        keys = list(self.keys)
        metric_cols = [name for name in recomputed.columns if name not in keys]
        sides = {"stored": stored, "correct": recomputed}
        return (
            union_by_name(
                df.unpivot(keys, metric_cols, "figure", side)
                for side, df in sides.items()
            )
            .groupBy(*keys, "figure")
            .agg(*[F.max(side).alias(side) for side in sides])
            .filter(~F.col("stored").eqNullSafe(F.col("correct")))
        )

    def drifted_days(
        self, aliases: Mapping[str, str], stored: DataFrame, *clean_dfs: DataFrame
    ) -> DataFrame:
        """Return rows a backfill would update, insert or delete, with stored and recomputed metrics.

        ``aliases`` maps each metric to a short name, which is prefixed with ``stored_`` and
        ``true_``. Metrics are null on the side where the row is missing.
        """
        keys = list(self.keys)
        sides = {"stored": stored, "true": self.compute(None, *clean_dfs)}

        def select_metrics(side: str) -> DataFrame:
            metric_cols = [
                F.col(metric).alias(name) for metric, name in aliases.items()
            ]
            return sides[side].select(*keys, F.struct(*metric_cols).alias(side))

        grouped = union_by_name(map(select_metrics, sides)).groupBy(*keys)
        comparison = grouped.agg(*[F.max(side).alias(side) for side in sides])
        flat_cols = [
            F.col(side)[name].alias(f"{side}_{name}")
            for side in sides
            for name in aliases.values()
        ]
        return comparison.filter(
            ~comparison["stored"].eqNullSafe(comparison["true"])
        ).select(*keys, *flat_cols)


def build_throughput_kpi(time_column: str) -> Kpi:
    """Build the throughput KPI with movements dated by ``arrival_time`` or ``departure_time``."""
    if time_column not in [field.name for field in MOVEMENTS.time_fields]:
        raise ValueError(f"movements have no time named {time_column}")
    return Kpi(
        name="daily_container_throughput",
        stored_schema=(
            "terminal_id string, event_date date, container_count bigint, "
            "last_updated_ts timestamp_ntz"
        ),
        keys=("terminal_id", "event_date"),
        feeds=(MOVEMENTS,),
        compute=partial(_throughput_since, time_column),
        dated_by=time_column,
    )


THROUGHPUT = build_throughput_kpi(MOVEMENTS.event_time)

ON_TIME = Kpi(
    name="shipment_on_time_performance",
    stored_schema=(
        "shipment_date date, total_shipments bigint, on_time_shipments bigint, "
        "delayed_shipments bigint, on_time_percentage bigint, last_updated_ts timestamp_ntz"
    ),
    keys=("shipment_date",),
    feeds=(SHIPMENTS, MOVEMENTS),
    compute=_on_time_since,
    days_can_empty=True,
)

CLEARANCE = Kpi(
    name="customs_clearance_metrics",
    stored_schema=(
        "clearance_date date, total_containers bigint, avg_clearance_hours bigint, "
        "delayed_containers bigint, last_updated_ts timestamp_ntz"
    ),
    keys=("clearance_date",),
    feeds=(CUSTOMS, MOVEMENTS),
    compute=_clearance_since,
    dated_by=CUSTOMS.event_time,
)

KPIS = (THROUGHPUT, ON_TIME, CLEARANCE)
