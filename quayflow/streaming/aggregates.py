"""Live views backed by streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, FEEDS, HOLD, MOVEMENTS, SHIPMENTS
from quayflow.functions.times import hour_index, hour_start
from quayflow.operators.frames import with_labels, union_by_name
from quayflow.operators.validation import is_clean
from quayflow.plans.customs import status, status_precedence
from quayflow.plans.shipments import is_on_time
from quayflow.streaming.runner import IncrementalReader
from quayflow.streaming.summaries import SummaryView
from quayflow.streaming.views import AggregateView


class ErrorRate(AggregateView):
    """The fraction of rejected rows per feed, in sliding windows over ``landed_at``."""

    name = "error_rate"
    feeds = FEEDS
    keys = ("feed", "window_start")
    schema = (
        "feed string, window_start timestamp_ntz, "
        "total_rows bigint, error_rows bigint, error_rate double"
    )
    window_length = "6 hours"
    window_slide = "2 hours"

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        validated_df = union_by_name(
            with_labels(df, feed=feed.name).select(
                "feed", "landed_at", (~is_clean(feed.rules)).alias("rejected")
            )
            for feed, df in zip(self.feeds, self._typed_streams(reader))
        )
        return (
            validated_df.groupBy(
                "feed", F.window("landed_at", self.window_length, self.window_slide)
            )
            .agg(
                F.count("*").alias("total_rows"),
                F.count_if("rejected").alias("error_rows"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("error_rate", F.col("error_rows") / F.col("total_rows"))
        )


class TerminalFlow(AggregateView):
    """Arrivals and departures per terminal and clock hour."""

    name = "terminal_flow"
    feeds = (MOVEMENTS,)
    keys = ("terminal_id", "hour_start")
    schema = (
        "terminal_id string, hour_start timestamp_ntz, "
        "arrivals bigint, departures bigint, net_change bigint"
    )

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        (movements_df,) = self._clean_streams(reader)
        hours = F.array(hour_index("arrival_time"), hour_index("departure_time"))
        return (
            movements_df.select("terminal_id", F.posexplode(hours).alias("end", "hour"))
            .groupBy("terminal_id", "hour")
            .agg(
                F.count_if(F.col("end") == 0).alias("arrivals"),
                F.count_if(F.col("end") == 1).alias("departures"),
            )
            .withColumn("hour_start", hour_start("hour"))
            .withColumn("net_change", F.col("arrivals") - F.col("departures"))
        )


class CustomsState(SummaryView):
    """Each container's latest customs status by event time, regardless of ingestion order."""

    name = "customs_state"
    feeds = (CUSTOMS,)
    keys = ("container_id",)
    schema = (
        "container_id string, current_status string, status_time timestamp_ntz, "
        "first_time timestamp_ntz, decisions bigint, ever_held boolean, precedence bigint"
    )

    def read(self) -> DataFrame:
        return super().read().drop("precedence")

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        (customs_df,) = self._clean_streams(reader)
        return customs_df.select(
            "container_id",
            status().alias("current_status"),
            F.col("clearance_time").alias("status_time"),
            F.col("clearance_time").alias("first_time"),
            F.lit(1).alias("decisions"),
            (status() == HOLD).alias("ever_held"),
            status_precedence().alias("precedence"),
        )

    def _merge(self, summaries: GroupedData) -> DataFrame:
        return summaries.agg(
            F.max(F.struct("status_time", "precedence", "current_status")).alias(
                "latest"
            ),
            F.min("first_time").alias("first_time"),
            F.sum("decisions").alias("decisions"),
            F.bool_or("ever_held").alias("ever_held"),
        ).select("*", "latest.*")


class ShipmentProgress(SummaryView):
    """Shipment state from announcement to arrival. Aggregates both feeds to avoid a join."""

    name = "shipment_progress"
    feeds = (SHIPMENTS, MOVEMENTS)
    keys = ("shipment_id",)
    schema = (
        "shipment_id string, planned_eta timestamp_ntz, actual_eta timestamp_ntz, "
        "last_departure timestamp_ntz, movements bigint, landed_at timestamp_ntz"
    )

    def read(self) -> DataFrame:
        state = (
            F.when(F.isnull("planned_eta"), "UNANNOUNCED")
            .when(F.isnull("actual_eta"), "EXPECTED")
            .when(is_on_time(), "ON_TIME")
            .otherwise("DELAYED")
        )
        return super().read().drop("landed_at").withColumn("state", state)

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        shipments_df, movements_df = self._clean_streams(reader)
        planned_df = shipments_df.select(
            "shipment_id", "landed_at", F.col("eta").alias("planned_eta")
        )
        actual_df = movements_df.select(
            "shipment_id",
            F.col("arrival_time").alias("actual_eta"),
            F.col("departure_time").alias("last_departure"),
        )
        return union_by_name(
            [with_labels(planned_df, movements=0), with_labels(actual_df, movements=1)]
        )

    def _merge(self, summaries: GroupedData) -> DataFrame:
        return summaries.agg(
            F.max(F.struct("landed_at", "planned_eta")).alias("plan"),
            F.min("actual_eta").alias("actual_eta"),
            F.max("last_departure").alias("last_departure"),
            F.sum("movements").alias("movements"),
        ).select("*", "plan.*")


class CurrentStays(SummaryView):
    """One row per container stay, merged from its open, closed and corrected reports.

    Uses the latest closed report by ``landed_at``, falling back to the latest open report, so a
    late-arriving open report never reopens a stay.
    """

    name = "current_stays"
    feeds = (MOVEMENTS,)
    keys = ("container_id", "shipment_id", "arrival_time")
    schema = (
        "container_id string, shipment_id string, arrival_time timestamp_ntz, terminal_id string, "
        "departure_time timestamp_ntz, weight_kg decimal(38,0), dwell_hours bigint, "
        "open_reports bigint, closed_reports bigint, corrected boolean, landed_at timestamp_ntz"
    )
    _details = ("departure_time", "terminal_id", "weight_kg", "dwell_hours")

    def read(self) -> DataFrame:
        return super().read().drop("landed_at")

    def _stream(self, reader: IncrementalReader) -> DataFrame:
        (reports_df,) = self._typed_streams(reader)
        is_closed = F.isnotnull("departure_time")
        return (
            reports_df.dropna(subset=list(self.keys))
            .filter(~is_closed | is_clean(MOVEMENTS.rules))
            .select(
                *self.keys,
                *self._details,
                "landed_at",
                (~is_closed).cast("long").alias("open_reports"),
                is_closed.cast("long").alias("closed_reports"),
                F.lit(False).alias("corrected"),
            )
        )

    def _merge(self, summaries: GroupedData) -> DataFrame:
        is_closed = F.isnotnull("departure_time")
        # Until a stay is corrected, its closed reports match, so the current one represents them.
        closed_details = F.when(is_closed, F.struct(*self._details))
        return summaries.agg(
            F.max(F.struct(is_closed, "landed_at", *self._details)).alias("current"),
            F.sum("open_reports").alias("open_reports"),
            F.sum("closed_reports").alias("closed_reports"),
            (
                F.bool_or("corrected")
                | ~F.min(closed_details).eqNullSafe(F.max(closed_details))
            ).alias("corrected"),
        ).select("*", "current.*")
