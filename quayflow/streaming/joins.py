"""Live views that join feeds incrementally, regardless of which side arrives first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS, Feed, build_typed_schema
from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import (
    skew_aware_left_join,
    skew_aware_lookup,
    flag_by_bloom_filter,
    prune_by_bloom_filter,
)
from quayflow.plans.customs import stay_decisions
from quayflow.plans.star import (
    FACT_COLUMNS,
    CUSTOMS_COLUMNS,
    MOVEMENT_COLUMNS,
    SHIPMENT_COLUMNS,
)
from quayflow.scratch import materialize
from quayflow.sources.tables import StagedWrite, Route, write_routes
from quayflow.streaming.views import JoinView

_JOIN_KEYS = {SHIPMENTS: "shipment_id", CUSTOMS: "container_id"}


class StayDecisions(JoinView):
    """Each stay joined to the customs decisions made during it. Each pair is appended once."""

    name = "stay_decisions"
    inputs = {
        MOVEMENTS: (
            "container_id",
            "shipment_id",
            "terminal_id",
            "arrival_time",
            "departure_time",
        ),
        CUSTOMS: ("container_id", "clearance_status", "clearance_time", "officer_id"),
    }
    feeds = tuple(inputs)

    def _declare_tables(self) -> None:
        super()._declare_tables()
        columns = dict.fromkeys([*self.inputs[MOVEMENTS], *self.inputs[CUSTOMS]])
        self._pairs = self._table("pairs", build_typed_schema(columns))

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _apply(
        self, new_rows: Mapping[Feed, DataFrame], staged_write: StagedWrite
    ) -> None:
        new_stays_df = new_rows[MOVEMENTS]
        new_decisions_df = new_rows[CUSTOMS]
        old_stays_df = prune_by_bloom_filter(
            new_decisions_df, self._old(MOVEMENTS), ["container_id"]
        )
        old_decisions_df = prune_by_bloom_filter(
            new_stays_df, self._old(CUSTOMS), ["container_id"]
        )
        joined_dfs = [
            stay_decisions(
                new_stays_df, union_by_name([old_decisions_df, new_decisions_df])
            ),
            stay_decisions(old_stays_df, new_decisions_df),
        ]
        staged_write.add(union_by_name(joined_dfs), Route(self._pairs, F.lit(True)))


class LiveFact(JoinView):
    """An incremental fact table that matches a full rebuild from the clean rows read so far.

    Each batch appends only the fact rows it produces. A streaming outer join cannot retract a row
    whose match arrives late, so unmatched rows are stored in a separate table, and reads filter out
    those whose match has since arrived. These superseded rows are permanently removed every
    ``fold_after`` batches.
    """

    name = "movement_fact"
    inputs = {
        MOVEMENTS: MOVEMENT_COLUMNS,
        SHIPMENTS: ("shipment_id", *SHIPMENT_COLUMNS),
        CUSTOMS: ("container_id", *CUSTOMS_COLUMNS),
    }
    feeds = tuple(inputs)
    fold_after = 30

    def _declare_tables(self) -> None:
        super()._declare_tables()
        incomplete_schema = build_typed_schema(FACT_COLUMNS)
        for feed in _JOIN_KEYS:
            incomplete_schema.add(f"lacks_{feed.name}", "boolean")
        self._complete = self._table("complete", build_typed_schema(FACT_COLUMNS))
        self._incomplete = self._table("incomplete", incomplete_schema)
        self._arrived = self._table("arrived", build_typed_schema(_JOIN_KEYS.values()))

    def read(self) -> DataFrame:
        version = self._complete.version()
        unmatched_df = self._still_incomplete(version).select(*FACT_COLUMNS)
        return self._complete.read(version).unionByName(unmatched_df)

    def _still_incomplete(self, version: int) -> DataFrame:
        df = self._incomplete.read(version)
        arrived_keys_df = self._arrived.read(version)
        for feed, join_key in _JOIN_KEYS.items():
            tombstones_df = arrived_keys_df.select(
                join_key, F.lit(True).alias(f"lacks_{feed.name}")
            ).distinct()
            df = skew_aware_lookup(
                df, tombstones_df, tombstones_df.columns, "left_anti"
            )
        return df

    def _store(self, batch_df: DataFrame, token: str) -> None:
        super()._store(batch_df, token)
        if (
            self._arrived.version() - self._arrived.contents().replaced_at
            >= self.fold_after
        ):
            self._fold()

    def _apply(
        self, new_rows: Mapping[Feed, DataFrame], staged_write: StagedWrite
    ) -> None:
        df = movements_df = self._with_new(
            MOVEMENTS, self._touched_movements(new_rows), new_rows[MOVEMENTS]
        )
        for feed, join_key in _JOIN_KEYS.items():
            candidates_df = prune_by_bloom_filter(
                movements_df, self._old(feed), [join_key]
            )
            df = skew_aware_left_join(
                df, self._with_new(feed, candidates_df, new_rows[feed]), join_key
            )
            df = df.withColumn(f"lacks_{feed.name}", F.isnull(f"new_{feed.name}"))
        new_facts_df = df.filter("new_movements OR new_shipments OR new_customs")
        is_incomplete = F.col("lacks_shipments") | F.col("lacks_customs")
        staged_write.add(
            new_facts_df,
            Route(self._complete, ~is_incomplete),
            Route(self._incomplete, is_incomplete),
        )
        # New join keys only need tracking if unmatched rows have already been stored.
        if self._incomplete.contents().parts:
            arrived_keys_df = union_by_name(
                new_rows[feed].select(join_key) for feed, join_key in _JOIN_KEYS.items()
            )
            staged_write.add(arrived_keys_df, Route(self._arrived, F.lit(True)))

    def _touched_movements(self, new_rows: Mapping[Feed, DataFrame]) -> DataFrame:
        """Return existing movements that may match a shipment or customs decision in the batch."""
        df = self._old(MOVEMENTS)
        if not self._history[MOVEMENTS].contents().parts:
            return df
        for feed, join_key in _JOIN_KEYS.items():
            df = flag_by_bloom_filter(new_rows[feed], df, [join_key], f"in_{feed.name}")
        return materialize(df.filter("in_shipments OR in_customs"))

    def _with_new(self, feed: Feed, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Union a feed's old and new rows, flagging the new ones in a ``new_<feed>`` column."""
        dfs = {True: new_df, False: old_df.select(*self.inputs[feed])}
        flag_col = f"new_{feed.name}"
        return union_by_name(
            df.withColumn(flag_col, F.lit(is_new)) for is_new, df in dfs.items()
        )

    def _fold(self) -> None:
        """Compact the incomplete table to the rows still unmatched and clear the arrived keys."""
        routes = [
            Route(self._incomplete, F.lit(True), whole=True),
            Route(self._arrived, F.lit(False), whole=True),
        ]
        write_routes(self._still_incomplete(self._incomplete.version()), routes)
        self._incomplete.discard_own_old_versions()
