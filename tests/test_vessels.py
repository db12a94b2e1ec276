"""Test that handling standing shipments (hot keys) separately leaves vessel calls unchanged."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quayflow.feeds import MOVEMENTS, SHIPMENTS
from quayflow.queries import sql
from quayflow.queries.shipping import vessel_calls
from tests.made_up import row, write_extract
from tests.support import assert_matches_sql


def test_vessel_calls_match_sql_with_shared_shipments_and_containers(spark, tmp_path):
    """Use few containers so most calls have earlier arrivals of a standing shipment's containers."""
    rng = random.Random(11)

    def generate_timestamp() -> str:
        return str(datetime(2024, 3, 1, 9) + timedelta(hours=rng.randrange(12)))

    movement_counts = {"STANDING": 9, "TINY": 2, "UNUSED": 0}
    movement_counts |= {f"S{i}": rng.randrange(9) for i in range(300)}
    movements = [
        row(
            MOVEMENTS,
            shipment_id=shipment_id,
            container_id=container_id,
            arrival_time=generate_timestamp(),
        )
        for shipment_id, count in movement_counts.items()
        for container_id in rng.choices("ABCDEFGH", k=count)
    ]
    shipment_ids = list(movement_counts)
    shipments = [
        row(
            SHIPMENTS,
            shipment_id=shipment_id,
            vessel_name="Aurora",
            voyage_no=str(voyage),
            etd=generate_timestamp(),
        )
        for voyage in range(200)
        for shipment_id in rng.sample(shipment_ids[:3], rng.randrange(3))
        + rng.sample(shipment_ids, voyage % 3)
    ]
    data_dir = write_extract(tmp_path, movements=movements, shipments=shipments)
    assert_matches_sql(
        vessel_calls(spark, data_dir).toArrow(), data_dir, sql.statement("vessel_calls")
    )
