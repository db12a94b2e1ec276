"""Synthetic feed rows and files. Values have low cardinality, so ties and duplicates are common."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayflow.feeds import CUSTOMS, FEEDS, MOVEMENTS, SHIPMENTS, Feed

_DEFAULTS = {
    "container_id": "C1",
    "shipment_id": "S1",
    "terminal_id": "T1",
    "arrival_time": "2024-03-01 08:00:00",
    "departure_time": "2024-03-02 08:00:00",
    "weight": "20000",
    "carrier": "NORTH",
    "eta": "2024-03-01 09:00:00",
    "etd": "2024-03-05 09:00:00",
    "import_export": "IMPORT",
    "clearance_status": "CLEARED",
    "clearance_time": "2024-03-01 12:00:00",
    "source_file": "made_up.csv",
    "landed_at": datetime(2024, 3, 2, 9),
}

# Deliberately malformed timestamps for testing.
_BAD_TIMES = [
    None,
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-29T10:00:00",
    " 2024-03-29 10:00:00\n",
    "2024-03-29 10:00:00.999",
    "2024-03-29T10:00:00Z",
    "2024-03-29 24:00:00",
    "0000-01-01 00:00:00",
    "２０２４-03-29 10:00:00",
]
_WEIGHTS = [
    "20000",
    "21000.5",
    "19000",
    " 1e3 ",
    "2100",
    "63003",
    "0",
    "-2.5",
    "1e30",
    "9" * 42,
]
_FILE_NAMES = {
    MOVEMENTS: ["container_movement_{}.csv", "container_movement/day=1/{} (1)+%41.csv"],
    SHIPMENTS: [
        "shipment_details_{}.csv",
        "shipment_details[{}].csv",
        "x/shipment_details{}.csv",
    ],
    CUSTOMS: [
        "in box/customs_data_{}.csv",
        "container_movement_customs_data{}.csv",
        "{}.txt",
    ],
}


def row(feed: Feed, **overrides: object) -> dict:
    """Build a raw feed row from valid defaults, then apply ``overrides``."""
    columns = [*feed.raw_columns, "source_file", "landed_at"]
    return {name: _DEFAULTS.get(name) for name in columns} | overrides


def _make_raw_table(feed: Feed, rows: Sequence[dict]) -> pa.Table:
    string_fields = dict.fromkeys([*feed.raw_columns, "source_file"], pa.string())
    return pa.Table.from_pylist(
        list(rows), pa.schema(string_fields | {"landed_at": pa.timestamp("us")})
    )


def make_raw_df(spark: SparkSession, feed: Feed, rows: Sequence[dict]) -> DataFrame:
    schema = feed.raw_schema.add("source_file", "string").add(
        "landed_at", "timestamp_ntz"
    )
    return spark.createDataFrame(_make_raw_table(feed, rows), schema)


def write_extract(
    folder: Path, files: Sequence[dict] = (), **rows: Sequence[dict]
) -> str:
    """Write a Parquet extract from ``rows``, keyed by feed name, and archived landing ``files``."""
    for feed in FEEDS:
        table = _make_raw_table(feed, rows.get(feed.name, []))
        pq.write_table(table, folder / f"{feed.name}_raw.parquet", row_group_size=100)
    archive_fields = {
        "file_path": pa.string(),
        "landed_at": pa.timestamp("us"),
        "content": pa.string(),
    }
    table = pa.Table.from_pylist(list(files), pa.schema(archive_fields))
    pq.write_table(table, folder / "landing_files.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[dict]]:
    """Generate rows and files with nulls, ties, duplicates, hot keys, late data and extreme dates."""
    generator = _DataGenerator(seed)
    sizes = {MOVEMENTS: size, SHIPMENTS: size // 3, CUSTOMS: size}
    tables = {
        feed.name: generator.table(feed, num_rows) for feed, num_rows in sizes.items()
    }
    return tables | {
        "files": [generator.file(feed, i) for feed in FEEDS for i in range(24)]
    }


class _DataGenerator(random.Random):
    def moment(self) -> datetime:
        """Return a random timestamp, usually in late March 2024, which spans a DST transition."""
        start_weights = {
            datetime(2024, 3, 26): 80,
            datetime(2024, 2, 26): 12,
            datetime(2024, 3, 19): 5,
            datetime(1969, 12, 29): 1,
            datetime(1, 1, 2): 1,
            datetime(9999, 6, 1): 1,
        }
        (start,) = self.choices(list(start_weights), start_weights.values())
        minutes = 30 * self.randrange(300)
        seconds = self.choice([0, 0, 0, 1])
        return start + timedelta(minutes=minutes, seconds=seconds)

    def landing_time(self) -> datetime:
        start = self.choice(
            [datetime(2024, 1, 30), datetime(2024, 2, 13), datetime(2024, 3, 28)]
        )
        jitter_us = self.choice([0, 0, 1])
        return start + timedelta(hours=12 * self.randrange(9), microseconds=jitter_us)

    def time_text(self, timestamp: datetime) -> str | None:
        return (
            self.choice(_BAD_TIMES)
            if self.random() < 0.08
            else timestamp.isoformat(sep=" ")
        )

    def name(
        self, prefix: str, cardinality: int, hot: str = "", hot_fraction: float = 1 / 3
    ) -> str | None:
        if hot and self.random() < hot_fraction:
            return hot
        value = f"{prefix}{self.randrange(cardinality)}"
        edge_cases = [
            None,
            None,
            value.lower(),
            f"{value} ",
            "",
            "Null",
            "～",
            "\U0001f6a2",
        ]
        return self.choice(edge_cases) if self.random() < 0.12 else value

    def record(self, feed: Feed) -> dict:
        start = self.moment()
        minutes = self.choice(
            [0, -10, -90, 2, 30, 60, 300, 1440, 1500, 3000, 3000, 100_000]
        )
        timestamps = self.time_text(start), self.time_text(
            start + timedelta(minutes=minutes)
        )
        values = {
            "container_id": self.name("C", 60, hot="XXXU0000000"),
            "shipment_id": self.name(
                "S", 150, "EMPTY-REPO", 1 / 8 if feed is SHIPMENTS else 1 / 3
            ),
            "terminal_id": self.name("T", 3),
            "status": self.choice(["departed", "Straße", 'a, "b"\r\n\nc', None]),
            "gate_id": self.name("G", 2),
            "crane_id": self.name("K", 1),
            "weight": self.choice([*_WEIGHTS, *_WEIGHTS[:3] * 3, "1,200", "NaN", None]),
            "vessel_name": self.name("Aurora, ", 1),
            "carrier": self.name("Line", 2),
            "origin_port": self.name("P", 25),
            "destination_port": self.name("P", 30),
            "voyage_no": self.name("V", 3),
            "import_export": self.choice(
                ["IMPORT", "import", "EXPORT", " EXPORT", None]
            ),
            "clearance_status": self.choice(
                ["CLEARED", "cleared", "HOLD", "Hold", "SCAN_REQUIRED"] * 4
                + [" HOLD", "X", None]
            ),
            "officer_id": self.name("O", 2),
            "tariff_code": self.choice(
                ["010101", "019999", "8501", "1", "N/A", "８５01", None]
            ),
            **{
                field.raw_name: timestamp
                for field, timestamp in zip(feed.time_fields, timestamps)
            },
        }
        return {name: values[name] for name in feed.raw_columns}

    def table(self, feed: Feed, size: int) -> list[dict]:
        records = [self.record(feed) for _ in range(size)]
        records += self.choices(records[: size // 10], k=size // 3)
        file_metadata = [
            (f"{feed.name}_{i}.csv", self.landing_time()) for i in range(40)
        ]
        rows = [
            record | dict(zip(["source_file", "landed_at"], self.choice(file_metadata)))
            for record in records
        ]
        first_file_rows = [
            record for record in rows if record["source_file"] == rows[0]["source_file"]
        ]
        resent_files = {
            "again.csv": first_file_rows[::-1],
            "nearly.csv": first_file_rows + first_file_rows[:1],
        }
        return rows + [
            record | {"source_file": name}
            for name, file_rows in resent_files.items()
            for record in file_rows
        ]

    def file(self, feed: Feed, file_index: int) -> dict:
        records = [
            self.record(feed).values() for _ in range(self.choice([0, 5, 30, 30]))
        ]
        lines = ["header", *(",".join(map(self.field, record)) for record in records)]
        lines += self.choice([[], [""], ["", ""]] * 4 + [["too,short"], ['"left open']])
        content = self.choice(["\n", "\r\n"]).join(lines) if file_index else ""
        path = self.choice(_FILE_NAMES[feed]).format(file_index)
        landed_at = datetime(2024, 3, 28, 12) + timedelta(hours=12 * self.randrange(8))
        return {"file_path": path, "landed_at": landed_at, "content": content}

    def field(self, value: str | None) -> str:
        text = self.choice(["", "NULL", "null"]) if value is None else value
        if set(text) & set(',"\r\n') or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text
