"""Port feed definitions: file patterns, schemas and validation rules.

Feeds are declarative. Loading, type conversion, validation and the data quality reports are
implemented once against ``Feed``, so adding a feed only requires a new definition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayflow.functions.numbers import INTEGER_DECIMAL, try_number
from quayflow.functions.times import hours_between, try_timestamp
from quayflow.operators.validation import (
    ValidationRule,
    error_reason,
    is_clean,
    not_below,
    one_of,
    required,
)
from quayflow.session import built_once


@dataclass(frozen=True)
class Field:
    """A mapping from a raw source column to a typed column."""

    raw_name: str
    name: str
    data_type: DataType
    convert: Callable[[Column], Column] | None = None

    def typed(self) -> Column:
        """Return the expression that converts the raw column to its typed value."""
        raw_col = F.col(self.raw_name)
        return (self.convert(raw_col) if self.convert else raw_col).alias(self.name)


@dataclass(frozen=True)
class DerivedColumn:
    """A typed column that is computed from other typed columns."""

    name: str
    data_type: DataType
    value: Callable[[], Column]


def text(name: str, convert: Callable[[Column], Column] | None = None) -> Field:
    """Define a string field."""
    return Field(name, name, StringType(), convert)


def timestamp_field(name: str) -> Field:
    """Define a ``timestamp_ntz`` field. Unparseable values become null."""
    return Field(name, name, TimestampNTZType(), try_timestamp)


def number(raw_name: str, name: str) -> Field:
    """Define an integer-valued decimal field. Unparseable values become null."""
    return Field(raw_name, name, INTEGER_DECIMAL, try_number)


@dataclass(frozen=True)
class Feed:
    """A record type ingested from CSV files. Methods accept both batch and streaming DataFrames.

    ``file_pattern`` must match a file's entire path relative to the landing folder. ``fields`` are
    in file order. ``event_time`` names the timestamp whose date the clean table is clustered by.
    """

    name: str
    file_pattern: str
    fields: tuple[Field, ...]
    rules: tuple[ValidationRule, ...]
    event_time: str
    derived: tuple[DerivedColumn, ...] = ()

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw_name for field in self.fields]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.raw_columns]
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def schema(self) -> StructType:
        typed_columns = (*self.fields, *self.derived)
        return StructType(
            [StructField(column.name, column.data_type) for column in typed_columns]
        )

    @property
    def time_fields(self) -> list[Field]:
        return [field for field in self.fields if field.data_type == TimestampNTZType()]

    def takes(self, path: Column) -> Column:
        """Check whether ``path``, relative to the landing folder, matches this feed's pattern."""
        return path.rlike(rf"(?d)\A(?:{self.file_pattern})\z")

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Convert raw rows to the typed schema, dropping none. Extra columns pass through last."""
        extra_columns = [
            name for name in raw_df.columns if name not in self.raw_columns
        ]
        conversions, output_columns = self._typing_steps()
        return raw_df.select(*conversions, *extra_columns).select(
            *output_columns, *extra_columns
        )

    @built_once
    def _typing_steps(self) -> tuple[list[Column], list[Column]]:
        conversions = [
            field.typed() for field in self.fields if field not in self.time_fields
        ]
        # Predicate pushdown inlines a projection's expressions, which would reparse each timestamp
        # for every rule that references it. A generator acts as a pushdown barrier.
        timestamps = F.inline(
            F.array(F.struct(*[field.typed() for field in self.time_fields]))
        )
        derived = [column.value().alias(column.name) for column in self.derived]
        return [*conversions, timestamps], [
            *(F.col(field.name) for field in self.fields),
            *derived,
        ]

    def checked(self, raw_df: DataFrame) -> DataFrame:
        """Return typed rows with an ``error_reason`` column, which is null for valid rows."""
        return self.typed(raw_df).withColumn("error_reason", error_reason(self.rules))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass all validation rules. Duplicates are preserved."""
        return self.typed(raw_df).filter(is_clean(self.rules))

    def rejected_text(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, as raw strings with their ``error_reason``."""
        validated_df = self.checked(
            raw_df.select(*self.raw_columns, F.struct("*").alias("original"))
        )
        return validated_df.filter(F.col("error_reason").isNotNull()).select(
            "original.*", "error_reason"
        )


# Valid customs clearance statuses for a container.
CLEARED, HOLD, SCAN_REQUIRED = CLEARANCE_STATUSES = ("CLEARED", "HOLD", "SCAN_REQUIRED")

# Sentinel IDs for unreadable container numbers and for empty-container repositioning.
PLACEHOLDER_CONTAINER = "XXXU0000000"
REPOSITIONING_SHIPMENT = "EMPTY-REPO"

# The file patterns, column names and error reasons below are part of the upstream data contract.
MOVEMENTS = Feed(
    name="movements",
    file_pattern=r"container_movement.*\.csv",
    fields=(
        text("container_id"),
        text("shipment_id"),
        text("terminal_id"),
        timestamp_field("arrival_time"),
        timestamp_field("departure_time"),
        text("status", F.upper),
        text("gate_id"),
        text("crane_id"),
        number("weight", "weight_kg"),
    ),
    derived=(
        DerivedColumn(
            "dwell_hours",
            LongType(),
            lambda: hours_between("arrival_time", "departure_time"),
        ),
    ),
    rules=(
        required("container_id", "MISSING_CONTAINER_ID"),
        required("arrival_time", "INVALID_ARRIVAL_TIME"),
        required("departure_time", "INVALID_DEPARTURE_TIME"),
        not_below("dwell_hours", 0, "NEGATIVE_DWELL_TIME"),
        required("shipment_id", "UNKNOWN"),
    ),
    event_time="arrival_time",
)

SHIPMENTS = Feed(
    name="shipments",
    file_pattern=r"shipment_details.*\.csv",
    fields=(
        text("shipment_id"),
        text("vessel_name"),
        text("carrier"),
        text("origin_port"),
        text("destination_port"),
        timestamp_field("eta"),
        timestamp_field("etd"),
        text("voyage_no"),
    ),
    rules=(
        required("shipment_id", "MISSING_SHIPMENT_ID"),
        required("eta", "INVALID_ETA"),
        required("etd", "INVALID_ETD"),
        not_below("etd", "eta", "ETD_BEFORE_ETA"),
    ),
    event_time="eta",
)

CUSTOMS = Feed(
    name="customs",
    file_pattern=r".*customs_data.*\.csv",
    fields=(
        text("container_id"),
        text("import_export"),
        text("clearance_status"),
        timestamp_field("clearance_time"),
        text("officer_id"),
        text("tariff_code"),
    ),
    rules=(
        required("container_id", "MISSING_CONTAINER_ID"),
        required("clearance_time", "INVALID_CLEARANCE_TIME"),
        required("clearance_status", "MISSING_CLEARANCE"),
        one_of("clearance_status", CLEARANCE_STATUSES, "UNKNOWN_CLEARANCE_STATUS"),
    ),
    event_time="clearance_time",
)

FEEDS = (MOVEMENTS, SHIPMENTS, CUSTOMS)


def build_typed_schema(columns: Iterable[str]) -> StructType:
    """Build a schema by looking up the given typed columns across all feeds."""
    fields_by_name = {field.name: field for feed in FEEDS for field in feed.schema}
    return StructType([fields_by_name[name] for name in columns])
