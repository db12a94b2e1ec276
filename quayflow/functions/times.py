"""Wall-clock timestamp functions: parsing and bucketing by hour, day and month.

The feeds have no time zone, so timestamps are ``timestamp_ntz``. Several built-ins (``date_trunc``,
``timestampdiff``, ``try_to_timestamp``, ``lit`` of a ``datetime``) convert through a time zone and
give wrong results around DST transitions. The functions here avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.functions.numbers import integer_divide

# YYYY-MM-DD HH:MM:SS in ASCII digits, from year 0001, with no leading or trailing characters.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def try_timestamp(text: Column | str) -> Column:
    """Parse ``text`` in the feeds' timestamp format; return null for any other input."""
    text = _to_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def mend_time_text(text: Column | str) -> Column:
    """Normalize a timestamp string: trim it, replace an ISO ``T`` and drop fractional seconds."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    space_separated = F.regexp_replace(trimmed, r"(?s)\A(.{10})T", "$1 ")
    return F.regexp_replace(space_separated, r"\.\d+\z", "")


def wall_clock(now: datetime) -> Column:
    """Return ``now`` as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{now.replace(tzinfo=None).isoformat()}'")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def period_index(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of a timestamp's ``minutes``-long period, from the start of year 1."""
    return integer_divide(
        seconds_between(wall_clock(datetime.min), timestamp), minutes * 60
    )


def hour_index(timestamp: Column | str) -> Column:
    """Return the index of a timestamp's clock hour, from the start of year 1."""
    return period_index(timestamp, 60)


def hour_start(index: Column | str) -> Column:
    """Return the start timestamp of the clock hour with the given ``hour_index``."""
    return F.timestamp_add("HOUR", _to_column(index), wall_clock(datetime.min))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed, signed: 10:59 to 11:01 is 1, and 10:50 to 10:10 is 0."""
    return hour_index(end) - hour_index(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")
