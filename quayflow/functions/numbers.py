"""Numeric parsing and rounding. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INTEGER_DECIMAL = DecimalType(38, 0)

_MANTISSA = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_PATTERN = _MANTISSA + r" *+\z"
_SCIENTIFIC_PATTERN = _MANTISSA + r"[eE]([+-]?+\d++) *+\z"
_ZERO_MANTISSA = r"\A[ +\-0.]++[eE]"


def try_number(text: Column) -> Column:
    """Parse ``text`` and round it to an integer; return null if invalid or over 38 digits.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    """
    parsed = text.try_cast(INTEGER_DECIMAL)
    # The cast rejects 0e99 and would expand 1e-999999999 digit by digit; short-circuit both to 0.
    exponent = F.regexp_extract(text, _SCIENTIFIC_PATTERN, 1).try_cast("double")
    rounds_to_zero = text.rlike(_ZERO_MANTISSA) | (exponent < -F.length(text))
    parsed_scientific = F.when(
        rounds_to_zero, F.lit(0).cast(INTEGER_DECIMAL)
    ).otherwise(parsed)
    return F.when(text.rlike(_PLAIN_PATTERN), parsed).when(
        text.rlike(_SCIENTIFIC_PATTERN), parsed_scientific
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def split_digits(number: Column) -> tuple[Column, Column]:
    """Split an integer into its high and low 19 digits, so each can be summed without overflow."""
    low = number % _split_base()
    return ((number - low) / _split_base()).cast(INTEGER_DECIMAL), low.cast(
        INTEGER_DECIMAL
    )


def combine_digits(high: Column, low: Column) -> Column:
    """Recombine sums of ``split_digits`` parts. The result is null only if it exceeds 38 digits."""
    carry, low = split_digits(low)
    # Move one unit from the high part to the low, so the product overflows only if the result does.
    sign = F.signum(high + carry).cast("int")
    return F.try_add(
        F.try_multiply(high + carry - sign, _split_base()), sign * _split_base() + low
    )


def _split_base() -> Column:
    return F.lit(Decimal(10**19))


def percentage(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for counts, to two decimals, without intermediate rounding."""
    basis_points = integer_divide(part * 20000 + total, total * 2)
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def to_whole(value: Column | str) -> Column:
    """Round to the nearest integer, as stored in the gold tables. A plain cast would truncate."""
    return F.round(value).cast("long")
