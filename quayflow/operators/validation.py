"""Row-level validation using ordered rules, each with a rejection reason."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.session import built_once


@dataclass(frozen=True)
class ValidationRule:
    """A rejection reason and its failure condition, built lazily because it needs a SparkSession."""

    reason: str
    condition: Callable[[], Column]

    @built_once
    def broken(self) -> Column:
        """Return whether a row violates the rule. A null condition is not a violation."""
        return F.coalesce(self.condition(), F.lit(False))


def required(column: str, reason: str) -> ValidationRule:
    """Build a rule that rejects nulls in ``column``."""
    return ValidationRule(reason, lambda: F.col(column).isNull())


def not_below(column: str, minimum: str | int, reason: str) -> ValidationRule:
    """Build a rule that rejects values below ``minimum``, a number or another column's name."""
    return ValidationRule(
        reason,
        lambda: F.col(column)
        < (F.col(minimum) if isinstance(minimum, str) else minimum),
    )


def one_of(column: str, allowed: Sequence[str], reason: str) -> ValidationRule:
    """Build a rule requiring an upper-case ``allowed`` value, ignoring case but not whitespace."""
    return ValidationRule(reason, lambda: ~F.upper(column).isin(*allowed))


@built_once
def error_reason(rules: tuple[ValidationRule, ...]) -> Column:
    """Return the reason for the first rule a row violates, or null for a valid row."""
    reasons = [F.when(rule.broken(), rule.reason) for rule in rules]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


@built_once
def is_clean(rules: tuple[ValidationRule, ...]) -> Column:
    """Return whether a row passes all rules."""
    return reduce(operator.and_, (~rule.broken() for rule in rules), F.lit(True))


def count_violations(rules: tuple[ValidationRule, ...]) -> Column:
    """Count the rules that a row violates."""
    return sum((rule.broken().cast("int") for rule in rules), F.lit(0))
