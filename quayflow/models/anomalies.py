"""Anomaly detection on daily terminal metrics.

Each terminal's baseline uses medians and median absolute deviations (MAD), which are robust to the
anomalies themselves. Window functions run over daily aggregates, never over individual movements.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.functions.times import truncate_to_day
from quayflow.operators.frames import union_by_name
from quayflow.plans.customs import with_arrival
from quayflow.scratch import materialize

# The service period spans the first to the last day reaching this share of peak volume, both alone
# and over this many days on either side. Dates outside it are outliers, e.g. from a wrong year.
_CONTEXT_WINDOW_DAYS = 14
_SERVICE_SHARE = 0.05
# Pseudo-count that smooths a day's rejection rate towards the terminal's overall rate.
_PRIOR_ROWS = 5
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826


class _Metric(NamedTuple):
    """A roughly normally distributed daily value, its weight, and a minimum standard deviation."""

    value: Column
    weight: Column
    least_spread: float


def daily_terminal_metrics(
    checked_movements: DataFrame, customs: DataFrame, today: date | None = None
) -> DataFrame:
    """Aggregate throughput, dwell time, customs waits and rejections per terminal and day.

    Each terminal has a row for every day from its first day ``in_service`` to ``today`` (default:
    the end of the service period), so outages of any length show up, including ongoing ones.

    A rejected movement with no parseable arrival time is counted on its landing date. A decision is
    attributed to the terminal of its container's latest arrival. Hours are geometric means.
    """
    is_valid = F.col("error_reason").isNull()
    movements = checked_movements.select(
        "terminal_id",
        truncate_to_day(F.coalesce("arrival_time", "landed_at")).alias("event_date"),
        is_valid.alias("passed"),
        F.when(is_valid, F.col("dwell_hours")).alias("dwell_hours"),
    )
    decisions = with_arrival(
        customs, checked_movements.filter(is_valid), "terminal_id"
    ).select(
        "terminal_id",
        truncate_to_day("clearance_time").alias("event_date"),
        "clearance_hours",
    )
    aggregates = {
        "movements": F.count_if("passed"),
        "rejected": F.count_if(~F.col("passed")),
        "decisions": F.count("clearance_hours"),
        "dwell_hours": F.expm1(F.avg(F.log1p("dwell_hours"))),
        "clearance_hours": F.expm1(F.avg(F.log1p("clearance_hours"))),
    }
    active_days = materialize(
        union_by_name([movements, decisions])
        .filter(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", "event_date")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    start_date, end_date = _find_service_period(active_days)
    end_date = F.lit(today or end_date).cast("date")
    in_service = (
        F.col("event_date").between(F.lit(start_date), end_date).eqNullSafe(True)
    )
    date_spine = (
        active_days.filter(in_service)
        .groupBy("terminal_id")
        .agg(F.explode(F.sequence(F.min("event_date"), end_date)).alias("event_date"))
    )
    return (
        active_days.join(date_spine, ["terminal_id", "event_date"], "full")
        .fillna(0, ["movements", "rejected", "decisions"])
        .withColumn("in_service", in_service)
    )


def _find_service_period(active_days: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last service dates, capping daily volume to ignore bad-date spikes."""
    window = Window.orderBy(F.unix_date("event_date"))
    window = window.rangeBetween(-_CONTEXT_WINDOW_DAYS, _CONTEXT_WINDOW_DAYS)
    peak_daily_avg = F.col("best") / (2 * _CONTEXT_WINDOW_DAYS + 1)
    return (
        active_days.groupBy("event_date")
        .agg(F.sum(F.col("movements") + F.col("rejected")).alias("rows"))
        .withColumn("nearby", F.sum("rows").over(window))
        .withColumn("best", F.max("nearby").over(Window.partitionBy()))
        .withColumn("nearby", F.sum(F.least("rows", peak_daily_avg)).over(window))
        .filter(F.col("nearby") >= F.col("best") * _SERVICE_SHARE)
        .filter(F.col("rows") >= peak_daily_avg * _SERVICE_SHARE)
        .agg(F.min("event_date"), F.max("event_date"))
        .first()
    )


def score_days(
    daily_metrics: DataFrame, threshold: float = 4.5, min_days: int = 14
) -> DataFrame:
    """Add a robust z-score for each metric to the output of ``daily_terminal_metrics``.

    ``score`` is the L2 norm of the four z-scores, and ``main_cause`` names the largest in magnitude.
    ``is_unusual`` flags scores above ``threshold``. All are null unless ``is_judged``, which excludes
    days outside the service period and terminals with fewer than ``min_days`` active days.
    """
    by_terminal = Window.partitionBy("terminal_id")
    metrics = _build_metrics()
    residuals, z_scores = {}, {}
    for name, (value, weight, min_sigma) in metrics.items():
        z_col = f"{name}_z"
        eligible_value = F.when(F.col("is_judged"), value)
        residuals[z_col] = (
            eligible_value - _baseline_median(value).over(by_terminal)
        ) * weight
        sigma = _baseline_median(F.abs(z_col)).over(by_terminal) * _MAD_TO_SIGMA
        z_scores[z_col] = F.col(z_col) / F.greatest(sigma, F.lit(min_sigma))

    abs_z = {name: F.abs(F.zeroifnull(f"{name}_z")) for name in metrics}
    causes = [
        F.struct(abs_z[name].alias("size"), F.lit(name).alias("name")) for name in abs_z
    ]
    l2_norm = F.sqrt(sum(z * z for z in abs_z.values()))
    return (
        _with_context(daily_metrics, min_days)
        .withColumns(residuals)
        .withColumns(z_scores)
        .withColumn("score", F.when(F.col("is_judged"), l2_norm))
        .withColumn(
            "main_cause", F.when(F.col("score") > 0, F.greatest(*causes)["name"])
        )
        .withColumn("is_unusual", F.col("score") > threshold)
        .drop("in_service", "is_working", "rhythm")
    )


def _build_metrics() -> dict[str, _Metric]:
    by_terminal = Window.partitionBy("terminal_id")
    movements = F.col("movements")
    decisions = F.col("decisions")
    reported = movements + F.col("rejected")
    base_rate = F.try_divide(
        F.sum("rejected").over(by_terminal), F.sum(reported).over(by_terminal)
    )
    smoothed_rate = (F.col("rejected") + base_rate * _PRIOR_ROWS) / (
        reported + _PRIOR_ROWS
    )
    rejections = F.when(reported > 0, F.asin(F.sqrt(smoothed_rate)))
    return {
        "throughput": _Metric(F.log1p(movements / F.col("rhythm")), F.lit(1), 0.2),
        "dwell": _Metric(
            F.log1p("dwell_hours"), _reliability_weight(movements, 10), 0.1
        ),
        "customs_wait": _Metric(
            F.log1p("clearance_hours"), _reliability_weight(decisions, 10), 0.1
        ),
        "rejections": _Metric(rejections, _reliability_weight(reported, 100), 0.05),
    }


def _reliability_weight(row_count: Column, half_saturation: int) -> Column:
    """Down-weight noisy small-sample means. The weight nears 1 well above ``half_saturation`` rows."""
    return F.sqrt(row_count / (row_count + half_saturation))


def _with_context(daily_metrics: DataFrame, min_days: int) -> DataFrame:
    """Add eligibility flags and weekday seasonality (``rhythm``), so quiet Sundays aren't flagged."""
    by_terminal = Window.partitionBy("terminal_id")
    by_weekday = Window.partitionBy("terminal_id", F.weekday("event_date"))
    rolling_week = by_terminal.orderBy(F.unix_date("event_date")).rangeBetween(-3, 3)
    has_history = F.count_if(F.col("movements") > 0).over(by_terminal) >= min_days
    baseline = _baseline_median(F.col("movements"))
    return (
        daily_metrics.withColumn("is_judged", F.col("in_service") & has_history)
        .withColumn(
            "is_working",
            F.col("is_judged") & (F.sum("movements").over(rolling_week) > 0),
        )
        .withColumn(
            "rhythm", (baseline.over(by_weekday) + 1) / (baseline.over(by_terminal) + 1)
        )
    )


def _baseline_median(value: Column) -> Column:
    """Return the median over active weeks only, so a long outage cannot become the baseline."""
    return F.median(F.when(F.col("is_working"), value))
