"""Forecast daily container arrivals per terminal.

A single terminal's daily counts are dominated by individual vessel calls, so trend and weekly
seasonality are estimated for the whole port. Only the share of port volume is estimated per
terminal. The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.scratch import materialize

# The trend is shrunk by half when the observed dates have this weighted standard deviation.
_TREND_SHRINKAGE_DAYS = 10
# Weight of an idle pseudo-observation, so that very old activity alone gives a forecast of zero.
_IDLE_WEIGHT = 0.1


def forecast_arrivals(
    throughput: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_days: float = 42,
) -> DataFrame:
    """Return ``forecast_count`` per terminal and day from ``start_date``, using only earlier data.

    Every non-null terminal with an earlier movement gets a forecast. Terminals that have mostly
    been idle get zeros.
    """
    history = throughput.filter(
        F.col("terminal_id").isNotNull() & (F.col("event_date") < start_date)
    )
    history = history.withColumn("day", F.datediff("event_date", F.lit(start_date)))
    port_totals = history.groupBy("day").agg(F.sum("container_count").alias("total"))
    port_totals = materialize(
        port_totals.withColumn("weight", F.pow(2.0, F.col("day") / half_life_days))
    )
    expected_total = _forecast_port_total(port_totals)
    port_totals = port_totals.withColumn("expected", expected_total).filter(
        F.col("expected") > 0
    )
    half_weight = (
        (port_totals.agg(F.sum("weight")).first()[0] or 0) + _IDLE_WEIGHT
    ) / 2

    # Use the weighted median share, which minimises absolute error. Idle days have no row and would
    # sort last, so the median is 0 if a terminal's cumulative weight never reaches half the total.
    share = F.col("container_count") / F.col("expected")
    running_weight = F.sum("weight").over(
        Window.partitionBy("terminal_id").orderBy(share.desc())
    )
    return (
        history.join(port_totals, "day", "left")
        .withColumn("share", F.when(running_weight >= half_weight, share))
        .groupBy("terminal_id")
        .agg(F.zeroifnull(F.max("share")).alias("share"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .select(
            "terminal_id",
            F.date_add(F.lit(start_date), "day").alias("event_date"),
            (F.col("share") * expected_total).alias("forecast_count"),
        )
    )


def _forecast_port_total(port_totals: DataFrame) -> Column:
    """Return the expected port total per ``day`` (0 = forecast start) as seasonality times trend.

    Days are also weighted by volume, so outlier dates with few movements do not distort the fit.
    """
    day = F.col("day").cast("double")
    weight = F.col("weight") * F.col("total")
    weekday = F.pmod("day", F.lit(7))
    mean_total = F.zeroifnull(
        F.try_divide(F.sum(weight * F.col("total")), F.sum(weight))
    )
    weekday_means = dict(port_totals.groupBy(weekday).agg(mean_total).collect())
    seasonality = F.lit([weekday_means.get(i, 0.0) for i in range(7)])[weekday]

    level = F.try_divide("total", seasonality)
    moments = [day, level, day * day, day * level]
    means = [
        F.zeroifnull(F.try_divide(F.sum(weight * expr), F.sum(weight)))
        for expr in moments
    ]
    mean_x, mean_y, mean_xx, mean_xy = port_totals.agg(*means).first()
    slope = (mean_xy - mean_x * mean_y) / (
        mean_xx - mean_x**2 + _TREND_SHRINKAGE_DAYS**2
    )
    return seasonality * F.greatest(
        1 + slope / (mean_y or 1) * (day - mean_x), F.lit(0.0)
    )
