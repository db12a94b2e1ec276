"""Terminal, crane and gate activity over time.

All window functions run over pre-aggregated time buckets, so window size is independent of traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.functions.times import truncate_to_day, period_index, seconds_between


def throughput_trend(throughput: DataFrame) -> DataFrame:
    """Add a rolling 7-day total, the week-ago count and a running total to daily throughput."""
    daily_window = Window.partitionBy("terminal_id").orderBy(F.unix_date("event_date"))

    def sum_over_days(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("container_count").over(
                daily_window.rangeBetween(start_offset, end_offset)
            )
        )

    return throughput.withColumns(
        {
            "last_7_days": sum_over_days(-6, 0),
            "week_ago_count": sum_over_days(-7, -7),
            "running_total": sum_over_days(Window.unboundedPreceding, 0),
        }
    )


def sessionize_crane_lifts(
    movements: DataFrame, max_gap_minutes: int = 30
) -> DataFrame:
    """Group each crane's lifts into sessions, split by gaps longer than ``max_gap_minutes``.

    Lifts are pre-aggregated into time buckets of ``max_gap_minutes``. No gap within a bucket can
    exceed the limit, so only the gaps between buckets need checking.
    """
    crane_keys = ["terminal_id", "crane_id"]
    crane_window = Window.partitionBy(*crane_keys).orderBy("first_lift")
    gap_seconds = seconds_between(F.lag("last_lift").over(crane_window), "first_lift")
    duration_seconds = seconds_between("spell_start", "spell_end")
    return (
        movements.dropna(subset=crane_keys)
        .select(*crane_keys, "container_id", "arrival_time")
        .distinct()
        .groupBy(
            *crane_keys, period_index("arrival_time", max_gap_minutes).alias("period")
        )
        .agg(
            F.min("arrival_time").alias("first_lift"),
            F.max("arrival_time").alias("last_lift"),
            F.count("*").alias("lifts"),
        )
        .withColumn("after_break", gap_seconds > max_gap_minutes * 60)
        .withColumn("spell", F.count_if("after_break").over(crane_window))
        .groupBy(*crane_keys, "spell")
        .agg(
            F.min("first_lift").alias("spell_start"),
            F.max("last_lift").alias("spell_end"),
            F.sum("lifts").alias("lifts"),
        )
        .withColumn(
            "lifts_per_hour", F.try_divide(F.col("lifts") * 3600, duration_seconds)
        )
        .drop("spell")
    )


def compute_gate_peaks(movements: DataFrame) -> DataFrame:
    """Return the departure count and peak hour per gate and day. Ties go to the earliest hour."""
    departure_date = truncate_to_day("departure_time").alias("departure_date")
    peak = F.max(F.struct("in_hour", (-F.col("hour")).alias("earliness")))
    return (
        movements.groupBy(
            "terminal_id",
            "gate_id",
            departure_date,
            F.hour("departure_time").alias("hour"),
        )
        .agg(F.count("*").alias("in_hour"))
        .groupBy("terminal_id", "gate_id", "departure_date")
        .agg(
            F.sum("in_hour").alias("departures"),
            (-peak["earliness"]).alias("peak_hour"),
            F.max("in_hour").alias("peak_departures"),
        )
    )
