"""Backtests that train models on an extract's earlier rows and compare predictions with actuals.

Predictors are saved to ``model_path``, which defaults to a new path in the shared folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS
from quayflow.functions.times import wall_clock
from quayflow.models import anomalies, predictors
from quayflow.models.forecast import forecast_arrivals
from quayflow.plans.kpis import daily_throughput
from quayflow.queries.replay import FINAL_RUN_TIME
from quayflow.scratch import materialize, new_scratch_path
from quayflow.sources.extracts import Extract

TRAINING_CUTOFF = datetime(2024, 3, 1)
FORECAST_START_DATE = date(2024, 3, 11)


def predict_dwell(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict dwell time at arrival for each container in the holdout period."""
    extract = Extract(spark, data_dir)
    cutoff = wall_clock(train_before)
    movements = extract.clean(MOVEMENTS)
    shipments = extract.clean(SHIPMENTS)
    train_df = movements.filter(
        (F.col("arrival_time") < cutoff) & (F.col("departure_time") < cutoff)
    )
    model = predictors.train_dwell(train_df, shipments)
    model.save(model_path or new_scratch_path(spark, "dwell-model"))
    scored_df = predictors.score_dwell(
        model, movements.filter(F.col("arrival_time") >= cutoff), shipments
    )
    id_columns = ["container_id", "shipment_id", "terminal_id"]
    return scored_df.select(
        *id_columns, "arrival_time", "dwell_hours", "predicted_hours"
    )


def predict_inspection(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout customs decision is a hold or a scan order."""
    customs = Extract(spark, data_dir).clean(CUSTOMS)
    is_before_cutoff = F.col("clearance_time") < wall_clock(train_before)
    model = predictors.train_inspection(customs.filter(is_before_cutoff))
    model.save(model_path or new_scratch_path(spark, "inspection-model"))
    holdout_df = customs.filter(~is_before_cutoff).select(
        "container_id",
        "clearance_time",
        "import_export",
        "tariff_code",
        predictors.is_inspected().alias("inspected"),
    )
    return predictors.score_inspection(model, holdout_df)


def predict_shipment_delay(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout shipment arrives after its ETA."""
    extract = Extract(spark, data_dir)
    shipments = predictors.with_delay(
        extract.clean(SHIPMENTS), extract.clean(MOVEMENTS)
    )
    is_before_cutoff = F.col("eta") < wall_clock(train_before)
    model = predictors.train_delay(shipments.filter(is_before_cutoff))
    model.save(model_path or new_scratch_path(spark, "delay-model"))
    scored_df = predictors.score_delay(model, shipments.filter(~is_before_cutoff))
    return scored_df.select("shipment_id", "carrier", "eta", "delayed", "delay_risk")


def forecast_throughput(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each terminal's arrivals for the two weeks from ``start_date``."""
    throughput_df = materialize(
        daily_throughput(Extract(spark, data_dir).clean(MOVEMENTS))
    )
    join_keys = ["terminal_id", "event_date"]
    actual_count = F.zeroifnull("container_count")
    joined_df = forecast_arrivals(throughput_df, start_date).join(
        throughput_df, join_keys, "left"
    )
    return joined_df.select(
        *join_keys, actual_count.alias("actual_count"), "forecast_count"
    )


def unusual_terminal_days(
    spark: SparkSession, data_dir: str, now: datetime = FINAL_RUN_TIME
) -> DataFrame:
    """Score each terminal's daily metrics up to ``now`` and flag anomalies."""
    extract = Extract(spark, data_dir)
    daily_metrics_df = anomalies.daily_terminal_metrics(
        extract.checked(MOVEMENTS), extract.clean(CUSTOMS), now.date()
    )
    return anomalies.score_days(daily_metrics_df)
