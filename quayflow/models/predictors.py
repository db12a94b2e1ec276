"""Predict dwell times, inspections and delays.

Each ``train_`` function returns a Spark ML ``PipelineModel``. Save it with ``model.save(path)``,
and pass ``PipelineModel.load(path)`` to the matching ``score_`` function later.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.feeds import CLEARED, REPOSITIONING_SHIPMENT
from quayflow.models.linear import Features, fit, predict
from quayflow.operators.skew import skew_aware_lookup
from quayflow.plans.customs import status, tariff_chapter
from quayflow.plans.shipments import is_on_time, with_actual_arrival

_WEIGHT_BAND_KG = 5_000
_MAX_WEIGHT_KG = 40_000


def _dwell_features() -> Features:
    """Return the dwell features, limited to what is known when the container arrives."""
    num_buckets = _MAX_WEIGHT_KG // _WEIGHT_BAND_KG
    weight = F.col("weight_kg").cast("double")
    return {
        "terminal": F.upper(F.trim("terminal_id")),
        "carrier": F.upper(F.trim("carrier")),
        "weekday": F.weekday(F.col("arrival_time").cast("date")),
        "weight": F.width_bucket(weight, F.lit(0), F.lit(_MAX_WEIGHT_KG), num_buckets),
        "empty": F.col("shipment_id") == REPOSITIONING_SHIPMENT,
    }


def _with_carrier(movements: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``carrier`` to movements, using one carrier per shipment to avoid join fan-out."""
    carriers = shipments.groupBy("shipment_id").agg(F.max("carrier").alias("carrier"))
    return skew_aware_lookup(movements, carriers, ["shipment_id"])


def train_dwell(movements: DataFrame, shipments: DataFrame) -> PipelineModel:
    """Train a dwell time model on completed stays.

    The target is log-transformed, so effects are multiplicative, a few very long stays do not
    dominate, and the prediction is a typical dwell time rather than the mean.
    """
    df = _with_carrier(movements, shipments)
    return fit(df, _dwell_features(), F.log1p("dwell_hours"), "gaussian", ridge=10)


def score_dwell(
    model: PipelineModel, movements: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add ``predicted_hours`` to movements, including those that have not departed yet."""
    df = _with_carrier(movements, shipments)
    scored = predict(df, _dwell_features(), model, "log_hours")
    hours = F.greatest(F.expm1("log_hours"), F.lit(0.0))
    return scored.select(*movements.columns, hours.alias("predicted_hours"))


def is_inspected() -> Column:
    """Return whether a validated customs decision is a hold or a scan order."""
    return status() != CLEARED


def _inspection_features() -> Features:
    return {"chapter": tariff_chapter(), "direction": F.upper(F.trim("import_export"))}


def train_inspection(customs: DataFrame) -> PipelineModel:
    """Train on past decisions to predict holds and scans from tariff chapter and direction."""
    return fit(customs, _inspection_features(), is_inspected(), "binomial", ridge=2)


def score_inspection(model: PipelineModel, declarations: DataFrame) -> DataFrame:
    """Add ``risk`` to rows that have a ``tariff_code`` and ``import_export``."""
    return predict(declarations, _inspection_features(), model, "risk")


def with_delay(shipments: DataFrame, movements: DataFrame) -> DataFrame:
    """Add ``delayed``, which is null until the shipment's first container arrives."""
    return with_actual_arrival(shipments, movements, "left").withColumn(
        "delayed", ~is_on_time()
    )


def _delay_features() -> Features:
    return {
        name: F.upper(F.trim(name))
        for name in ("carrier", "origin_port", "destination_port")
    }


def train_delay(shipments_with_delay: DataFrame) -> PipelineModel:
    """Train a model that predicts delays from carrier, origin and destination.

    Delays of shipments on the same vessel are correlated, which lowers the effective sample size,
    so regularization is stronger than usual.
    """
    labelled = shipments_with_delay.filter(F.col("delayed").isNotNull())
    return fit(labelled, _delay_features(), F.col("delayed"), "binomial", ridge=25)


def score_delay(model: PipelineModel, shipments: DataFrame) -> DataFrame:
    """Add ``delay_risk`` to announced shipments."""
    return predict(shipments, _delay_features(), model, "delay_risk")
