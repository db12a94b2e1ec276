"""Test that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quayflow.feeds import CUSTOMS, MOVEMENTS, SHIPMENTS
from quayflow.models import anomalies, linear, predictors
from quayflow.models.forecast import forecast_arrivals
from quayflow.queries import learning
from quayflow.sources.extracts import Extract
from tests.made_up import make_raw_df, row, write_extract
from tests.support import assert_same_rows, get_data_dir, make_df, fetch_sql_rows

THROUGHPUT_SCHEMA = "terminal_id string, event_date date, container_count long"
MONDAY = date(2024, 3, 11)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_dwell_model_beats_median_and_scores_without_departure_after_reload(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.01")
    model_path = str(tmp_path / "model")
    predictions_df = learning.predict_dwell(spark, data_dir, model_path=model_path)
    ((median,),) = fetch_sql_rows(
        data_dir,
        "SELECT median(dwell_hours) FROM movements WHERE departure_time < '2024-03-01'",
    )
    stays = predictions_df.toPandas()
    mae = (stays.dwell_hours - stays.predicted_hours).abs().mean()
    assert mae <= 0.9 * (stays.dwell_hours - median).abs().mean()

    extract = Extract(spark, data_dir)
    holdout_df = extract.clean(MOVEMENTS).where("arrival_time >= '2024-03-01'")
    features_df = holdout_df.select(*predictions_df.columns[:4], "weight_kg")
    rescored_df = predictors.score_dwell(
        PipelineModel.load(model_path), features_df, extract.clean(SHIPMENTS)
    )
    assert_same_rows(rescored_df.drop("weight_kg"), predictions_df.drop("dwell_hours"))


def test_inspection_risk_meets_auc_threshold(spark):
    decisions = learning.predict_inspection(spark, get_data_dir("sf0.01")).toPandas()
    assert area_under_curve(decisions.inspected, decisions.risk) >= 0.65


def test_delay_risk_meets_auc_threshold(spark):
    scored_df = learning.predict_shipment_delay(spark, get_data_dir("sf0.01"))
    arrived = scored_df.dropna(subset="delayed").toPandas()
    assert area_under_curve(arrived.delayed, arrived.delay_risk) >= 0.58


@pytest.mark.parametrize(
    ("query", "later_rows", "highest"),
    [
        (
            learning.predict_dwell,
            """SELECT container_id, shipment_id, terminal_id, arrival_time, dwell_hours
               FROM movements WHERE arrival_time >= '2024-03-01'""",
            10_000,
        ),
        (
            learning.predict_inspection,
            """SELECT container_id, clearance_time, import_export, tariff_code,
                      decision <> 'CLEARED'
               FROM customs WHERE clearance_time >= '2024-03-01'""",
            1,
        ),
        (
            learning.predict_shipment_delay,
            """SELECT shipment_id, carrier, eta, eta < (
                   SELECT min(arrival_time) FROM movements WHERE shipment_id = s.shipment_id)
               FROM shipments s WHERE eta >= '2024-03-01'""",
            1,
        ),
    ],
    ids=["dwell", "inspection", "delay"],
)
def test_each_holdout_row_gets_one_prediction(
    spark, awkward_extract, query, later_rows, highest
):
    predictions = query(spark, awkward_extract).collect()
    assert_same_rows(
        [r[:-1] for r in predictions], fetch_sql_rows(awkward_extract, later_rows)
    )
    assert all(0 <= r[-1] <= highest for r in predictions)


@pytest.mark.parametrize(
    ("examples", "risk"), [(0, 0.5), (20, 0)], ids=["no_rows", "one_label"]
)
def test_training_on_empty_or_single_class_data(spark, examples, risk):
    train_df = CUSTOMS.clean(make_raw_df(spark, CUSTOMS, [row(CUSTOMS)] * examples))
    declarations = [(None, None), ("99", "SIDEWAYS")]
    unseen_df = make_df(spark, declarations, "tariff_code string, import_export string")
    scored_df = predictors.score_inspection(
        predictors.train_inspection(train_df), unseen_df
    )
    assert [r.risk for r in scored_df.collect()] == pytest.approx(
        [risk, risk], abs=0.01
    )


def test_high_cardinality_feature_values_are_preserved(spark):
    value = (
        F.when(F.col("id") < 10_000, F.col("id") % 5_000).otherwise(-1).alias("value")
    )
    df = spark.range(110_000).select(value, F.least("id", F.lit(10_000)).alias("noise"))
    features = {"value": F.col("value"), "noise": F.col("noise") >= 5_000}
    label = F.when(F.col("value") < 0, 9).otherwise(F.col("value") % 2)
    model = linear.fit(df, features, label, "gaussian", ridge=0.01)
    predictions_df = linear.predict(df, features, model, "guess")
    assert predictions_df.where(F.abs(F.col("guess") - label) > 0.3).count() < 200


def test_forecast_uses_full_history(spark):
    recent = [("T1", MONDAY - timedelta(days_ago), 100) for days_ago in range(1, 15)]
    old = [("T1", MONDAY - timedelta(days_ago), 50) for days_ago in range(100, 200)]
    flat_forecast, rising_forecast = (
        forecast_arrivals(make_df(spark, history, THROUGHPUT_SCHEMA), MONDAY)
        .tail(1)[0]
        .forecast_count
        for history in (recent, recent + old)
    )
    assert flat_forecast == pytest.approx(100) and rising_forecast > 103


def test_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    daily_rows = fetch_sql_rows(
        data_dir,
        "SELECT terminal_id, arrival_time::DATE, count(*) FROM movements GROUP BY ALL",
    )
    counts = {(terminal, day): count for terminal, day, count in daily_rows}
    terminals = {
        terminal for terminal, day in counts if terminal is not None and day < MONDAY
    }
    expected_keys = [
        (name, MONDAY + timedelta(offset)) for name in terminals for offset in range(14)
    ]
    forecast = learning.forecast_throughput(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in forecast], [(*key, counts.get(key, 0)) for key in expected_keys]
    )

    error = naive_error = 0
    for terminal, day, actual, predicted in forecast:
        error += abs(actual - predicted)
        last_week_count = counts.get(
            (terminal, MONDAY + timedelta(day.weekday() - 7)), 0
        )
        naive_error += abs(actual - last_week_count)
    assert error < naive_error


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    weekly_pattern = [100, 100, 100, 100, 100, 100, 0]
    history = [
        ("T1", MONDAY - timedelta(days_ago), weekly_pattern[-days_ago % 7])
        for days_ago in range(1, 85)
    ]
    history += [("closed", date(2000, 1, 1), 5), (None, MONDAY - timedelta(1), 999)]
    future = [("T1", MONDAY, 10**6), ("new", MONDAY, 1)]
    forecast_df = forecast_arrivals(
        make_df(spark, history + future, THROUGHPUT_SCHEMA), MONDAY, horizon_days=7
    )
    assert [r[2] for r in sorted(forecast_df.collect())] == pytest.approx(
        weekly_pattern + [0] * 7, rel=0.06
    )
    assert_same_rows(
        forecast_df,
        forecast_arrivals(make_df(spark, history, THROUGHPUT_SCHEMA), MONDAY, 7),
    )
    inactive_forecast_df = forecast_arrivals(
        make_df(spark, history[-2:], THROUGHPUT_SCHEMA), MONDAY, 7
    )
    assert [r.forecast_count for r in inactive_forecast_df.collect()] == [0] * 7


def test_flags_exactly_the_injected_anomalies(spark, tmp_path):
    rng, movements, customs = random.Random(3), [], []
    incidents = {10: "throughput", 20: "dwell", 30: "customs_wait", 40: "rejections"}
    for day in range(56):
        incident = incidents.get(day)
        arrival = datetime(2024, 1, 1, 1) + timedelta(day)
        baseline_count = (
            rng.randint(8, 12) if arrival.weekday() == 6 else rng.randint(45, 60)
        )
        for i in range(0 if incident == "throughput" else baseline_count):
            dwell = timedelta(
                hours=rng.randint(10, 30) * (4 if incident == "dwell" else 1)
            )
            wait = timedelta(
                hours=rng.randint(1, 5) * (4 if incident == "customs_wait" else 1)
            )
            is_rejected = rng.random() < (0.45 if incident == "rejections" else 0.05)
            departure = "?" if is_rejected else str(arrival + dwell)
            stay = {"arrival_time": str(arrival), "departure_time": departure}
            container = {"container_id": f"C{day}-{i}"}
            movements.append(row(MOVEMENTS, **container, **stay))
            customs.append(
                row(CUSTOMS, **container, clearance_time=str(arrival + wait))
            )

    data_dir = write_extract(tmp_path, movements=movements, customs=customs)
    scored_df = learning.unusual_terminal_days(spark, data_dir, now=arrival)
    expected = [
        (date(2024, 1, 1) + timedelta(day), cause) for day, cause in incidents.items()
    ]
    assert_same_rows(
        scored_df.where("is_unusual").select("event_date", "main_cause"), expected
    )


def test_flags_every_day_of_long_and_ongoing_outages(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(56)]
    active_days = {"T1": days[:10] + days[40:], "T2": days[:46], "new": days[-3:]}
    active_days["T1 "] = [date(2000, 1, 1)]
    rows = [
        row(MOVEMENTS, terminal_id=terminal, arrival_time=f"{day} 01:00:00")
        | {"departure_time": f"{day} 09:00:00"}
        for terminal, dates in active_days.items()
        for day in dates * 30
    ]
    validated_df = MOVEMENTS.checked(make_raw_df(spark, MOVEMENTS, rows))
    tomorrow = days[-1] + timedelta(1)
    customs_df = CUSTOMS.clean(make_raw_df(spark, CUSTOMS, []))
    scored = anomalies.score_days(
        anomalies.daily_terminal_metrics(validated_df, customs_df, tomorrow)
    ).collect()
    outage_days = {"T1": [*days[10:40], tomorrow], "T2": [*days[46:], tomorrow]}
    flagged = [r[:2] for r in scored if r.is_unusual]
    assert_same_rows(
        flagged,
        [(terminal, day) for terminal, dates in outage_days.items() for day in dates],
    )
    assert {r.terminal_id for r in scored if r.score is None} == {"new", "T1 "}


def test_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_extract):
    scored_df = learning.unusual_terminal_days(spark, awkward_extract)
    scores, movement_count = scored_df.agg(
        F.collect_list("score"), F.sum("movements")
    ).first()
    assert np.isfinite(scores).all()
    assert scored_df.where(F.col("is_judged") == F.isnull("score")).isEmpty()
    assert [(movement_count,)] == fetch_sql_rows(
        awkward_extract, "SELECT count(terminal_id) FROM movements"
    )
