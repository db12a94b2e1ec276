"""Linear and logistic models over categorical features, trained with Spark ML's L-BFGS.

Each feature value is a token such as ``terminal=TRM-01``. Tokens are hashed into a fixed number of
buckets, so every value is used and model size does not depend on the data. Null and unseen
values contribute nothing. Examples with identical tokens are aggregated into one weighted example
before the solver iterates over them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.scratch import materialize

Features = Mapping[str, Column]

_NUM_HASH_FEATURES = 2**18


def fit(
    df: DataFrame,
    features: Features,
    label: Column,
    family: Literal["gaussian", "binomial"],
    ridge: float,
) -> PipelineModel:
    """Fit a linear regression (``gaussian``) or, for boolean labels, a logistic one (``binomial``).

    ``ridge`` is the L2 penalty, which shrinks the coefficients of rare values: under least squares,
    a value that occurs in about ``ridge`` rows keeps half of its unregularized effect.
    """
    label = label.cast("double")
    class_cols = [label.alias("kind")] if family == "binomial" else []
    examples = (
        df.groupBy(
            *[value.alias(name) for name, value in features.items()], *class_cols
        )
        .agg(F.avg(label).alias("label"), F.count("*").alias("rows"))
        .select(
            _features_to_tokens({name: F.col(name) for name in features}),
            "label",
            "rows",
        )
    )
    # A low-weight pseudo-example per label keeps the fit defined on empty or single-label input.
    pseudo_examples = df.sparkSession.range(2, numPartitions=1).select(
        F.lit([""]), "id", F.lit(0.005)
    )
    examples = materialize(examples.union(pseudo_examples))
    total_weight = examples.agg(F.sum("rows")).first()[0]
    estimator = (
        LogisticRegression()
        if family == "binomial"
        else LinearRegression(solver="l-bfgs")
    )
    estimator.setParams(
        weightCol="rows", regParam=ridge / total_weight, standardization=False, tol=1e-5
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(examples)


def predict(
    df: DataFrame, features: Features, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the prediction, or a logistic model's positive-class probability, as ``output_col``."""
    scored = model.transform(df.select("*", _features_to_tokens(features)))
    is_logistic = model.stages[-1].hasParam("probabilityCol")
    prediction = (
        vector_to_array("probability")[1] if is_logistic else F.col("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))


def _features_to_tokens(features: Features) -> Column:
    tokens = [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    return F.array_compact(F.array(*tokens)).alias("tokens")
