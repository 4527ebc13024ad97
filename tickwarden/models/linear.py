"""Small linear models over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, explode, lit

from tickwarden.sources.scratch import materialize


def _build_training_set(
    examples: DataFrame, feature_cols: Sequence[str], prior_labels: Sequence[float]
) -> DataFrame:
    """Assemble labels and feature vectors, adding an all-zero row per prior label so empty input fits a neutral model."""
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias("label"),
        *[lit(0.0).alias(name) for name in feature_cols],
    )
    train_df = examples.select(
        *[col(name).cast("double") for name in prior_df.columns]
    ).unionByName(prior_df)
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the linear predictor as a column expression, which supports codegen and avoids building vectors."""
    terms = (
        float(weight) * col(name).cast("double")
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str]
) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression to the boolean column ``label``."""
    materialized = materialize(examples.select("label", *feature_cols))
    return LogisticRegression(regParam=1e-3).fit(
        _build_training_set(materialized, feature_cols, [0.0, 1.0])
    )


def probability(model: LogisticRegressionModel, feature_cols: Sequence[str]) -> Column:
    """Return the positive-class probability predicted by a ``fit_classifier`` model."""
    return 1 / (1 + exp(-_linear_predictor(model, feature_cols)))


def fit_regression(examples: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit ``label`` by least squares in one pass, and return the prediction as a column expression."""
    model = LinearRegression(solver="normal", regParam=1e-6).fit(
        _build_training_set(examples, feature_cols, [0.0])
    )
    return _linear_predictor(model, feature_cols)
