"""Classifier that detects bad prices on arrival, before they raise false alarms."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log1p,
    size,
    sort_array,
    try_divide,
)

from tickwarden.models.linear import fit_classifier, probability
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.ingest import filter_valid_quotes
from tickwarden.operators.scan import with_recent_values
from tickwarden.sources.folders import Folder

FEATURES = (
    "from_median",
    "from_nearest",
    "unrest",
    "pause",
    "jump_after_pause",
    "sign_flip",
    "no_history",
)

_LOOKBACK_COUNTS = {"currentstockprice": 5, "lastupdatedate": 1}

# Useful range of relative distances: smaller values are noise, and larger values are capped.
_LEAST_DISTANCE, _GREATEST_DISTANCE = 0.001, 0.05


def _log_distance(left: Column, right: Column) -> Column:
    """Return the log-scaled relative distance between two prices of any sign; zero if they are equal."""
    relative_diff = coalesce(
        try_divide(F.abs(left - right), greatest(F.abs(left), F.abs(right))), lit(0.0)
    )
    return log1p(least(relative_diff, lit(_GREATEST_DISTANCE)) / _LEAST_DISTANCE)


def build_quote_features(quotes: DataFrame) -> DataFrame:
    """Build features comparing each valid quote with its entity's recent quotes, using only earlier arrivals."""
    price = col("currentstockprice")
    recent_prices = col("recent_currentstockprice")
    history = with_recent_values(
        filter_valid_quotes(quotes),
        Blocks.plan(quotes, "seq", ["entityname"]),
        "entityname",
        _LOOKBACK_COUNTS,
    )
    history = history.withColumn(
        "median", get(sort_array(recent_prices), (size(recent_prices) / 2).cast("int"))
    )
    median = col("median")
    last = get(recent_prices, 0)
    second_last = get(recent_prices, 1)
    log_time_gap = log1p(
        F.abs(coalesce(col("lastupdatedate") - get("recent_lastupdatedate", 0), lit(0)))
        / 600
    )
    features = {
        "from_median": _log_distance(price, median),
        "from_nearest": least(
            _log_distance(price, last), _log_distance(price, second_last)
        ),
        "unrest": least(
            _log_distance(last, median), _log_distance(second_last, median)
        ),
        "pause": log_time_gap,
        "jump_after_pause": _log_distance(price, median) * log_time_gap,
        "sign_flip": ((price <= 0) & coalesce(median > 0, lit(True))).cast("double"),
        "no_history": last.isNull().cast("double"),
    }
    return history.withColumns(features).select(
        "seq", "entityname", "received_at", *FEATURES
    )


def train(
    features: DataFrame, verdicts: DataFrame, cutoff: datetime, model_folder: Folder
) -> None:
    """Train on the labelled ``build_quote_features`` rows received before ``cutoff``, and save the model.

    The folder must not exist yet: a saved model is never overwritten.
    """
    labels = verdicts.filter(col("is_bad").isNotNull()).select(
        "seq", col("is_bad").alias("label")
    )
    examples = features.filter(col("received_at") < cutoff).join(labels, "seq")
    fit_classifier(examples, FEATURES).save(model_folder.path)


def score(features: DataFrame, model_folder: Folder) -> DataFrame:
    """Score ``build_quote_features`` rows with a saved model, returning a ``bad_score`` from 0 to 1."""
    model = LogisticRegressionModel.load(model_folder.path)
    return features.select(
        "seq", "entityname", probability(model, FEATURES).alias("bad_score")
    )
