"""Machine learning queries. Models with a cutoff train on earlier data and score later data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.models import (
    alarm_risk,
    anomalies,
    bad_quotes,
    feed_kinds,
    next_window,
    regimes,
)
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables

QUOTE_CUTOFF = datetime(2025, 6, 10, tzinfo=UTC)
AVERAGE_CUTOFF = datetime(2025, 6, 4, tzinfo=UTC)


def bad_quote_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUOTE_CUTOFF
) -> DataFrame:
    """Train on manual review labels, save the model, and predict each later quote's probability of a bad price."""
    tables = Tables(spark, data_dir)
    features = bad_quotes.build_quote_features(tables.raw_quotes)
    model_folder = create_scratch_folder(spark, "classifier") / "model"
    bad_quotes.train(features, tables.quote_reviews, cutoff, model_folder)
    return bad_quotes.score(features.filter(col("received_at") >= cutoff), model_folder)


def next_average_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUOTE_CUTOFF
) -> DataFrame:
    """Forecast each entity's next five-minute average to warn before an alarm fires."""
    return next_window.forecasts(Tables(spark, data_dir).raw_quotes, cutoff)


def learned_tolerance(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUOTE_CUTOFF
) -> DataFrame:
    """Estimate a time-varying tolerance per entity that covers 95% of normal price moves."""
    return next_window.tolerances(Tables(spark, data_dir).raw_quotes, cutoff)


def alarm_likelihood(
    spark: SparkSession, data_dir: str, cutoff: datetime = AVERAGE_CUTOFF
) -> DataFrame:
    """Return each series' predicted probability of an alarm in the next 15 minutes, with the actual outcome."""
    tables = Tables(spark, data_dir)
    return alarm_risk.predict_alarm_probabilities(
        tables.average_log, tables.rules, cutoff
    )


def feed_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into five clusters by feed volume, duplicates and latency."""
    return feed_kinds.cluster_feeds(Tables(spark, data_dir).raw_quotes)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each entity's low- and high-volatility regimes as context for its alarms."""
    return regimes.detect_regimes(Tables(spark, data_dir).raw_quotes)


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per entity from price moves, latency, duplicates, feed gaps and volume."""
    return anomalies.compute_anomaly_scores(Tables(spark, data_dir).raw_quotes)
