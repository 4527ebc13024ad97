"""Hourly anomaly scoring per entity, based on price range, latency, duplicates and data gaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asinh,
    avg,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    length,
    lit,
    log1p,
    pmod,
    sequence,
    sinh,
    split,
    sqrt,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickwarden.functions.times import HOUR, MINUTE, floor_to
from tickwarden.operators.ingest import filter_valid_quotes
from tickwarden.sources.scratch import materialize

# Each entity's baseline is shrunk towards the global mean, which is weighted as this many extra hours of data.
_PRIOR_WEIGHT_HOURS = 2

# A run of empty hours at least this long is treated as a session break. It still counts towards the gap length.
_SESSION_GAP_SECONDS = 8 * HOUR


def compute_hourly_metrics(quotes: DataFrame) -> DataFrame:
    """Compute the relative price range, delay, duplicate rate and longest gap per entity and arrival hour.

    Delays are averaged on a logarithmic scale so that one outlier timestamp does not dominate the hour. A gap is
    measured from the previous quote, even across hours. Hours without quotes report only their gap length.
    """
    price = col("currentstockprice")
    arrival = unix_seconds("received_at")
    minute_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (pmod(arrival, HOUR) / MINUTE).cast("int")
    )
    updates = (
        filter_valid_quotes(quotes)
        .groupBy("entityname", floor_to(arrival, HOUR).alias("hour"), "lastupdatedate")
        .agg(
            count("*").alias("copies"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.sum(
                asinh((arrival - col("lastupdatedate").cast("double")) / MINUTE)
            ).alias("delay"),
            bit_or(minute_bit).alias("minutes"),
            F.min(floor_to(arrival, MINUTE)).alias("first_heard"),
            F.max(floor_to(arrival, MINUTE)).alias("last_heard"),
        )
    )
    record_count = F.sum("copies")
    low = F.min("low")
    high = F.max("high")
    scale = greatest(F.abs(low), F.abs(high))
    # The bitmask has one bit set per minute with a quote, so runs of zeros between set bits are the gaps.
    gaps = split(btrim(F.bin(bit_or("minutes")), lit("0")), "1")
    hourly_metrics = updates.groupBy("entityname", "hour").agg(
        record_count.alias("records"),
        when(scale > 0, high / scale - low / scale).otherwise(0.0).alias("price_range"),
        (sinh(F.sum("delay") / record_count) * MINUTE).alias("typical_delay"),
        (1 - count("*") / record_count).alias("repeat_share"),
        length(array_max(gaps)).alias("silent_minutes"),
        F.min("first_heard").alias("first_heard"),
        F.max("last_heard").alias("last_heard"),
    )
    return _fill_hourly_gaps(materialize(hourly_metrics))


def _fill_hourly_gaps(hourly_metrics: DataFrame) -> DataFrame:
    """Account for each hour's leading and trailing gaps, and add rows for missing hours within a session."""
    # The input has one row per entity and hour, so quote volume cannot skew this window.
    entity_window = Window.partitionBy("entityname").orderBy("hour")
    lagged = hourly_metrics.withColumn(
        "silent_from", lag("last_heard").over(entity_window)
    )

    def gap_minutes(end: Column, since: str = "silent_from") -> Column:
        return ((end - col(since)) / MINUTE - 1).cast("bigint")

    trailing_gap = when(
        lead("hour").over(entity_window).isNotNull(),
        gap_minutes(col("hour") + HOUR, since="last_heard"),
    )
    longest_gap = greatest(
        gap_minutes(col("first_heard")), "silent_minutes", trailing_gap
    )
    active_hours = lagged.withColumn("silent_minutes", longest_gap)
    first_missing_hour = floor_to("silent_from", HOUR) + HOUR
    missing_hours = (
        lagged.filter(
            (col("hour") - first_missing_hour).between(
                HOUR, _SESSION_GAP_SECONDS - HOUR
            )
        )
        .select(
            "entityname",
            "silent_from",
            explode(sequence(first_missing_hour, col("hour") - 1, lit(HOUR))),
        )
        .select(
            "entityname",
            col("col").alias("hour"),
            gap_minutes(col("col") + HOUR).alias("silent_minutes"),
        )
    )
    all_hours = active_hours.unionByName(
        missing_hours, allowMissingColumns=True
    ).fillna(0, ["records"])
    result = all_hours.withColumn("hour", timestamp_seconds("hour")).withColumnRenamed(
        "hour", "received_hour"
    )
    return result.drop("first_heard", "last_heard", "silent_from")


def _feature_columns() -> dict[str, Column]:
    """Return the hourly metrics as features, transformed so that equal differences are about equally significant."""
    return {
        "price": log1p(col("price_range") / 0.005),
        "delay": asinh(col("typical_delay") / MINUTE),
        "repeats": col("repeat_share"),
        "silence": log1p("silent_minutes"),
        "volume": log1p("records"),
    }


def compute_anomaly_scores(quotes: DataFrame) -> DataFrame:
    """Score each row of ``compute_hourly_metrics`` by its distance from the entity's baseline.

    ``anomaly_score`` is a Mahalanobis distance, so a rare combination scores high even if each feature value is
    common on its own; typical hours score about 2. ``main_factor`` names the feature that contributes most.
    """
    features = _feature_columns()
    hourly_metrics = materialize(compute_hourly_metrics(quotes))
    global_means = hourly_metrics.agg(
        *[coalesce(avg(feature), lit(0.0)) for feature in features.values()]
    ).first()
    baselines = hourly_metrics.groupBy("entityname").agg(
        *[
            (
                (F.sum(feature) + _PRIOR_WEIGHT_HOURS * mean)
                / (count(feature) + _PRIOR_WEIGHT_HOURS)
            ).alias(name)
            for (name, feature), mean in zip(features.items(), global_means)
        ]
    )
    residuals = {
        name: coalesce(feature - col(name), lit(0.0))
        for name, feature in features.items()
    }
    centred = hourly_metrics.join(baselines, "entityname").withColumns(residuals)

    covariance_exprs = [
        coalesce(avg(col(x) * col(y)), lit(0.0)) for x in features for y in features
    ]
    covariance = np.array(list(centred.agg(*covariance_exprs).first())).reshape(
        len(features), len(features)
    )
    precision = np.linalg.inv(covariance + 1e-9 * np.eye(len(features)))
    contributions = {
        name: col(name)
        * sum(float(weight) * col(other) for weight, other in zip(row, features))
        for name, row in zip(features, precision)
    }
    top_factor = greatest(
        *[
            struct(value.alias("share"), lit(name).alias("name"))
            for name, value in contributions.items()
        ]
    )
    score = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    return centred.select(
        *hourly_metrics.columns,
        score.alias("anomaly_score"),
        top_factor["name"].alias("main_factor"),
    )
