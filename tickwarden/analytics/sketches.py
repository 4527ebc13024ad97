"""Approximate statistics from mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    struct,
    try_subtract,
    unix_seconds,
    xxhash64,
)

from tickwarden.functions.numbers import is_finite
from tickwarden.functions.times import DAY, HOUR, day_of_timestamp, floor_timestamp
from tickwarden.operators.alarms import score_log

DEVIATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

HOURLY_SUMMARIES_SCHEMA = (
    "hour timestamp, records bigint, entity_sketch binary, update_sketch binary"
)

# 2^14 HyperLogLog registers take 16 KB at most and have a standard error of 0.8%.
_REGISTER_BITS = 14


def _quantile_columns(quantiles: Mapping[str, float]) -> dict[str, Column]:
    return {name: col("quantiles")[index] for index, name in enumerate(quantiles)}


def estimate_deviation_quantiles(
    average_log: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of finite deviations per window size and day, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx(
        "deviation", list(DEVIATION_QUANTILES.values()), accuracy
    )
    return (
        score_log(average_log)
        .filter(is_finite("deviation"))
        .groupBy("windowtime", day_of_timestamp("published_at").alias("published_day"))
        .agg(count("*").alias("deviations"), quantiles.alias("quantiles"))
        .withColumns(_quantile_columns(DEVIATION_QUANTILES))
        .drop("quantiles")
    )


def estimate_delay_quantiles(quotes: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate percentiles of quote arrival delay in seconds, per shard and hour.

    A KLL sketch preserves full 64-bit precision. At the default size its rank error is about 0.04%.
    """
    delay = try_subtract(unix_seconds("received_at"), col("lastupdatedate"))
    sketch = kll_sketch_agg_bigint(delay, sketch_size)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(DELAY_QUANTILES.values()))
    )
    return (
        quotes.filter(col("lastupdatedate") >= 0)
        .groupBy("shard", floor_timestamp("received_at", HOUR).alias("received_hour"))
        .agg(
            count("*").alias("records"),
            F.max(delay).alias("max_delay"),
            quantiles.alias("quantiles"),
        )
        .withColumns(_quantile_columns(DELAY_QUANTILES))
        .drop("quantiles")
    )


def build_hourly_summaries(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes by arrival hour into a record count and HLL sketches of distinct entities and updates."""
    return (
        quotes.dropna(subset=["entityname", "lastupdatedate"])
        .groupBy(floor_timestamp("received_at", HOUR).alias("hour"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("entityname"), _REGISTER_BITS).alias(
                "entity_sketch"
            ),
            hll_sketch_agg(
                xxhash64("entityname", "lastupdatedate"), _REGISTER_BITS
            ).alias("update_sketch"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct entities and updates per hour, per day and overall, using only the hourly summaries.

    An hour may have multiple summaries, for example when its quotes arrived in separate loads.
    """
    estimates = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_sketch_estimate(hll_union_agg("entity_sketch", True)).alias("entities"),
        hll_sketch_estimate(hll_union_agg("update_sketch", True)).alias("updates"),
    ]
    starts = {"hour": col("hour"), "day": floor_timestamp("hour", DAY)}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    by_period = (
        summaries.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*estimates)
    )
    return by_period.unionByName(
        summaries.agg(lit("all").alias("grain"), *estimates), allowMissingColumns=True
    )
