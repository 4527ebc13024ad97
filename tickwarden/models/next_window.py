"""Forecasts of the next five-minute window's average price and its expected range of movement."""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickwarden.functions.numbers import clamp
from tickwarden.functions.times import HOUR, MINUTE, floor_to
from tickwarden.models.linear import fit_regression
from tickwarden.operators.nearby import with_range_windows
from tickwarden.operators.ticks import extract_ticks
from tickwarden.sources.scratch import materialize

WINDOW_SECONDS = 5 * MINUTE
MAX_TOLERANCE = 0.02

# Returns are clipped to this size for training, so that bad prices and jumps do not dominate the fit.
_MAX_RELATIVE_CHANGE = 0.01

_DIRECTION_FEATURES = ("to_median", "to_second_last", "to_previous")
_SPREAD_FEATURES = (
    "spread",
    "spread_of_late",
    "spread_of_hours",
    "step_of_late",
    "step_of_hours",
    "idle",
    "sparse",
)


def _clipped_return(price: Column | str, base_price: Column | str) -> Column:
    """Compute the clipped relative change from ``base_price`` to ``price``; null if either is null."""
    return clamp(
        try_divide(price, base_price) - 1, -_MAX_RELATIVE_CHANGE, _MAX_RELATIVE_CHANGE
    )


def _aggregate_windows(quotes: DataFrame) -> DataFrame:
    """Aggregate ticks per window. A last price far from both the median and the previous price is an outlier."""
    ticks_desc = sort_array(
        collect_list(struct("lastupdatedate", "currentstockprice")), asc=False
    )
    prices = col("ticks.currentstockprice")
    sorted_prices = col("ranked")

    def quantile(fraction: float) -> Column:
        return get(sorted_prices, (size(sorted_prices) * fraction).cast("int"))

    last = get(prices, 0)
    second_last = get(prices, 1)
    median = quantile(0.5)
    is_outlier = (
        least(
            F.abs(_clipped_return(last, median)),
            F.abs(_clipped_return(last, second_last)),
        )
        >= _MAX_RELATIVE_CHANGE
    )
    return (
        extract_ticks(quotes)
        .groupBy(
            "entityname",
            floor_to("lastupdatedate", WINDOW_SECONDS).alias("window_start"),
        )
        .agg(avg("currentstockprice").alias("stockpriceavg"), ticks_desc.alias("ticks"))
        .withColumn("ranked", sort_array(prices))
        .withColumn("anchor", when(is_outlier, median).otherwise(last))
        .select(
            "entityname",
            "window_start",
            "stockpriceavg",
            "anchor",
            _clipped_return(median, "anchor").alias("to_median"),
            _clipped_return(second_last, "anchor").alias("to_second_last"),
            when(
                second_last.isNotNull(), _clipped_return(quantile(0.74), quantile(0.26))
            ).alias("spread"),
            (
                1
                - (get("ticks.lastupdatedate", 0) - col("window_start"))
                / WINDOW_SECONDS
            ).alias("idle"),
            (1 / size("ticks")).alias("sparse"),
        )
    )


def build_window_features(quotes: DataFrame) -> DataFrame:
    """Build features per entity and window, as of the window's end, and add the training target ``next_avg``.

    ``anchor`` is the window's last price, or its median if that price is an outlier. On its own, it is already a
    better forecast than the window's average.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        is_prev_adjacent = (
            lag("window_start").over(window) == col("window_start") - WINDOW_SECONDS
        )
        is_next_adjacent = (
            lead("window_start").over(window) == col("window_start") + WINDOW_SECONDS
        )
        to_previous = when(
            is_prev_adjacent, _clipped_return(lag("anchor").over(window), "anchor")
        )
        columns = {
            "to_previous": to_previous,
            "next_avg": when(is_next_adjacent, lead("stockpriceavg").over(window)),
        }
        for name, seconds in {
            "late": 15 * MINUTE,
            "hours": 2 * HOUR - WINDOW_SECONDS,
        }.items():
            frame = window.rangeBetween(-seconds, Window.currentRow)
            spread = avg("spread").over(frame)
            step = avg(F.abs(to_previous)).over(frame)
            columns |= {
                f"spread_of_{name}": coalesce(spread, step),
                f"step_of_{name}": coalesce(step, spread),
            }
        return columns

    features = with_range_windows(
        _aggregate_windows(quotes),
        build_rolling_columns,
        time="window_start",
        before=2 * HOUR,
        after=WINDOW_SECONDS,
    )
    features = features.withColumn("spread", coalesce("spread", "spread_of_hours"))
    return features.fillna(0.0, [*_DIRECTION_FEATURES, *_SPREAD_FEATURES])


def _train_test_split(
    quotes: DataFrame, cutoff: datetime, feature_cols: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Split windows into a training set (next window ended by ``cutoff``) and a test set (from ``cutoff`` on)."""
    columns = [
        "entityname",
        "window_start",
        "stockpriceavg",
        "anchor",
        "next_avg",
        *feature_cols,
    ]
    windows = materialize(build_window_features(quotes).select(*columns))
    cutoff_seconds = int(cutoff.timestamp())
    is_train = (col("window_start") <= cutoff_seconds - 2 * WINDOW_SECONDS) & col(
        "next_avg"
    ).isNotNull()
    return windows.filter(is_train), windows.filter(
        col("window_start") >= cutoff_seconds
    )


def forecasts(quotes: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the next window's average as ``forecast_avg``, for each window from ``cutoff`` on.

    The model learns how far the next average tends to revert from the anchor towards earlier prices.
    """
    train_df, test_df = _train_test_split(quotes, cutoff, _DIRECTION_FEATURES)
    examples = train_df.withColumn("label", _clipped_return("next_avg", "anchor"))
    is_unclipped = (
        greatest(*[F.abs(name) for name in _DIRECTION_FEATURES]) < _MAX_RELATIVE_CHANGE
    )
    correction = fit_regression(
        examples.filter(is_unclipped & (F.abs("label") < _MAX_RELATIVE_CHANGE)),
        _DIRECTION_FEATURES,
    )
    forecast = col("anchor") * (
        1
        + when(
            is_unclipped, clamp(correction, -_MAX_RELATIVE_CHANGE, _MAX_RELATIVE_CHANGE)
        ).otherwise(0.0)
    )
    forecast = least(forecast, lit(sys.float_info.max))
    return test_df.select(
        "entityname", "window_start", "stockpriceavg", forecast.alias("forecast_avg")
    )


def tolerances(
    quotes: DataFrame, cutoff: datetime, coverage: float = 0.95
) -> DataFrame:
    """Estimate a ``tolerance`` per window from ``cutoff`` on, bounding the next change with probability ``coverage``.

    The change from the average to the anchor is already known. The size of the residual is predicted from recent
    volatility, and scaled by the factor that achieves the target coverage on the training set.
    """
    train_df, test_df = _train_test_split(quotes, cutoff, _SPREAD_FEATURES)
    prediction = fit_regression(
        train_df.withColumn("label", F.abs(_clipped_return("next_avg", "anchor"))),
        _SPREAD_FEATURES,
    )
    residual = greatest(prediction, lit(_MAX_RELATIVE_CHANGE / 50))

    def deviation_from_avg(price_col: str) -> Column:
        return least(
            F.abs(col(price_col) / col("stockpriceavg") - 1), lit(MAX_TOLERANCE)
        )

    # Rounding up to hundredths leaves at most 20,001 distinct values, so the exact percentile needs little memory.
    required_factor = (
        ceil(
            (deviation_from_avg("next_avg") - deviation_from_avg("anchor"))
            / residual
            * 100
        )
        / 100
    )
    factor = train_df.agg(percentile(required_factor, coverage)).first()[0]
    tolerance = (
        lit(MAX_TOLERANCE)
        if factor is None
        else clamp(deviation_from_avg("anchor") + factor * residual, 0.0, MAX_TOLERANCE)
    )
    return test_df.select(
        "entityname", "window_start", "stockpriceavg", tolerance.alias("tolerance")
    )
