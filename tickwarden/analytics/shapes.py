"""Iterative algorithms on short per-entity tick series: sigma clipping, change point detection and downsampling.

Spark collects each window or day into an array whose size is bounded by the time span. NumPy then processes
these arrays one Arrow batch at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    inline,
    pandas_udf,
    sort_array,
)

from tickwarden.functions.times import MINUTE, floor_to
from tickwarden.operators.ticks import collect_daily_series, extract_ticks

# Relative tolerance below which differences are treated as floating-point noise.
_EPSILON = 1e-9


def clip_outliers(prices: np.ndarray, sizes: np.ndarray, sigmas: float) -> pd.DataFrame:
    """Apply sigma clipping to a batch of windows, repeating until no more outliers are removed.

    Args:
        prices: Prices of all windows, concatenated in window order.
        sizes: Number of prices in each window.
    """
    window_ids = np.repeat(np.arange(len(sizes)), sizes)
    remaining = sizes.copy()
    iterations = np.zeros(len(sizes), dtype=np.int32)
    clipped_means = np.zeros(len(sizes))
    while len(prices):
        mean = np.bincount(window_ids, prices, len(sizes)) / remaining
        deviation = np.abs(prices - mean[window_ids])
        stddev = np.sqrt(np.bincount(window_ids, deviation**2, len(sizes)) / remaining)
        is_outlier = deviation > (sigmas * stddev + _EPSILON * mean)[window_ids]
        outlier_counts = np.bincount(window_ids[is_outlier], minlength=len(sizes))
        clipped_means[window_ids] = mean[window_ids]
        remaining -= outlier_counts
        iterations += outlier_counts > 0
        is_active = ~is_outlier & (outlier_counts > 0)[window_ids]
        prices = prices[is_active]
        window_ids = window_ids[is_active]
    return pd.DataFrame(
        {
            "ticks": sizes,
            "removed": sizes - remaining,
            "rounds": iterations,
            "clipped_avg": clipped_means,
        }
    )


def compute_clipped_averages(
    quotes: DataFrame, minutes: int = 15, sigmas: float = 2.5
) -> DataFrame:
    """Compute outlier-robust window averages by iteratively removing prices beyond ``sigmas`` standard deviations."""
    if sigmas < 1:
        raise ValueError(
            "fewer than one standard deviation could remove every price of a window"
        )

    @pandas_udf("ticks bigint, removed bigint, rounds int, clipped_avg double")
    def clip_udf(window_prices: pd.Series) -> pd.DataFrame:
        return clip_outliers(
            np.concatenate(window_prices.to_list()),
            window_prices.map(len).to_numpy(),
            sigmas,
        )

    return (
        extract_ticks(quotes)
        .groupBy(
            "entityname",
            floor_to("lastupdatedate", minutes * MINUTE).alias("window_start"),
        )
        .agg(sort_array(collect_list("currentstockprice")).alias("prices"))
        .select("entityname", "window_start", clip_udf("prices").alias("clipped"))
        .select("entityname", "window_start", "clipped.*")
    )


def find_level_segments(
    levels: np.ndarray, min_ticks: int, min_shift: float
) -> list[tuple[int, int]]:
    """Return the half-open index ranges between change points in the mean of ``levels``, using binary segmentation."""
    segments, stack = [], [(0, len(levels))]
    while stack:
        start, end = stack.pop()
        split = _find_best_split(levels[start:end], min_ticks, min_shift)
        if split is None:
            segments.append((start, end))
        else:
            stack += [(start + split, end), (start, start + split)]
    return segments


def _find_best_split(
    levels: np.ndarray, min_ticks: int, min_shift: float
) -> int | None:
    """Return the earliest split minimizing the squared error, or None if ``min_ticks`` or ``min_shift`` is not met."""
    if len(levels) < 2 * min_ticks:
        return None
    left_sizes = np.arange(min_ticks, len(levels) - min_ticks + 1)
    right_sizes = len(levels) - left_sizes
    prefix_sums = np.cumsum(levels - levels[0])
    shift = (
        prefix_sums[left_sizes - 1] / left_sizes
        - (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / right_sizes
    )
    gain = shift**2 * left_sizes * right_sizes
    best_idx = np.argmax(gain >= gain.max() * (1 - _EPSILON))
    return int(left_sizes[best_idx]) if abs(shift[best_idx]) >= min_shift else None


def segment_price_levels(
    quotes: DataFrame, min_ticks: int = 10, min_shift: float = 0.005
) -> DataFrame:
    """Split each entity's day into segments of stable price to locate the persistent level shifts behind its alarms.

    Args:
        min_ticks: Minimum number of ticks on each side of a split.
        min_shift: Minimum difference in mean log price required for a split.
    """

    @pandas_udf("array<struct<start: int, end: int, price_level: double>>")
    def segment_udf(daily_prices: pd.Series) -> pd.Series:
        def build_segments(log_prices: np.ndarray) -> list[dict[str, float]]:
            ranges = find_level_segments(log_prices, min_ticks, min_shift)
            return [
                {
                    "start": lo,
                    "end": hi,
                    "price_level": np.exp(log_prices[lo:hi].mean()),
                }
                for lo, hi in ranges
            ]

        return daily_prices.map(np.log).map(build_segments)

    segments = collect_daily_series(extract_ticks(quotes)).select(
        "entityname", "times", inline(segment_udf("prices"))
    )
    return segments.select(
        "entityname",
        get("times", "start").alias("first_time"),
        get("times", col("end") - 1).alias("last_time"),
        (col("end") - col("start")).cast("bigint").alias("ticks"),
        "price_level",
    )


def simplify_polyline(
    times: np.ndarray, prices: np.ndarray, tolerance: float
) -> list[int]:
    """Return the indices kept by Douglas-Peucker, with relative interpolation error bounded by ``tolerance``."""
    selected_idx = {0, len(times) - 1}
    stack = [(0, len(times) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        interior = slice(first + 1, last)
        fraction = (times[interior] - times[first]) / (times[last] - times[first])
        interpolated = prices[first] + (prices[last] - prices[first]) * fraction
        relative_error = np.abs(interpolated - prices[interior]) / prices[interior]
        max_error_idx = int(relative_error.argmax())
        if relative_error[max_error_idx] > tolerance * (1 - _EPSILON):
            split = first + 1 + max_error_idx
            selected_idx.add(split)
            stack += [(first, split), (split, last)]
    return sorted(selected_idx)


def downsample_for_chart(quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Downsample each entity's daily ticks so a line chart stays within a relative ``tolerance`` of every price."""

    @pandas_udf("array<int>")
    def simplify_udf(times: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series(
            [simplify_polyline(*polyline, tolerance) for polyline in zip(times, prices)]
        )

    points = collect_daily_series(extract_ticks(quotes)).withColumn(
        "index", explode(simplify_udf("times", "prices"))
    )
    return points.select(
        "entityname",
        get("times", "index").alias("lastupdatedate"),
        get("prices", "index").alias("currentstockprice"),
    )
