"""Price history signals that detect anomalies missed by a fixed tolerance on running averages."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    greatest,
    isnan,
    log10,
    rint,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from tickwarden.analytics.prices import compute_trailing_averages
from tickwarden.functions.evaluation import evaluate_once
from tickwarden.functions.numbers import clamp, is_finite, log_ratio, relative_deviation
from tickwarden.functions.times import MINUTE
from tickwarden.operators.alarms import filter_alarms
from tickwarden.operators.fold import Recurrence, States, fold, in_lanes
from tickwarden.operators.nearby import with_trailing_moments
from tickwarden.operators.scan import previous, scan, with_recent_values
from tickwarden.operators.ticks import plan_tick_blocks, extract_ticks
from tickwarden.operators.windows import (
    SERIES_KEY,
    WINDOW_KEY,
    assign_windows,
    compute_window_totals,
    with_average,
)
from tickwarden.rules import Rules


def finished_window_alarms(quotes: DataFrame, rules: Rules) -> DataFrame:
    """Return alarms from comparing each window's final average with the entity's previous window, in event time."""
    grain = MINUTE * min((rule.windowtime for rule in rules), default=1)
    blocks = plan_tick_blocks(quotes, grain).renamed("window_start")
    averages = with_average(
        compute_window_totals(assign_windows(extract_ticks(quotes), rules))
    )
    lags = {
        "prev_window_start": previous("window_start"),
        "prev_avg": previous("stockpriceavg"),
    }
    deviation = relative_deviation(col("prev_avg"), col("stockpriceavg"))
    scored = scan(averages, blocks, SERIES_KEY, lags).withColumn("deviation", deviation)
    return filter_alarms(scored, rules).select(
        *WINDOW_KEY, "prev_window_start", "stockpriceavg", "prev_avg", "deviation"
    )


def detect_crossovers(
    quotes: DataFrame, fast: int = 5, slow: int = 15, dead_band: float = 1e-8
) -> DataFrame:
    """Return the ticks where the ``fast`` trailing average crosses the ``slow`` one.

    Ticks where the relative difference between the averages is within ``dead_band`` are ignored.
    """
    avg_cols = [f"avg_{fast}", f"avg_{slow}"]
    rel_diff = col(avg_cols[0]) / col(avg_cols[1]) - 1
    directions = (
        compute_trailing_averages(quotes, (fast, slow))
        .filter(is_finite(rel_diff) & (F.abs(rel_diff) > dead_band))
        .select(
            "entityname",
            "lastupdatedate",
            when(rel_diff > 0, "up").otherwise("down").alias("direction"),
            *avg_cols,
        )
    )
    blocks = plan_tick_blocks(quotes)
    lagged = scan(
        blocks.settle(directions, "entityname"),
        blocks,
        ["entityname"],
        {"before": previous("direction")},
    )
    return lagged.filter(col("direction") != col("before")).drop("before")


def detect_band_breaks(
    quotes: DataFrame,
    lookback: int = 15 * MINUTE,
    sigmas: float = 4.0,
    min_ticks: int = 8,
) -> DataFrame:
    """Return ticks at least ``sigmas`` standard deviations from the mean of the preceding ``lookback`` seconds."""
    history = with_trailing_moments(
        extract_ticks(quotes).drop("seq"), {"before": lookback}, inclusive=False
    )
    stddev = sqrt(try_divide("squares_before", col("ticks_before") - 1))
    scored = history.filter(col("ticks_before") >= min_ticks).select(
        "entityname",
        "lastupdatedate",
        "currentstockprice",
        col("avg_before").alias("history_avg"),
        stddev.alias("history_sd"),
        try_divide(col("currentstockprice") - col("avg_before"), stddev).alias(
            "z_score"
        ),
    )
    return scored.filter(~isnan("z_score") & (F.abs("z_score") >= sigmas))


def detect_spikes(
    quotes: DataFrame, radius: int = 3, min_distance: float = 0.02
) -> DataFrame:
    """Return ticks that deviate from the median of a centered window with ``radius`` ticks on each side.

    This flags isolated outliers but not sustained level shifts.
    """
    # Evaluate each tick at the last row of its window, so only preceding rows are needed.
    blocks = plan_tick_blocks(quotes)
    history = blocks.settle(extract_ticks(quotes), "entityname")
    lag_counts = {
        "seq": radius,
        "lastupdatedate": radius,
        "currentstockprice": 2 * radius,
    }
    prices = concat("recent_currentstockprice", array("currentstockprice"))
    return (
        with_recent_values(history, blocks, "entityname", lag_counts)
        .filter(size(prices) > 2 * radius)
        .withColumn("local_median", evaluate_once(get(sort_array(prices), radius)))
        .withColumns({name: get(f"recent_{name}", radius - 1) for name in lag_counts})
        .withColumn(
            "distance",
            relative_deviation(col("local_median"), col("currentstockprice")),
        )
        .filter(col("distance") >= min_distance)
        .select(
            "seq",
            "entityname",
            "lastupdatedate",
            "currentstockprice",
            "local_median",
            "distance",
        )
    )


def repair_scale_errors(quotes: DataFrame, max_deviation: float = 0.05) -> DataFrame:
    """Return spikes caused by unit errors, such as cents instead of dollars, each with its ``repaired_price``.

    A spike qualifies if dividing it by a power of ten brings it within ``max_deviation`` of the local median.
    """
    price = col("currentstockprice")
    median = col("local_median")
    return (
        detect_spikes(quotes, min_distance=0.5)
        .withColumn("power_of_ten", rint(log10(price) - log10(median)).cast("int"))
        .withColumn("repaired_price", try_divide(price, F.pow(10, "power_of_ten")))
        .filter(relative_deviation(median, col("repaired_price")) <= max_deviation)
        .drop("local_median", "distance")
    )


def _cusum_step(slack: float, limit: float, sums: States, step: np.ndarray) -> States:
    """Update the upper and lower cumulative sums by one step, first resetting both if either exceeded the limit."""
    up, down = np.where(np.maximum(*sums) > limit, 0.0, sums)
    return np.maximum(up + step - slack, 0.0), np.maximum(down - step - slack, 0.0)


def detect_drifts(
    quotes: DataFrame,
    limit: float = 0.01,
    slack: float = 0.0003,
    max_step: float = 0.003,
) -> DataFrame:
    """Return the ticks where cumulative drift in either direction exceeds ``limit`` (a two-sided CUSUM).

    Args:
        slack: The portion of each log return that is treated as noise.
        max_step: Log returns are clamped to this magnitude, so a single jump does not count as drift.
    """
    blocks = plan_tick_blocks(quotes)
    lagged = scan(
        extract_ticks(quotes),
        blocks,
        ["entityname"],
        {"before": previous("currentstockprice")},
    )
    step = clamp(
        log_ratio(col("currentstockprice"), col("before")), -max_step, max_step
    )
    steps = lagged.filter(col("before").isNotNull()).select(
        "entityname", "lastupdatedate", step.alias("step")
    )
    advance = partial(in_lanes, partial(_cusum_step, slack, limit))
    cusum = Recurrence(advance, ["step"], "up double, down double", initial=(0.0, 0.0))
    sums = fold(blocks.settle(steps, "entityname"), blocks, ["entityname"], cusum)
    direction = when(col("up") > limit, "up").otherwise("down").alias("direction")
    drift = greatest("up", "down")
    return sums.filter(drift > limit).select(
        "entityname", "lastupdatedate", direction, drift.alias("drift")
    )
