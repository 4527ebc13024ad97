"""Alarm detection based on each average's deviation from the previous one in its series.

A series is identified by entity and window size. Its baseline is the latest average in arrival order, regardless
of window, and is updated by every average, whether or not it raises an alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickwarden.functions.numbers import is_finite, relative_deviation
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.dedup import get_latest_per_key
from tickwarden.operators.scan import previous, scan
from tickwarden.operators.windows import SERIES_KEY, lookup_rule_setting
from tickwarden.rules import Rules


def filter_valid_averages(average_log: DataFrame) -> DataFrame:
    """Keep the published averages that have a non-null entity and a finite value."""
    return average_log.filter(
        col("entityname").isNotNull() & is_finite("stockpriceavg")
    )


def with_deviation(
    averages: DataFrame, block_plan: Blocks, baselines: DataFrame | None = None
) -> DataFrame:
    """Add ``prev_avg`` and ``deviation``; both are null for a series' first average.

    Args:
        baselines: The latest average per series prior to ``averages``.
    """
    seeds = (
        None if baselines is None else baselines.select(*SERIES_KEY, "stockpriceavg")
    )
    lagged = scan(
        averages,
        block_plan,
        SERIES_KEY,
        {"prev_avg": previous("stockpriceavg")},
        seeds=seeds,
    )
    return lagged.withColumn(
        "deviation", relative_deviation(col("prev_avg"), col("stockpriceavg"))
    )


def plan_series_blocks(average_log: DataFrame) -> Blocks:
    """Plan blocks for processing each entity's published averages in arrival order."""
    return Blocks.plan(average_log, "seq", ["entityname"])


def score_log(average_log: DataFrame, block_plan: Blocks | None = None) -> DataFrame:
    """Return the valid averages in a stored log, with ``prev_avg`` and ``deviation`` added."""
    return with_deviation(
        filter_valid_averages(average_log),
        block_plan or plan_series_blocks(average_log),
    )


def is_alarm(rules: Rules) -> Column:
    """Check whether the deviation reaches the tolerance for its window size. Sizes without a rule never alarm."""
    return coalesce(
        col("deviation") >= lookup_rule_setting(rules, "tolerance"), lit(False)
    )


def filter_alarms(scored: DataFrame, rules: Rules) -> DataFrame:
    """Keep the scored averages whose deviation meets or exceeds their tolerance."""
    return scored.filter(is_alarm(rules))


def get_latest_averages(averages: DataFrame) -> DataFrame:
    """Return the latest average per series, which is the baseline for its next alarm check."""
    return get_latest_per_key(averages, SERIES_KEY, ["stockpriceavg"])
