"""Ticks: each entity's price history in event time, regardless of quote arrival order.

An entity has at most one tick per second, so its ticks in any fixed period fit in one task, however
many quotes it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    min_by,
    sort_array,
    struct,
    when,
)

from tickwarden.functions.numbers import is_finite, log_ratio
from tickwarden.functions.times import DAY, MINUTE, floor_to
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.nearby import with_range_windows
from tickwarden.sources.scratch import materialize
from tickwarden.sources.sizing import SHUFFLE_PARTITIONS_SETTING, estimate_task_count

RETURN_SECONDS = 5 * MINUTE

# Larger five-minute returns are treated as price errors when comparing entities.
MAX_PLAUSIBLE_RETURN = 0.02

# Timestamps from the year 2286 on are assumed to be in another unit or invalid.
_MAX_EPOCH_SECONDS = 10_000_000_000


def is_dated_quote() -> Column:
    """Return true for a quote with an entity, a finite price and a plausible timestamp. The record key is ignored."""
    has_plausible_time = (col("lastupdatedate") >= 0) & (
        col("lastupdatedate") < _MAX_EPOCH_SECONDS
    )
    return (
        col("entityname").isNotNull()
        & is_finite("currentstockprice")
        & has_plausible_time
    )


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that pass ``is_dated_quote`` and have a positive price, including duplicates."""
    return quotes.filter(is_dated_quote() & (col("currentstockprice") > 0))


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by entity and event time, keeping the ``seq`` and price of the first quote to arrive."""
    first_price = min_by("currentstockprice", "seq").alias("currentstockprice")
    return quotes.groupBy("entityname", "lastupdatedate").agg(
        F.min("seq").alias("seq"), first_price
    )


def extract_ticks(quotes: DataFrame) -> DataFrame:
    """Return each entity's deduplicated updates with a positive price."""
    return deduplicate_quotes(filter_priced_quotes(quotes))


def extract_ticks_bounded(quotes: DataFrame, num_quotes: int) -> DataFrame:
    """Run ``extract_ticks`` on ``num_quotes`` quotes with bounded task sizes, and drop ``seq``.

    Duplicates are rare, so a task holds nearly all of its input, both before and after the shuffle.
    """
    ticks_df = extract_ticks(quotes).drop("seq")
    if not (num_tasks := estimate_task_count(quotes.sparkSession, num_quotes)):
        return ticks_df
    partition_conf = dict.fromkeys(
        ["spark.sql.files.minPartitionNum", SHUFFLE_PARTITIONS_SETTING], str(num_tasks)
    )
    return materialize(
        ticks_df,
        settings={
            **partition_conf,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def plan_tick_blocks(quotes: DataFrame, grain: int = 1) -> Blocks:
    """Plan blocks for scanning each entity's full history in event time, at one row per ``grain`` seconds."""
    return Blocks.plan(quotes, "lastupdatedate", ["entityname"], grain=grain)


def collect_daily_series(ticks: DataFrame) -> DataFrame:
    """Return one row per entity and UTC day, with time-ordered ``times`` and ``prices`` of up to 86,400 elements."""
    points = sort_array(
        collect_list(struct("lastupdatedate", "currentstockprice"))
    ).alias("points")
    daily_df = ticks.groupBy("entityname", floor_to("lastupdatedate", DAY)).agg(points)
    return daily_df.select(
        "entityname",
        col("points.lastupdatedate").alias("times"),
        col("points.currentstockprice").alias("prices"),
    )


def compute_close_prices(quotes: DataFrame, window_seconds: int) -> DataFrame:
    """Return each entity's last tick price as ``close_price`` for every non-empty window of ``window_seconds``.

    Aggregates the quotes directly, so each task shuffles only one row per entity and window.
    """
    latest_tick_first = struct(-col("lastupdatedate"), "seq")
    grouped = filter_priced_quotes(quotes).groupBy(
        "entityname", floor_to("lastupdatedate", window_seconds).alias("window_start")
    )
    return grouped.agg(
        min_by("currentstockprice", latest_tick_first).alias("close_price")
    )


def returns(quotes: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between adjacent five-minute closes. Returns never span a gap."""

    def build_previous_close(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = (
            lag("window_start").over(window) == col("window_start") - RETURN_SECONDS
        )
        return {"close_before": when(is_adjacent, lag("close_price").over(window))}

    closes_df = with_range_windows(
        compute_close_prices(quotes, RETURN_SECONDS),
        build_previous_close,
        time="window_start",
        before=RETURN_SECONDS,
    )
    log_return = log_ratio(col("close_price"), col("close_before")).alias("log_return")
    return closes_df.filter(col("close_before").isNotNull()).select(
        "entityname", "window_start", log_return
    )


def compute_plausible_returns(quotes: DataFrame) -> DataFrame:
    """Compute returns, excluding outliers whose magnitude exceeds ``MAX_PLAUSIBLE_RETURN``."""
    return returns(quotes).filter(F.abs("log_return") <= MAX_PLAUSIBLE_RETURN)
