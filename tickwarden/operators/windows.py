"""Tumbling event-time windows of several sizes, with grace periods and averages."""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
)

from tickwarden.functions.times import floor_to
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.scan import greatest, scan
from tickwarden.rules import Rules

SERIES_KEY = ("entityname", "windowtime")
WINDOW_KEY = (*SERIES_KEY, "window_start")
TOTAL_COLUMNS = ("stockpricecounter", "stockpriceaccumulator")


class Clock(Enum):
    """The level at which stream time is tracked to detect late quotes."""

    SHARD = "shard"
    ENTITY = "entity"
    SINGLE = "single"

    @property
    def key(self) -> str:
        """The column that stream time is partitioned by, once ``route`` has been applied."""
        return "entityname" if self is Clock.ENTITY else "shard"

    def route(self, quotes: DataFrame) -> DataFrame:
        """Assign all quotes to shard 0 for the ``SINGLE`` scope; otherwise return them unchanged."""
        return quotes.withColumn("shard", lit(0)) if self is Clock.SINGLE else quotes


class TimeUnit(Enum):
    """The unit in which ``lastupdatedate`` is interpreted."""

    SECONDS = "s"
    MILLISECONDS = "ms"

    @property
    def per_minute(self) -> int:
        """The number of units in a minute."""
        return 60 if self is TimeUnit.SECONDS else 60_000


def with_stream_time(
    quotes: DataFrame, blocks: Blocks, key: str, state_df: DataFrame | None = None
) -> DataFrame:
    """Add ``stream_time``: the greatest time so far among the quotes that share ``key``, this one included.

    Args:
        clocks: The ``stream_time`` that each value of ``key`` had reached before these quotes.
    """
    seeds = (
        None
        if state_df is None
        else state_df.select(key, col("stream_time").alias("lastupdatedate"))
    )
    return scan(
        quotes,
        blocks,
        [key],
        {"stream_time": greatest("lastupdatedate")},
        seeds=seeds,
        deal=True,
    )


def explode_rules(rules: Rules) -> Column:
    """Return a generator expression that emits one row of ``windowtime``, ``grace`` and ``tolerance`` per rule."""
    literals = [
        struct(lit(rule.windowtime), lit(rule.grace), lit(float(rule.tolerance)))
        for rule in rules
    ]
    return inline(
        array(*literals).cast(
            "array<struct<windowtime: int, grace: int, tolerance: double>>"
        )
    )


def lookup_by_window_size(values: Mapping[int, object], value_type: str) -> Column:
    """Look up a row's ``windowtime`` in a literal map, returning null if it is missing."""
    entries = [lit(part) for entry in values.items() for part in entry]
    return try_element_at(
        create_map(*entries).cast(f"map<int, {value_type}>"), col("windowtime")
    )


def lookup_rule_setting(rules: Rules, name: str) -> Column:
    """Return the ``grace`` or ``tolerance`` for a row's ``windowtime``, or null if that window size has no rule."""
    value_type = "double" if name == "tolerance" else "int"
    return lookup_by_window_size(
        {rule.windowtime: getattr(rule, name) for rule in rules}, value_type
    )


def assign_windows(
    quotes: DataFrame, rules: Rules, unit: TimeUnit = TimeUnit.SECONDS
) -> DataFrame:
    """Return one row per quote and rule, with the ``window_start`` of the quote's window under that rule."""
    window_start = floor_to("lastupdatedate", col("windowtime") * unit.per_minute)
    return quotes.select("*", explode_rules(rules)).withColumn(
        "window_start", window_start
    )


def time_past_grace(unit: TimeUnit = TimeUnit.SECONDS) -> Column:
    """Return how far ``stream_time`` is past the end of the grace period; negative while the window is open."""
    # Timestamps may be near the 64-bit limit, so use the window's age rather than its end to avoid overflow.
    window_age = F.greatest(col("stream_time") - col("window_start"), lit(0))
    return window_age - (col("windowtime") + col("grace")) * unit.per_minute


def is_on_time(unit: TimeUnit = TimeUnit.SECONDS) -> Column:
    """Return true if the grace period of the row's window has not expired."""
    return time_past_grace(unit) < 0


def with_average(totals_df: DataFrame) -> DataFrame:
    """Add ``stockpriceavg``, computed from each row's price sum and count."""
    return totals_df.withColumn(
        "stockpriceavg", col("stockpriceaccumulator") / col("stockpricecounter")
    )


def compute_window_totals(
    on_time_quotes: DataFrame, open_windows: DataFrame | None = None
) -> DataFrame:
    """Compute the final price count and sum of each window updated by these quotes.

    Args:
        open_windows: The window totals before this batch of quotes.
    """
    totals_df = on_time_quotes.groupBy(*WINDOW_KEY).agg(
        count("*").alias("stockpricecounter"),
        F.sum("currentstockprice").alias("stockpriceaccumulator"),
    )
    if open_windows is None:
        return totals_df
    previous_df = open_windows.select(
        *WINDOW_KEY, struct(*TOTAL_COLUMNS).alias("earlier")
    )
    merged_cols = {
        name: col(name) + coalesce(col("earlier")[name], lit(0))
        for name in TOTAL_COLUMNS
    }
    return (
        totals_df.join(previous_df, list(WINDOW_KEY), "left")
        .withColumns(merged_cols)
        .drop("earlier")
    )
