"""Running averages per window, computed for all window sizes with a single shuffle by entity.

Quotes are replicated per rule only after that shuffle. State from a previous run goes through the same shuffle as
synthetic quotes, which have a null ``seq`` so they sort first, and which each apply to a single window size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickwarden.operators.alarms import with_deviation
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.scan import scan, total
from tickwarden.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY,
    TimeUnit,
    assign_windows,
    is_on_time,
    with_average,
)
from tickwarden.rules import Rules

_COLUMNS = ("seq", *WINDOW_KEY, *TOTAL_COLUMNS, "stockpriceavg", "published_at")

# A baseline is encoded as the only quote in a pre-epoch window, which no real quote can fall into.
_BEFORE_EPOCH = -1


def compute_running_averages(
    quotes: DataFrame,
    rules: Rules,
    block_plan: Blocks,
    unit: TimeUnit,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """Compute the window's running count, sum and average for each quote and each rule under which it is on time.

    An average's ``published_at`` is the time at which its quote was received.

    Args:
        quotes: Accepted quotes with their ``stream_time``.
        open_windows: Window totals accumulated before these quotes.
    """
    return _accumulate(quotes, rules, block_plan, unit, open_windows, None).select(
        *_COLUMNS
    )


def compute_scored_averages(
    quotes: DataFrame,
    rules: Rules,
    block_plan: Blocks,
    unit: TimeUnit,
    open_windows: DataFrame | None = None,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Return the output of ``compute_running_averages`` with ``prev_avg`` and ``deviation`` added.

    Args:
        baselines: The latest average per series prior to these quotes.
    """
    averages = _accumulate(quotes, rules, block_plan, unit, open_windows, baselines)
    scored = with_deviation(averages, block_plan.repeated(len(rules)))
    return scored.filter(col("seq").isNotNull()).select(
        *_COLUMNS, "prev_avg", "deviation"
    )


def _state_to_quotes(
    state: DataFrame, event_time: Column, count: Column, price_sum_col: str
) -> DataFrame:
    return state.select(
        "entityname",
        col(price_sum_col).alias("currentstockprice"),
        event_time.alias("lastupdatedate"),
        event_time.alias("stream_time"),
        count.alias("stands_for"),
        col("windowtime").alias("only_size"),
    )


def _accumulate(
    quotes: DataFrame,
    rules: Rules,
    block_plan: Blocks,
    unit: TimeUnit,
    open_windows: DataFrame | None,
    baselines: DataFrame | None,
) -> DataFrame:
    """Compute the running averages, with each series' baseline prepended as its first row."""
    published_at = col("received_at").alias("published_at")
    inputs = [
        quotes.select(
            "seq",
            "entityname",
            "currentstockprice",
            "lastupdatedate",
            "stream_time",
            published_at,
        )
    ]
    if open_windows is not None:
        start = col("window_start")
        count = col("stockpricecounter")
        inputs.append(
            _state_to_quotes(open_windows, start, count, "stockpriceaccumulator")
        )
    if baselines is not None:
        inputs.append(
            _state_to_quotes(baselines, lit(_BEFORE_EPOCH), lit(1), "stockpriceavg")
        )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
    )

    by_entity = block_plan.cluster(combined, "entityname", copies=len(rules))
    windowed = assign_windows(by_entity, rules, unit).filter(is_on_time(unit))
    count = lit(1).cast("bigint")
    if len(inputs) > 1:
        windowed = windowed.filter(
            coalesce("only_size", "windowtime") == col("windowtime")
        )
        count = coalesce("stands_for", count)
    running_totals = {
        "stockpricecounter": total(count),
        "stockpriceaccumulator": total("currentstockprice"),
    }
    averages = with_average(
        scan(windowed, block_plan.repeated(len(rules)), WINDOW_KEY, running_totals)
    )
    return averages.filter(col("seq").isNotNull() | (col("window_start") < 0))
