"""Event-time price history: moving averages, OHLC bars, resampling and daily metrics. Late quotes are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from tickwarden.functions.times import DAY, MINUTE, day_of_epoch, floor_to
from tickwarden.operators.nearby import with_range_windows, with_trailing_moments
from tickwarden.operators.scan import greatest, previous, scan
from tickwarden.operators.ticks import (
    extract_ticks_bounded,
    compute_close_prices,
    returns,
    plan_tick_blocks,
    extract_ticks,
)
from tickwarden.operators.windows import WINDOW_KEY, explode_rules
from tickwarden.rules import Rules
from tickwarden.sources.sizing import bounded_shuffle

BAR_MINUTES = (1, 5, 15, 60, 1440)

# Maximum time a price is carried forward when no newer tick arrives.
MAX_PRICE_AGE = 15 * MINUTE


def compute_trailing_averages(
    quotes: DataFrame, minutes: Sequence[int] = (5, 10, 15)
) -> DataFrame:
    """Compute ``avg_<n>`` and ``ticks_<n>`` at every tick over a sliding window of the last n minutes."""
    moments = with_trailing_moments(
        extract_ticks(quotes).drop("seq"),
        {str(size): size * MINUTE for size in minutes},
    )
    metric_cols = [
        f"{metric}_{size}" for metric in ("avg", "ticks") for size in minutes
    ]
    return moments.select(
        "entityname", "lastupdatedate", "currentstockprice", *metric_cols
    )


def build_ohlc_bars(
    quotes: DataFrame, minutes: Sequence[int] = BAR_MINUTES
) -> DataFrame:
    """Build open, high, low and close bars of the given sizes, each of which must divide a day evenly."""
    if any(DAY % (size * MINUTE) for size in minutes):
        raise ValueError(f"bar sizes must divide a day, got {minutes!r}")
    num_quotes = quotes.count()
    ticks = extract_ticks_bounded(quotes, num_quotes).withColumn(
        "day", floor_to("lastupdatedate", DAY)
    )
    # No bar crosses midnight, so all bar sizes can share one shuffle by entity and day.
    by_day = bounded_shuffle(ticks, num_quotes * len(minutes), "entityname", "day")
    bar_start = floor_to("lastupdatedate", col("bar_minutes") * MINUTE).alias(
        "bar_start"
    )
    return (
        by_day.withColumn("bar_minutes", explode(lit(list(minutes))))
        .groupBy("entityname", "day", "bar_minutes", bar_start)
        .agg(
            min_by("currentstockprice", "lastupdatedate").alias("open_price"),
            F.max("currentstockprice").alias("high_price"),
            F.min("currentstockprice").alias("low_price"),
            max_by("currentstockprice", "lastupdatedate").alias("close_price"),
            count("*").alias("ticks"),
        )
        .drop("day")
    )


def _build_price_intervals(quotes: DataFrame, max_age: int) -> DataFrame:
    """Return ticks with ``until``, the exclusive end of each price's validity interval."""

    def build_end_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "until": least(
                lead("lastupdatedate").over(window), col("lastupdatedate") + max_age
            )
        }

    return with_range_windows(extract_ticks(quotes), build_end_column, after=max_age)


def compute_time_weighted_averages(
    quotes: DataFrame, rules: Rules, max_age: int = MAX_PRICE_AGE
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per window, which avoids bias from irregular polling."""
    width = col("windowtime").cast("bigint") * MINUTE
    window_starts = sequence(
        floor_to("lastupdatedate", width), floor_to(col("until") - 1, width), width
    )
    overlap_seconds = least("until", col("window_start") + width) - F.greatest(
        "lastupdatedate", "window_start"
    )
    return (
        _build_price_intervals(quotes, max_age)
        .select("*", explode_rules(rules))
        .withColumn("window_start", explode(window_starts))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum(overlap_seconds).alias("covered_seconds"),
            (
                F.sum(overlap_seconds * col("currentstockprice"))
                / F.sum(overlap_seconds)
            ).alias("weighted_avg"),
        )
    )


def resample_prices(
    quotes: DataFrame, step: int = MINUTE, max_age: int = MAX_PRICE_AGE
) -> DataFrame:
    """Resample each entity's price at multiples of ``step`` seconds, forward-filling for up to ``max_age`` seconds."""
    grid_start = floor_to(col("lastupdatedate") + (step - 1), step)
    grid_end = floor_to(col("until") - 1, step)
    age = col("grid_time") - col("lastupdatedate")
    return (
        _build_price_intervals(quotes, max_age)
        .filter(grid_start <= grid_end)
        .withColumn("grid_time", explode(sequence(grid_start, grid_end, lit(step))))
        .select(
            "entityname", "grid_time", "currentstockprice", age.alias("age_seconds")
        )
    )


def find_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by close-to-close return."""
    entity_window = Window.partitionBy("entityname").orderBy("window_start")
    change = col("day_change")
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("quote_day", "direction").orderBy(
        F.abs(change).desc(), "entityname"
    )
    return (
        compute_close_prices(quotes, DAY)
        .withColumn("prev_close", lag("close_price").over(entity_window))
        .withColumn("day_change", col("close_price") / col("prev_close") - 1)
        .filter(change != 0)
        .withColumn("quote_day", day_of_epoch("window_start"))
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "quote_day",
            "direction",
            "place",
            "entityname",
            "close_price",
            "prev_close",
            "day_change",
        )
    )


def compute_daily_volatility(quotes: DataFrame) -> DataFrame:
    """Compute daily realized volatility per entity: the square root of the sum of squared five-minute returns."""
    log_return = col("log_return")
    return (
        returns(quotes)
        .groupBy("entityname", day_of_epoch("window_start").alias("quote_day"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each entity's maximum drawdown and when it recovered. Ties resolve to the earliest drawdown."""
    price = col("currentstockprice")
    time = col("lastupdatedate")
    peak = col("peak.price")
    blocks = plan_tick_blocks(quotes)
    history = blocks.cluster(
        blocks.settle(extract_ticks(quotes).drop("seq"), "entityname"), "entityname"
    )
    peak_sort_key = struct(price.alias("price"), (-time).alias("negated_time"))
    with_peak = scan(history, blocks, ["entityname"], {"peak": greatest(peak_sort_key)})

    # A drawdown period runs from one tick at the peak (exclusive) to the next (inclusive), which marks its recovery.
    at_peak = price >= peak
    drawdowns = scan(
        with_peak, blocks, ["entityname"], {"dip_start": previous(when(at_peak, time))}
    )
    trough = struct(
        ((peak - price) / peak).alias("drawdown"),
        (-time).alias("negated_time"),
        (-col("peak.negated_time")).alias("peak_time"),
        peak.alias("peak_price"),
        time.alias("trough_time"),
        price.alias("trough_price"),
    )
    recovery_time = when(at_peak & col("dip_start").isNotNull(), time)
    return (
        drawdowns.groupBy("entityname", coalesce("dip_start", time))
        .agg(
            F.max(trough).alias("trough"), F.max(recovery_time).alias("recovered_time")
        )
        .groupBy("entityname")
        .agg(F.max(struct("trough", "recovered_time")).alias("worst"))
        .select("entityname", "worst.trough.*", "worst.recovered_time")
        .drop("negated_time")
    )
