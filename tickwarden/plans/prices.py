"""Event-time price analytics over ticks: each entity's positive-price updates, deduplicated to the first record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.analytics import prices, shapes, signals
from tickwarden.jobs.archive import QuoteArchive
from tickwarden.plans.definitions import RETURNS_CTE, TICKS_CTE, epoch_date
from tickwarden.sources.replay import split_into_loads
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables


def distinct_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quotes in three batches into a deduplicated archive partitioned by day, and read it back."""
    archive = QuoteArchive(create_scratch_folder(spark, "archive") / "quotes")
    for batch_df in split_into_loads(
        Tables(spark, data_dir).raw_quotes, col("seq"), parts=3
    ):
        archive.load(batch_df)
    return archive.read().select(
        "entityname", "lastupdatedate", "quote_day", "seq", "currentstockprice"
    )


DISTINCT_QUOTE_ARCHIVE_SQL = f"""
SELECT entityname, lastupdatedate, {epoch_date("lastupdatedate")} AS quote_day, seq, currentstockprice
FROM raw_quotes
WHERE entityname IS NOT NULL AND isfinite(currentstockprice) AND lastupdatedate >= 0 AND lastupdatedate < 10000000000
QUALIFY seq = min(seq) OVER (PARTITION BY entityname, lastupdatedate)"""


def trailing_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-, 10- and 15-minute moving averages at every tick."""
    return prices.compute_trailing_averages(Tables(spark, data_dir).raw_quotes).drop(
        "ticks_5", "ticks_10"
    )


TRAILING_MOVING_AVERAGE_SQL = f"""
WITH {TICKS_CTE}
SELECT entityname, lastupdatedate, currentstockprice,
       avg(currentstockprice) OVER (in_time RANGE 299 PRECEDING) AS avg_5,
       avg(currentstockprice) OVER (in_time RANGE 599 PRECEDING) AS avg_10,
       avg(currentstockprice) OVER (in_time RANGE 899 PRECEDING) AS avg_15,
       count(*) OVER (in_time RANGE 899 PRECEDING) AS ticks_15
FROM ticks WINDOW in_time AS (PARTITION BY entityname ORDER BY lastupdatedate)"""


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which an entity's 5-minute moving average crosses its 15-minute one."""
    return signals.detect_crossovers(Tables(spark, data_dir).raw_quotes)


AVERAGE_CROSSOVERS_SQL = f"""
SELECT entityname, lastupdatedate, if(avg_5 > avg_15, 'up', 'down') AS direction, avg_5, avg_15
FROM ({TRAILING_MOVING_AVERAGE_SQL}) WHERE abs(avg_5 / avg_15 - 1) > 1e-8
QUALIFY direction <> lag(direction) OVER (PARTITION BY entityname ORDER BY lastupdatedate)"""


def window_over_window_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute less noisy historical alarms by comparing each completed window's average with the previous one."""
    tables = Tables(spark, data_dir)
    return signals.finished_window_alarms(tables.raw_quotes, tables.rules)


WINDOW_OVER_WINDOW_ALARMS_SQL = f"""
WITH {TICKS_CTE},
finished AS (
    SELECT entityname, windowtime, tolerance, lastupdatedate - lastupdatedate % (windowtime * 60) AS window_start,
           avg(currentstockprice) AS stockpriceavg
    FROM ticks, window_rules GROUP BY ALL)
SELECT entityname, windowtime, window_start, lag(window_start) OVER in_time AS prev_window_start, stockpriceavg,
       lag(stockpriceavg) OVER in_time AS prev_avg, abs(prev_avg - stockpriceavg) / prev_avg AS deviation
FROM finished WINDOW in_time AS (PARTITION BY entityname, windowtime ORDER BY window_start)
QUALIFY deviation >= tolerance"""


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build open, high, low and close (OHLC) bars of 1, 5, 15, 60 and 1440 minutes."""
    return prices.build_ohlc_bars(Tables(spark, data_dir).raw_quotes)


OHLC_BARS_SQL = f"""
WITH {TICKS_CTE}
SELECT entityname, bar_minutes, lastupdatedate - lastupdatedate % (bar_minutes * 60) AS bar_start,
       arg_min(currentstockprice, lastupdatedate) AS open_price, max(currentstockprice) AS high_price,
       min(currentstockprice) AS low_price, arg_max(currentstockprice, lastupdatedate) AS close_price,
       count(*) AS ticks
FROM ticks, (VALUES (1), (5), (15), (60), (1440)) sizes(bar_minutes) GROUP BY ALL"""


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price per window, capping each price's duration at 15 minutes."""
    tables = Tables(spark, data_dir)
    return prices.compute_time_weighted_averages(tables.raw_quotes, tables.rules)


TIME_WEIGHTED_AVERAGE_SQL = f"""
WITH {TICKS_CTE},
standing AS (
    SELECT *, least(lead(lastupdatedate) OVER (PARTITION BY entityname ORDER BY lastupdatedate),
                    lastupdatedate + 900) AS ends
    FROM ticks),
spread AS (
    SELECT *, unnest(range(lastupdatedate - lastupdatedate % (windowtime * 60), ends, windowtime * 60)) AS window_start
    FROM standing, window_rules),
parts AS (
    SELECT *, least(ends, window_start + windowtime * 60) - greatest(lastupdatedate, window_start) AS stood FROM spread)
SELECT entityname, windowtime, window_start, sum(stood)::BIGINT AS covered_seconds,
       sum(stood * currentstockprice) / sum(stood) AS weighted_avg
FROM parts GROUP BY ALL"""


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each entity's price to a common one-minute grid, forward-filling for less than 15 minutes."""
    return prices.resample_prices(Tables(spark, data_dir).raw_quotes)


MINUTE_PRICE_GRID_SQL = f"""
WITH {TICKS_CTE},
reached AS (SELECT *, unnest(range((lastupdatedate + 59) // 60 * 60, lastupdatedate + 900, 60)) AS grid_time FROM ticks)
SELECT entityname, grid_time, arg_max(currentstockprice, lastupdatedate) AS currentstockprice,
       grid_time - max(lastupdatedate) AS age_seconds
FROM reached GROUP BY entityname, grid_time"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers by close-to-close return."""
    return prices.find_top_movers(Tables(spark, data_dir).raw_quotes)


DAILY_TOP_MOVERS_SQL = f"""
WITH {TICKS_CTE},
closes AS (
    SELECT entityname, {epoch_date("lastupdatedate")} AS quote_day,
           arg_max(currentstockprice, lastupdatedate) AS close_price
    FROM ticks GROUP BY ALL),
changes AS (
    SELECT *, lag(close_price) OVER (PARTITION BY entityname ORDER BY quote_day) AS prev_close,
           close_price / prev_close - 1 AS day_change
    FROM closes)
SELECT quote_day, if(day_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY quote_day, direction ORDER BY abs(day_change) DESC, entityname))::INTEGER
           AS place,
       entityname, close_price, prev_close, day_change
FROM changes WHERE day_change <> 0 QUALIFY place <= 10"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's daily realized volatility from its five-minute returns."""
    return prices.compute_daily_volatility(Tables(spark, data_dir).raw_quotes)


REALIZED_VOLATILITY_SQL = f"""
WITH {RETURNS_CTE}
SELECT entityname, {epoch_date("window_start")} AS quote_day, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM returns GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's maximum drawdown over any duration, with its recovery time."""
    return prices.compute_max_drawdowns(Tables(spark, data_dir).raw_quotes)


MAX_DRAWDOWN_SQL = f"""
WITH {TICKS_CTE},
falls AS (
    SELECT entityname, lastupdatedate AS trough_time, currentstockprice AS trough_price,
           max(currentstockprice) OVER (PARTITION BY entityname ORDER BY lastupdatedate) AS peak_price,
           (peak_price - currentstockprice) / peak_price AS drawdown
    FROM ticks),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY entityname ORDER BY drawdown DESC, trough_time) = 1)
SELECT entityname, drawdown, min(lastupdatedate) FILTER (currentstockprice = peak_price) AS peak_time, peak_price,
       trough_time, trough_price,
       min(lastupdatedate) FILTER (lastupdatedate > trough_time AND currentstockprice >= peak_price) AS recovered_time
FROM worst JOIN ticks USING (entityname) GROUP BY ALL"""


def volatility_band_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks at least four standard deviations from their entity's mean over the preceding 15 minutes."""
    return signals.detect_band_breaks(Tables(spark, data_dir).raw_quotes)


VOLATILITY_BAND_ALARMS_SQL = f"""
WITH {TICKS_CTE}
SELECT entityname, lastupdatedate, currentstockprice, avg(currentstockprice) OVER history AS history_avg,
       stddev_samp(currentstockprice) OVER history AS history_sd,
       (currentstockprice - history_avg) / nullif(history_sd, 0) AS z_score
FROM ticks
WINDOW history AS (PARTITION BY entityname ORDER BY lastupdatedate RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 8 AND min(currentstockprice) OVER history < max(currentstockprice) OVER history
    AND abs(z_score) >= 4"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price outliers: ticks at least 2% from the median of a centered seven-tick window."""
    return signals.detect_spikes(Tables(spark, data_dir).raw_quotes)


PRICE_SPIKES_SQL = f"""
WITH {TICKS_CTE}
SELECT *, median(currentstockprice) OVER around AS local_median,
       abs(currentstockprice - local_median) / local_median AS distance
FROM ticks WINDOW around AS (PARTITION BY entityname ORDER BY lastupdatedate ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER around = 7 AND distance >= 0.02"""


def price_scale_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated prices that are off by a power of ten, such as cents for dollars, with corrected values."""
    return signals.repair_scale_errors(Tables(spark, data_dir).raw_quotes)


PRICE_SCALE_REPAIRS_SQL = f"""
SELECT seq, entityname, lastupdatedate, currentstockprice,
       log10(currentstockprice / local_median)::INTEGER AS power_of_ten,
       currentstockprice / pow(10, power_of_ten) AS repaired_price
FROM ({PRICE_SPIKES_SQL}) WHERE power_of_ten <> 0 AND abs(repaired_price - local_median) / local_median <= 0.05"""


def cusum_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect gradual drifts of over 1% whose individual steps stay below the alarm tolerance."""
    return signals.detect_drifts(Tables(spark, data_dir).raw_quotes)


def clipped_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute averages, iteratively removing outliers until none remain."""
    return shapes.compute_clipped_averages(Tables(spark, data_dir).raw_quotes)


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's intraday prices into segments with a stable price level."""
    return shapes.segment_price_levels(Tables(spark, data_dir).raw_quotes)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each day's ticks for charting, keeping the interpolated line within 0.5% of every price."""
    return shapes.downsample_for_chart(Tables(spark, data_dir).raw_quotes)
