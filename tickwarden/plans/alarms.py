"""Tolerance tuning and alarm analysis queries over the stored averages log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.analytics import alarm_reports, audits, sketches, tolerances
from tickwarden.jobs.tolerance_history import ToleranceHistory
from tickwarden.plans.definitions import (
    LISTINGS_CTE,
    PUBLISHED_CTE,
    build_published_ctes,
    utc,
)
from tickwarden.sources.replay import split_into_loads
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms that each of eight candidate tolerances would have raised, per window size."""
    return tolerances.sweep_tolerances(Tables(spark, data_dir).average_log)


TOLERANCE_SWEEP_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT windowtime, tolerance_bp, count(*) AS deviations, count(*) FILTER (deviation >= tolerance_bp / 1e4) AS alarms,
       count(DISTINCT entityname) FILTER (deviation >= tolerance_bp / 1e4) AS entities
FROM scored, (VALUES (0), (5), (10), (20), (50), (100), (200), (500)) candidates(tolerance_bp)
WHERE deviation IS NOT NULL GROUP BY ALL"""


def tolerance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tolerance for each series at which about 1% of updates would raise an alarm."""
    tables = Tables(spark, data_dir)
    return tolerances.calibrate_tolerances(tables.average_log, tables.rules)


TOLERANCE_CALIBRATION_SQL = f"""
WITH {PUBLISHED_CTE},
moves AS (SELECT * FROM scored WHERE isfinite(deviation) AND deviation >= 0),
suggested AS (
    SELECT entityname, windowtime,
           list(deviation ORDER BY deviation)[(99 * count(*) + 99) // 100] AS suggested_tolerance
    FROM moves GROUP BY ALL HAVING count(*) >= 20)
SELECT entityname, windowtime, count(*) AS deviations, suggested_tolerance,
       count(*) FILTER (deviation >= suggested_tolerance) AS alarms_suggested,
       sum((deviation >= tolerance)::INTEGER)::BIGINT AS alarms_now
FROM moves JOIN suggested USING (entityname, windowtime) GROUP BY ALL"""


def tolerance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tolerance changes, in two batches, into an SCD Type 2 table of validity periods."""
    history = ToleranceHistory(create_scratch_folder(spark, "tolerances"))
    for batch in split_into_loads(
        Tables(spark, data_dir).tolerance_changes, col("change_id"), parts=2
    ):
        history.load(batch)
    return history.periods()


_EDITS = """
edits AS (
    SELECT * REPLACE (CASE WHEN isfinite(tolerance) THEN tolerance END AS tolerance) FROM tolerance_changes
    QUALIFY row_number() OVER (PARTITION BY entityname, windowtime, effective_at ORDER BY change_id DESC) = 1)"""

TOLERANCE_HISTORY_SQL = f"""
WITH {_EDITS},
starts AS (
    SELECT *, {utc("effective_at")} AS valid_from FROM edits
    WINDOW in_time AS (PARTITION BY entityname, windowtime ORDER BY effective_at)
    QUALIFY row_number() OVER in_time = 1 OR tolerance IS DISTINCT FROM lag(tolerance) OVER in_time)
SELECT entityname, windowtime, valid_from,
       lead(valid_from) OVER (PARTITION BY entityname, windowtime ORDER BY valid_from) AS valid_to, tolerance, change_id
FROM starts"""


def changing_tolerance_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarms using the tolerance in effect for the series when each average was published."""
    tables = Tables(spark, data_dir)
    return tolerances.compute_point_in_time_alarms(
        tables.average_log, tables.tolerance_changes, tables.rules
    )


CHANGING_TOLERANCE_ALARMS_SQL = f"""
WITH {PUBLISHED_CTE}, {_EDITS}
SELECT seq, scored.entityname, scored.windowtime, deviation, coalesce(edits.tolerance, scored.tolerance) AS tolerance,
       CASE WHEN edits.tolerance IS NOT NULL THEN change_id END AS change_id
FROM scored ASOF LEFT JOIN edits
  ON scored.entityname = edits.entityname AND scored.windowtime = edits.windowtime AND published_at >= effective_at
WHERE deviation >= coalesce(edits.tolerance, scored.tolerance)"""


def subscription_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each user subscription would have received, with the first and last ``seq``."""
    tables = Tables(spark, data_dir)
    return tolerances.count_subscription_alerts(
        tables.average_log, tables.alarm_subscriptions, tables.rules
    )


SUBSCRIPTION_ALARM_COUNTS_SQL = f"""
WITH {PUBLISHED_CTE},
wishes AS (
    SELECT own.* REPLACE (if(isfinite(own.tolerance), own.tolerance, window_rules.tolerance) AS tolerance)
    FROM alarm_subscriptions own LEFT JOIN window_rules USING (windowtime))
SELECT subscription_id, user_id, wishes.tolerance, count(seq) AS alarms, min(seq) AS first_seq, max(seq) AS last_seq
FROM wishes LEFT JOIN scored
  ON scored.entityname = wishes.entityname AND scored.windowtime = wishes.windowtime AND deviation >= wishes.tolerance
GROUP BY ALL"""


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's alarms into episodes, using a 15-minute inactivity gap."""
    tables = Tables(spark, data_dir)
    return alarm_reports.episodes(tables.average_log, tables.rules)


ALARM_EPISODES_SQL = f"""
WITH {PUBLISHED_CTE},
gaps AS (
    SELECT *, epoch_us(published_at)
              - lag(epoch_us(published_at)) OVER (PARTITION BY entityname ORDER BY published_at) AS gap
    FROM alarms),
numbered AS (
    SELECT *, count(*) FILTER (gap > 900000000) OVER (PARTITION BY entityname ORDER BY published_at) AS episode
    FROM gaps)
SELECT entityname, {utc("min(published_at)")} AS started_at, {utc("max(published_at)")} AS ended_at,
       count(*) AS alarms, count(DISTINCT windowtime)::INTEGER AS window_sizes, max(deviation) AS peak_deviation
FROM numbered GROUP BY entityname, episode"""


def alarm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms by market, day and window size, with all subtotals and the entity with the most alarms."""
    tables = Tables(spark, data_dir)
    return alarm_reports.rollup_alarms(
        tables.average_log, tables.rules, tables.watchlist
    )


ALARM_ROLLUP_SQL = f"""
WITH {PUBLISHED_CTE}, {LISTINGS_CTE},
placed AS (
    SELECT entityname, coalesce(market, 'unknown') AS market, {utc("published_at")}::DATE AS alarm_day, windowtime
    FROM alarms LEFT JOIN listings USING (entityname)),
per_entity AS (SELECT *, count(*) AS own FROM placed GROUP BY entityname, CUBE (market, alarm_day, windowtime))
SELECT market, alarm_day, windowtime, sum(own)::BIGINT AS alarms, count(*) AS entities,
       first(entityname ORDER BY own DESC, entityname) AS top_entity, max(own) AS top_alarms
FROM per_entity GROUP BY ALL"""


def market_alarm_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-minute slots in which at least half of a market's active entities raise an alarm."""
    tables = Tables(spark, data_dir)
    return alarm_reports.detect_alarm_storms(
        tables.average_log, tables.rules, tables.watchlist
    )


MARKET_ALARM_STORMS_SQL = f"""
WITH {PUBLISHED_CTE}, {LISTINGS_CTE}
SELECT coalesce(market, 'unknown') AS market, time_bucket(INTERVAL 5 MINUTE, {utc("published_at")}) AS slot_start,
       count(DISTINCT entityname) AS active, count(DISTINCT entityname) FILTER (deviation >= tolerance) AS alarmed,
       count(DISTINCT entityname) FILTER (deviation >= tolerance AND stockpriceavg < prev_avg) AS falling
FROM scored LEFT JOIN listings USING (entityname)
GROUP BY 1, 2 HAVING alarmed >= 3 AND 2 * alarmed >= active"""


def alarm_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alarm's price move held or had reverted fifteen minutes later."""
    tables = Tables(spark, data_dir)
    return alarm_reports.compute_follow_through(tables.average_log, tables.rules)


ALARM_FOLLOW_THROUGH_SQL = f"""
WITH {PUBLISHED_CTE},
followed AS (
    SELECT own.seq, own.entityname, own.windowtime, if(own.stockpriceavg > prev_avg, 'up', 'down') AS direction,
           prev_avg, own.stockpriceavg, last(later.stockpriceavg ORDER BY later.published_at, later.seq) AS later_avg
    FROM alarms own LEFT JOIN usable later
      ON later.entityname = own.entityname AND later.windowtime = own.windowtime
     AND epoch_us(later.published_at) - epoch_us(own.published_at) BETWEEN 1 AND 900000000
    WHERE own.stockpriceavg <> prev_avg GROUP BY ALL)
SELECT *, CASE WHEN later_avg IS NULL THEN 'unknown'
               WHEN if(direction = 'up', later_avg > prev_avg, later_avg < prev_avg) THEN 'held'
               ELSE 'undone' END AS outcome
FROM followed"""


def alarm_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying on upward alarms and selling on downward ones, returning each position and its gain."""
    tables = Tables(spark, data_dir)
    return alarm_reports.positions(tables.average_log, tables.rules)


ALARM_POSITIONS_SQL = f"""
WITH {PUBLISHED_CTE},
trades AS (
    SELECT *, stockpriceavg > prev_avg AS rose FROM alarms
    WHERE stockpriceavg > 0 AND prev_avg > 0 AND stockpriceavg <> prev_avg
    QUALIFY rose <> lag(rose, 1, false) OVER (PARTITION BY entityname, windowtime ORDER BY seq))
SELECT entityname, windowtime, seq AS entry_seq, stockpriceavg AS entry_price, lead(seq) OVER in_order AS exit_seq,
       lead(stockpriceavg) OVER in_order AS exit_price, exit_price / entry_price - 1 AS gain
FROM trades WINDOW in_order AS (PARTITION BY entityname, windowtime ORDER BY seq) QUALIFY rose"""


def redelivery_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spurious alarms caused by redelivered averages, and the alarms that redelivery masked."""
    tables = Tables(spark, data_dir)
    return audits.find_redelivery_effects(tables.average_log, tables.rules)


_ONCE_EACH = """(
    SELECT * FROM average_log
    QUALIFY seq = min(seq) OVER (PARTITION BY entityname, windowtime, published_at, stockpriceavg))"""

REDELIVERY_ALARMS_SQL = f"""
WITH raised AS (WITH {PUBLISHED_CTE} SELECT * FROM alarms),
     due AS (WITH {build_published_ctes(_ONCE_EACH)} SELECT * FROM alarms)
SELECT seq, entityname, windowtime, 'spurious' AS effect, deviation FROM raised ANTI JOIN due USING (seq)
UNION ALL
SELECT seq, entityname, windowtime, 'masked', deviation FROM due ANTI JOIN raised USING (seq)"""


def alarm_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of twenty alarms per day and window size for manual review."""
    tables = Tables(spark, data_dir)
    return alarm_reports.stratified_sample(tables.average_log, tables.rules)


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deviation percentiles per window size and day, to help choose tolerances."""
    return sketches.estimate_deviation_quantiles(Tables(spark, data_dir).average_log)
