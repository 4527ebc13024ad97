"""Batch queries that run the monitor over stored history, end to end and stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.analytics.audits import compare_migration_alarms
from tickwarden.functions import json_text
from tickwarden.jobs.history import backfill, replay_history, resume_history
from tickwarden.jobs.publish import publish_alarms, publish_averages
from tickwarden.jobs.restatement import filter_restated_windows, restate_windows
from tickwarden.operators.alarms import filter_alarms, score_log, filter_valid_averages
from tickwarden.operators.dedup import get_latest_per_key
from tickwarden.operators.ingest import QUOTE_FIELDS, decode_valid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import (
    decode_series_records,
    encode_deduped_quote_records,
)
from tickwarden.operators.windows import (
    SERIES_KEY,
    WINDOW_KEY,
    Clock,
    TimeUnit,
    assign_windows,
    time_past_grace,
    compute_window_totals,
    with_average,
)
from tickwarden.plans.definitions import (
    MONITOR_CTE,
    POLLED_QUOTES_CTE,
    PUBLISHED_CTE,
    STORED_AVG_SQL,
    STORED_TIME_SQL,
    build_monitor_ctes,
    utc,
)
from tickwarden.rules import DEFAULT_RULES
from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables


def _monitor(spark: SparkSession, data_dir: str) -> Monitor:
    tables = Tables(spark, data_dir)
    return Monitor(tables.raw_quotes, tables.rules)


def price_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: replay stored quotes to produce averages and alarms, and read the alarms back."""
    return replay_history(
        _monitor(spark, data_dir),
        create_scratch_folder(spark, "replay"),
        leave_state=False,
    ).alarms.read()


PRICE_ALARMS_SQL = (
    f"WITH {MONITOR_CTE} SELECT seq, entityname, windowtime, deviation FROM alarms"
)


def resume_price_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a previous run's latest quotes and averages and return the resulting alarms."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "resume")
    return resume_history(
        tables.raw_quotes, tables.rules, tables.quote_store, tables.average_log, folder
    ).alarms.read()


RESUME_PRICE_ALARMS_SQL = f"""
WITH {build_monitor_ctes(stored_time=STORED_TIME_SQL, stored_avg=STORED_AVG_SQL)}
SELECT seq, entityname, windowtime, deviation FROM alarms"""


def payloads_to_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alarms from provider payloads, using per-entity stream time to identify late quotes."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "backfill")
    return backfill(
        tables.provider_payloads, tables.watchlist, tables.rules, folder
    ).alarms.read()


PAYLOADS_TO_ALARMS_SQL = f"""
WITH {build_monitor_ctes(POLLED_QUOTES_CTE, clock="entityname")} SELECT seq, entityname, windowtime, deviation FROM alarms"""


def legacy_alarm_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarms with legacy behaviour: seconds read as milliseconds, global stream time and zero tolerance.

    Teams migrating from a legacy deployment can compare these alarms with those of ``price_alarms``.
    """
    monitor = Monitor(
        Tables(spark, data_dir).raw_quotes,
        DEFAULT_RULES,
        Clock.SINGLE,
        TimeUnit.MILLISECONDS,
    )
    return filter_alarms(monitor.scored, DEFAULT_RULES).drop(
        "window_start", "published_at"
    )


_DEFAULT_RULES = (
    "(VALUES (5, 5, 0), (10, 10, 0), (15, 15, 0)) rules(windowtime, grace, tolerance)"
)

LEGACY_ALARM_REPLAY_SQL = f"""
WITH {build_monitor_ctes(rules=_DEFAULT_RULES, clock="NULL", minute=60_000)}
SELECT seq, entityname, windowtime, stockpriceavg, prev_avg, deviation FROM alarms"""


def migration_alarm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms kept, lost and gained per series when migrating from legacy to correctly sized windows."""
    tables = Tables(spark, data_dir)
    return compare_migration_alarms(tables.raw_quotes, tables.rules)


MIGRATION_ALARM_CHANGES_SQL = f"""
WITH legacy AS (WITH {build_monitor_ctes(clock="NULL", minute=60_000)} SELECT * FROM alarms)
SELECT entityname, windowtime, count(*) FILTER (legacy.seq = migrated.seq) AS alarms_kept,
       count(*) FILTER (migrated.seq IS NULL) AS alarms_lost, count(*) FILTER (legacy.seq IS NULL) AS alarms_gained
FROM legacy FULL JOIN ({PRICE_ALARMS_SQL}) migrated USING (seq, entityname, windowtime) GROUP BY ALL"""


def previous_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid quote's update time and the previous one for its key (null for the first quote)."""
    return duplicate_flag(spark, data_dir).select(
        "seq", "record_key", "lastupdatedate", "prev_lastupdatedate"
    )


PREVIOUS_QUOTE_JOIN_SQL = f"WITH {MONITOR_CTE} SELECT seq, record_key, lastupdatedate, prev_lastupdatedate FROM flagged"


def duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid quote with its key's previous update time and a duplicate flag, to audit deduplication."""
    flagged = Monitor(Tables(spark, data_dir).raw_quotes).flagged
    return flagged.select(
        "seq", "record_key", *QUOTE_FIELDS, "prev_lastupdatedate", "isduplicate"
    )


DUPLICATE_FLAG_SQL = f"""
WITH {MONITOR_CTE}
SELECT seq, record_key, entityname, currentstockprice, lastupdatedate, prev_lastupdatedate, isduplicate FROM flagged"""


def dedup_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid quotes with consecutive duplicates removed per key."""
    return Monitor(Tables(spark, data_dir).raw_quotes).kept.select(
        "seq", "record_key", *QUOTE_FIELDS
    )


DEDUP_CONSECUTIVE_SQL = f"""
WITH {MONITOR_CTE} SELECT seq, record_key, entityname, currentstockprice, lastupdatedate FROM kept"""


def dedup_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated quotes to a keyed JSON log, and decode it as the next stage would."""
    log = FolderLog(create_scratch_folder(spark, "kept"), schemas.KEYED_RECORDS)
    log.append_missing(
        encode_deduped_quote_records(
            Monitor(Tables(spark, data_dir).raw_quotes).kept.orderBy("seq")
        ),
        ["seq"],
    )
    return decode_valid_quotes(log.read()).drop("received_at")


DEDUP_LOG_ROUNDTRIP_SQL = DEDUP_CONSECUTIVE_SQL


def window_rules_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deduplicated quote and rule, with the assigned window and tolerance."""
    monitor = _monitor(spark, data_dir)
    return assign_windows(monitor.kept, monitor.rules).select(
        "seq", *WINDOW_KEY, "tolerance"
    )


WINDOW_RULES_FANOUT_SQL = f"WITH {MONITOR_CTE} SELECT seq, entityname, windowtime, window_start, tolerance FROM windowed"


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series key that consumers receive with each valid published average."""
    key = json_text.series_key("entityname", col("windowtime")).alias("series_key")
    return filter_valid_averages(Tables(spark, data_dir).average_log).select("seq", key)


SERIES_KEY_SQL = f"WITH {PUBLISHED_CTE} SELECT seq, to_json(entityname)::VARCHAR || windowtime AS series_key FROM usable"


def late_data_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time deduplicated quotes for each rule, with the shard's stream time at arrival."""
    return _monitor(spark, data_dir).counted.select("seq", *WINDOW_KEY, "stream_time")


LATE_DATA_FILTER_SQL = f"WITH {MONITOR_CTE} SELECT seq, entityname, windowtime, window_start, stream_time FROM counted"


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late deduplicated quotes for each rule, which the monitor otherwise drops silently."""
    late_df = _monitor(spark, data_dir).late.withColumn(
        "seconds_late", time_past_grace()
    )
    return late_df.select(
        "seq",
        *SERIES_KEY,
        "lastupdatedate",
        "window_start",
        "stream_time",
        "seconds_late",
    )


LATE_QUOTES_SQL = f"""
WITH {MONITOR_CTE}
SELECT seq, entityname, windowtime, lastupdatedate, window_start, stream_time, overdue AS seconds_late
FROM windowed WHERE overdue >= 0"""


def window_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time quotes in each window and sum their prices."""
    return compute_window_totals(_monitor(spark, data_dir).counted)


WINDOW_COUNT_SUM_SQL = f"""
WITH {MONITOR_CTE}
SELECT entityname, windowtime, window_start, count(*) AS stockpricecounter,
       sum(currentstockprice) AS stockpriceaccumulator
FROM counted GROUP BY ALL"""


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's final count, sum and average for all window sizes."""
    return with_average(window_count_sum(spark, data_dir))


WINDOW_AVERAGE_SQL = f"""
SELECT *, stockpriceaccumulator / stockpricecounter AS stockpriceavg FROM ({WINDOW_COUNT_SUM_SQL})"""


def multi_window_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final averages for all window sizes. They are computed in one pass, so no union is needed."""
    return window_average(spark, data_dir).select(*WINDOW_KEY, "stockpriceavg")


MULTI_WINDOW_UNION_SQL = f"SELECT entityname, windowtime, window_start, stockpriceavg FROM ({WINDOW_AVERAGE_SQL})"


def running_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running window average for each on-time quote and rule."""
    return _monitor(spark, data_dir).averages.drop("published_at")


RUNNING_WINDOW_AVERAGE_SQL = f"""
WITH {MONITOR_CTE} SELECT seq, entityname, windowtime, window_start, stockpriceavg FROM averages"""


def average_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running averages as consumers receive them: by series, without window bounds."""
    return running_window_average(spark, data_dir).drop("window_start")


AVERAGE_RECORD_SQL = f"WITH {MONITOR_CTE} SELECT seq, entityname, windowtime, stockpriceavg FROM averages"


def averages_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every running average as a keyed JSON record, and read the records back."""
    log = FolderLog(create_scratch_folder(spark, "averages"), schemas.SERIES_RECORDS)
    publish_averages(_monitor(spark, data_dir), log)
    return decode_series_records(log.read(), "stockpriceavg")


def window_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late quotes into the stored window averages and return each restated window's old and new values."""
    return filter_restated_windows(
        restate_windows(
            _monitor(spark, data_dir), create_scratch_folder(spark, "windows")
        ).read()
    )


WINDOW_RESTATEMENT_SQL = f"""
WITH {MONITOR_CTE}
SELECT entityname, windowtime, window_start,
       count(*) FILTER (overdue < 0) AS published_count, avg(currentstockprice) FILTER (overdue < 0) AS published_avg,
       count(*) AS restated_count, avg(currentstockprice) AS restated_avg
FROM windowed GROUP BY ALL HAVING max(overdue) >= 0"""


def latest_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest valid average from the averages log, the baseline for its next alarm."""
    value_columns = ["stockpriceavg", "published_at"]
    latest_df = get_latest_per_key(
        filter_valid_averages(Tables(spark, data_dir).average_log),
        SERIES_KEY,
        value_columns,
    )
    return latest_df.select(*SERIES_KEY, "seq", *value_columns)


LATEST_AVERAGE_TABLE_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT entityname, windowtime, seq, stockpriceavg, {utc("published_at")} AS published_at FROM usable
QUALIFY seq = max(seq) OVER (PARTITION BY entityname, windowtime)"""


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative deviation between consecutive published averages per series, with no tolerance filter."""
    scored = score_log(Tables(spark, data_dir).average_log).filter(
        col("prev_avg").isNotNull()
    )
    return scored.select("seq", *SERIES_KEY, "stockpriceavg", "prev_avg", "deviation")


RELATIVE_DEVIATION_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT seq, entityname, windowtime, stockpriceavg, prev_avg, deviation FROM scored WHERE prev_avg IS NOT NULL"""


def previous_average_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each published average with the previous one in its series, excluding the first of each series."""
    return relative_deviation(spark, data_dir).drop("deviation")


PREVIOUS_AVERAGE_JOIN_SQL = (
    f"SELECT * EXCLUDE (deviation) FROM ({RELATIVE_DEVIATION_SQL})"
)


def tolerance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for deviations in the averages log that meet or exceed their window size's tolerance."""
    tables = Tables(spark, data_dir)
    return filter_alarms(score_log(tables.average_log), tables.rules).select(
        "seq", *SERIES_KEY, "deviation"
    )


TOLERANCE_FILTER_SQL = (
    f"WITH {PUBLISHED_CTE} SELECT seq, entityname, windowtime, deviation FROM alarms"
)


def alarms_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alarms in the averages log as keyed JSON records, and read the records back."""
    tables = Tables(spark, data_dir)
    log = FolderLog(create_scratch_folder(spark, "alarms"), schemas.SERIES_RECORDS)
    publish_alarms(tables.average_log, tables.rules, log)
    return decode_series_records(log.read(), "deviation")
