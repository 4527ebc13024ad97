"""Streaming queries. Each job replays a stored table in order, stops partway and resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.analytics.audits import reconcile_logs
from tickwarden.operators.ingest import QUOTE_FIELDS, decode_valid_quotes
from tickwarden.operators.records import decode_series_records
from tickwarden.plans.definitions import (
    LOGGED_QUOTES_CTE,
    MONITOR_CTE,
    PUBLISHED_CTE,
    STORED_QUOTES_CTE,
    STORED_TIME_SQL,
    build_monitor_ctes,
    utc,
)
from tickwarden.plans.monitor import (
    RUNNING_WINDOW_AVERAGE_SQL,
    TOLERANCE_FILTER_SQL,
    WINDOW_AVERAGE_SQL,
)
from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.replay import replay_as_log
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables
from tickwarden.streaming.alerts import AlarmConfirmer, AlarmThrottle, PriceBoard
from tickwarden.streaming.chain import (
    DeviationAlarmer,
    LatestQuoteKeeper,
    QuoteDeduplicator,
    RunningAverager,
)
from tickwarden.streaming.chart import AverageChart
from tickwarden.streaming.ewma import EwmaAlarmer
from tickwarden.streaming.feed_watch import HeavyKeyWatch, SilenceWatch
from tickwarden.streaming.monitor import PriceMonitor, QuotePublisher
from tickwarden.streaming.windows import HoppingAverager, TumblingAverager, WindowCloser


def stream_quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quotes to a raw log as provider payloads arrive, then decode the log."""
    tables = Tables(spark, data_dir)
    job = QuotePublisher(
        create_scratch_folder(spark, "publisher"), tables.watchlist
    ).replay(tables.provider_payloads)
    return decode_valid_quotes(job.quote_log.read()).select(
        "seq", col("record_key").alias("log_key"), *QUOTE_FIELDS
    )


def stream_price_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor end to end over the raw binary log and decode the published alarms."""
    tables = Tables(spark, data_dir)
    job = PriceMonitor(create_scratch_folder(spark, "monitor"), tables.rules).replay(
        tables.quote_log
    )
    return decode_series_records(job.alarms.read(), "deviation").drop(
        "series_key", "log_value"
    )


STREAM_PRICE_ALARMS_SQL = f"""
WITH {build_monitor_ctes(LOGGED_QUOTES_CTE)} SELECT seq, entityname, windowtime, deviation FROM alarms"""


def backfill_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored history, resume streaming from the resulting state, and read all alarms back."""
    tables = Tables(spark, data_dir)
    job = PriceMonitor(
        create_scratch_folder(spark, "monitor"), tables.rules
    ).publish_history(tables.raw_quotes)
    alarms = job.replay(tables.quote_log).alarms.read()
    return decode_series_records(alarms, "deviation", "source").drop(
        "series_key", "log_value"
    )


_HISTORY_THEN_LIVE = f"""
feed AS (SELECT *, 'history' AS source FROM (WITH {STORED_QUOTES_CTE} FROM valid)
         UNION ALL BY NAME SELECT *, 'live' AS source FROM (WITH {LOGGED_QUOTES_CTE} FROM valid)),
valid AS (SELECT * EXCLUDE (seq), seq AS own_seq, row_number() OVER (ORDER BY source, feed.seq) AS seq FROM feed)"""

BACKFILL_TO_LIVE_SQL = f"""
WITH {build_monitor_ctes(_HISTORY_THEN_LIVE)}
SELECT source, own_seq AS seq, entityname, windowtime, deviation FROM alarms"""


def stream_average_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streaming monitor's published averages into a per-minute chart in a downstream job."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "chart")
    monitor = PriceMonitor(folder / "monitor", tables.rules)
    chart_job = AverageChart(folder / "charter")
    for log in replay_as_log(tables.quote_log, col("seq"), parts=2):
        monitor.start(log).awaitTermination()
        chart_job.start(monitor.averages).awaitTermination()
    return chart_job.chart.read()


STREAM_AVERAGE_CHART_SQL = f"""
WITH {build_monitor_ctes(LOGGED_QUOTES_CTE)}
SELECT entityname, windowtime, date_trunc('minute', {utc("received_at")}) AS chart_minute, count(*) AS updates,
       min(stockpriceavg) AS low_avg, max(stockpriceavg) AS high_avg, arg_max(stockpriceavg, seq) AS last_avg,
       max(seq) AS last_seq
FROM averages GROUP BY ALL"""


def stream_keyed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages as separate jobs connected only by keyed JSON logs, and reconcile record counts."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "stages")
    deduped_log, latest_log = (
        FolderLog(folder / name, schemas.QUOTE_LOG) for name in ("kept", "latest")
    )
    average_log, alarm_log = (
        FolderLog(folder / name, schemas.SERIES_RECORDS)
        for name in ("averages", "alarms")
    )
    for log in replay_as_log(tables.quote_log, col("seq"), parts=2):
        QuoteDeduplicator(folder / "deduplicator", deduped_log, latest_log).start(
            log
        ).awaitTermination()
        RunningAverager(folder / "averager", tables.rules, average_log).start(
            deduped_log
        ).awaitTermination()
        DeviationAlarmer(folder / "alarmer", tables.rules, alarm_log).start(
            average_log
        ).awaitTermination()
    return reconcile_logs(
        deduped_log.read(), average_log.read(), alarm_log.read(), tables.rules
    )


STREAM_KEYED_STAGES_SQL = f"""
WITH {build_monitor_ctes(LOGGED_QUOTES_CTE)}
SELECT entityname, windowtime, count(*) AS quotes, count(stockpriceavg) AS averages,
       count(*) FILTER (deviation >= scored.tolerance) AS alarms, arg_max(stockpriceavg, seq) AS last_avg
FROM windowed LEFT JOIN scored USING (seq, entityname, windowtime) GROUP BY ALL"""


def stream_dedup_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first streaming stage: drop consecutive duplicate quotes per key."""
    job = QuoteDeduplicator(create_scratch_folder(spark, "dedup"))
    return (
        job.replay(Tables(spark, data_dir).raw_quotes)
        .kept_quotes.read()
        .drop("received_at")
    )


STREAM_DEDUP_CONSECUTIVE_SQL = f"""
WITH {MONITOR_CTE} SELECT seq, shard, record_key, entityname, currentstockprice, lastupdatedate, isduplicate FROM kept"""


def stream_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second streaming stage: emit each window's running average after every on-time quote."""
    tables = Tables(spark, data_dir)
    job = RunningAverager(
        create_scratch_folder(spark, "averager"), tables.rules
    ).replay(tables.raw_quotes)
    return job.averages.read().drop("published_at")


STREAM_RUNNING_AVERAGE_SQL = RUNNING_WINDOW_AVERAGE_SQL


def stream_deviation_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the third streaming stage: emit an alarm when a published average moves by at least its tolerance."""
    tables = Tables(spark, data_dir)
    return (
        DeviationAlarmer(create_scratch_folder(spark, "alarmer"), tables.rules)
        .replay(tables.average_log)
        .alarms.read()
    )


STREAM_DEVIATION_ALARMS_SQL = TOLERANCE_FILTER_SQL


def latest_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new quotes into a copy of the stored latest-quote table and return the result."""
    tables = Tables(spark, data_dir)
    job = LatestQuoteKeeper(create_scratch_folder(spark, "latest"))
    job.restore(tables.quote_store)
    return job.replay(tables.raw_quotes).latest_quotes.read()


LATEST_QUOTE_UPSERT_SQL = f"""
WITH {build_monitor_ctes(stored_time=STORED_TIME_SQL)}
SELECT * FROM (SELECT record_key, entityname, currentstockprice, lastupdatedate, seq FROM kept
               UNION ALL BY NAME SELECT * FROM quote_store)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC NULLS LAST) = 1"""


def stream_tumbling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of counts and averages for all tumbling windows, open or closed."""
    tables = Tables(spark, data_dir)
    return (
        TumblingAverager(create_scratch_folder(spark, "tumbling"), tables.rules)
        .replay(tables.raw_quotes)
        .averages()
    )


STREAM_TUMBLING_AVERAGE_SQL = (
    f"SELECT * EXCLUDE (stockpriceaccumulator) FROM ({WINDOW_AVERAGE_SQL})"
)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's final average once, when its entity's stream time reaches the end of the grace period."""
    tables = Tables(spark, data_dir)
    return (
        WindowCloser(create_scratch_folder(spark, "closer"), tables.rules)
        .replay(tables.raw_quotes)
        .closed_windows.read()
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {build_monitor_ctes(clock="entityname")},
totals AS (
    SELECT entityname, windowtime, window_start, window_start::HUGEINT + (windowtime + grace) * 60 AS deadline,
           count(*) AS stockpricecounter, avg(currentstockprice) AS stockpriceavg
    FROM counted GROUP BY ALL)
SELECT totals.entityname, windowtime, window_start, min(seq) AS closed_by_seq, stockpricecounter, stockpriceavg
FROM totals JOIN kept ON kept.entityname = totals.entityname AND kept.lastupdatedate >= deadline
GROUP BY ALL"""


def stream_hopping_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average distinct updates over 15-minute hopping windows with a 5-minute slide."""
    return (
        HoppingAverager(create_scratch_folder(spark, "hopping"))
        .replay(Tables(spark, data_dir).raw_quotes)
        .averages()
    )


STREAM_HOPPING_AVERAGE_SQL = """
WITH updates AS (
    SELECT DISTINCT entityname, lastupdatedate, currentstockprice FROM raw_quotes
    WHERE entityname IS NOT NULL AND isfinite(currentstockprice)
      AND abs(lastupdatedate - floor(epoch(received_at))) <= 1800)
SELECT entityname, (floor(lastupdatedate / 300)::BIGINT - hop) * 300 AS window_start,
       count(*) AS stockpricecounter, avg(currentstockprice) AS stockpriceavg
FROM updates, range(3) hops(hop) GROUP BY ALL"""


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a price board with each entity's latest 5, 10 and 15-minute averages and alarm count."""
    tables = Tables(spark, data_dir)
    return (
        PriceBoard(create_scratch_folder(spark, "board"), tables.rules)
        .replay(tables.average_log)
        .board.read()
    )


STREAM_PRICE_BOARD_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT entityname,
       arg_max(stockpriceavg, seq) FILTER (windowtime = 5) AS avg_5,
       arg_max(stockpriceavg, seq) FILTER (windowtime = 10) AS avg_10,
       arg_max(stockpriceavg, seq) FILTER (windowtime = 15) AS avg_15,
       max(seq) AS last_seq, count(*) FILTER (deviation >= tolerance) AS alarms,
       arg_max({utc("published_at")}, seq) FILTER (deviation >= tolerance) AS last_alarm_at
FROM scored GROUP BY ALL"""


def stream_alarm_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle each series to one notification per 15 minutes, counting alarms suppressed since the previous one."""
    tables = Tables(spark, data_dir)
    job = AlarmThrottle(create_scratch_folder(spark, "throttle"), tables.rules)
    return job.replay(tables.average_log).notifications.read()


STREAM_ALARM_COOLDOWN_SQL = f"""
WITH RECURSIVE {PUBLISHED_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY entityname, windowtime ORDER BY seq) AS place FROM alarms),
sent AS (
    SELECT *, 0::BIGINT AS held_back FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - sent.place - 1
    FROM sent JOIN numbered later USING (entityname, windowtime)
    WHERE later.place > sent.place AND epoch_us(later.published_at) - epoch_us(sent.published_at) >= 900000000
    QUALIFY row_number() OVER (PARTITION BY entityname, windowtime ORDER BY later.place) = 1)
SELECT seq, entityname, windowtime, {utc("published_at")} AS published_at, deviation, held_back FROM sent"""


def stream_confirmed_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-minute alarms confirmed by both a 10 and a 15-minute alarm for the same entity within one minute."""
    tables = Tables(spark, data_dir)
    return (
        AlarmConfirmer(create_scratch_folder(spark, "confirmer"), tables.rules)
        .replay(tables.average_log)
        .confirmed.read()
    )


STREAM_CONFIRMED_ALARMS_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT own.seq, entityname, {utc("own.published_at")} AS published_at, own.deviation
FROM alarms own JOIN alarms witness USING (entityname)
WHERE own.windowtime = 5 AND witness.windowtime IN (10, 15)
  AND abs(epoch_us(own.published_at) - epoch_us(witness.published_at)) <= 60000000
GROUP BY ALL HAVING count(DISTINCT witness.windowtime) = 2"""


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than ten minutes in each entity's feed, including ongoing gaps."""
    return (
        SilenceWatch(create_scratch_folder(spark, "silence"))
        .replay(Tables(spark, data_dir).raw_quotes)
        .silences()
    )


STREAM_FEED_SILENCE_SQL = f"""
WITH heard AS (SELECT seq, entityname, {utc("received_at")} AS heard_at FROM raw_quotes WHERE entityname IS NOT NULL)
SELECT entityname, max(heard_at) OVER earlier AS silent_from, heard_at AS resumed_at FROM heard
WINDOW earlier AS (PARTITION BY entityname ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY resumed_at > silent_from + INTERVAL 10 MINUTE
UNION ALL
SELECT entityname, max(heard_at), NULL FROM heard GROUP BY entityname
HAVING max(heard_at) + INTERVAL 10 MINUTE < (SELECT max(heard_at) FROM heard)"""


def stream_ewma_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alarms for prices that deviate by at least 1% from their entity's exponentially weighted moving average."""
    return (
        EwmaAlarmer(create_scratch_folder(spark, "ewma"))
        .replay(Tables(spark, data_dir).raw_quotes)
        .alarms.read()
    )


def stream_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys with at least 2% of a shard's records) using fixed-size state."""
    return (
        HeavyKeyWatch(create_scratch_folder(spark, "heavy"))
        .replay(Tables(spark, data_dir).raw_quotes)
        .heavy_keys()
    )
