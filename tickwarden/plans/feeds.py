"""Quote feed and provider health queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.analytics import feed_health, provider, sketches
from tickwarden.plans.definitions import MONITOR_CTE, POLLS_CTE, utc
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, revised, kept and out-of-order raw quotes per entity and day."""
    return feed_health.build_quality_report(Tables(spark, data_dir).raw_quotes)


FEED_QUALITY_REPORT_SQL = f"""
WITH {MONITOR_CTE},
judged AS (
    SELECT seq, isduplicate,
           currentstockprice <> lag(currentstockprice) OVER (PARTITION BY record_key ORDER BY seq) AS repriced,
           lastupdatedate < max(lastupdatedate) FILTER (NOT isduplicate) OVER (PARTITION BY entityname ORDER BY seq)
               AS behind
    FROM flagged)
SELECT entityname, {utc("received_at")}::DATE AS received_day, count(*) AS records,
       count(*) FILTER (isduplicate IS NULL) AS invalid, count(*) FILTER (isduplicate) AS repeats,
       count(*) FILTER (NOT isduplicate) AS kept, count(*) FILTER (isduplicate AND repriced) AS revised,
       count(*) FILTER (NOT isduplicate AND behind) AS out_of_order
FROM raw_quotes LEFT JOIN judged USING (seq) GROUP BY ALL"""


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes each candidate grace period would drop, using per-shard and per-entity stream time."""
    tables = Tables(spark, data_dir)
    return feed_health.count_late_quotes_by_grace(tables.raw_quotes, tables.rules)


GRACE_SWEEP_SQL = f"""
WITH {MONITOR_CTE},
readings AS (
    SELECT entityname, lastupdatedate, 'shard' AS clock, stream_time FROM clocked
    UNION ALL
    SELECT entityname, lastupdatedate, 'entity', max(lastupdatedate) OVER (PARTITION BY entityname ORDER BY seq)
    FROM kept),
candidates AS (
    SELECT windowtime, clock, graces.grace
    FROM window_rules, (VALUES ('shard'), ('entity')) clocks(clock),
         (VALUES (0), (1), (5), (10), (15), (30), (60)) graces(grace)),
judged AS (
    SELECT *, stream_time - (lastupdatedate - lastupdatedate % (windowtime * 60)) >= (windowtime + grace) * 60 AS lost
    FROM candidates LEFT JOIN readings USING (clock))
SELECT windowtime, clock, grace, count(entityname) AS kept, count(*) FILTER (lost) AS late,
       count(DISTINCT entityname) FILTER (lost) AS entities
FROM judged GROUP BY ALL"""


def late_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute dropped late quotes to the entities that advanced their shard's stream time."""
    tables = Tables(spark, data_dir)
    return feed_health.attribute_late_quotes(tables.raw_quotes, tables.rules)


LATE_DROP_CAUSES_SQL = f"""
WITH {MONITOR_CTE},
holders AS (SELECT shard, lastupdatedate AS stream_time, arg_min(entityname, seq) AS holder FROM kept GROUP BY ALL)
SELECT shard, windowtime, holder, count(*) FILTER (entityname = holder) AS own_dropped,
       count(*) FILTER (entityname <> holder) AS others_dropped,
       count(DISTINCT entityname) FILTER (entityname <> holder) AS victims
FROM windowed JOIN holders USING (shard, stream_time) WHERE overdue >= 0 GROUP BY ALL"""


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more polls in which the provider returned the same stale update."""
    return feed_health.find_stale_runs(Tables(spark, data_dir).raw_quotes)


FROZEN_QUOTE_RUNS_SQL = f"""
WITH {MONITOR_CTE},
runs AS (
    SELECT *, count(*) FILTER (NOT isduplicate) OVER (PARTITION BY record_key ORDER BY seq) AS run FROM flagged)
SELECT record_key, min(seq) AS first_seq, max(seq) AS last_seq, lastupdatedate, count(*) AS polls,
       count(DISTINCT currentstockprice) AS prices,
       {utc("min(received_at)")} AS frozen_from, {utc("max(received_at)")} AS frozen_until
FROM runs GROUP BY record_key, run, lastupdatedate HAVING count(*) >= 10"""


def key_entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys and entities that do not map one-to-one."""
    return feed_health.find_key_conflicts(Tables(spark, data_dir).raw_quotes)


KEY_ENTITY_CONFLICTS_SQL = """
SELECT record_key, entityname, count(*) AS records, min(seq) AS first_seq,
       count(*) OVER (PARTITION BY record_key) AS names_of_key, count(*) OVER (PARTITION BY entityname) AS keys_of_name
FROM raw_quotes WHERE record_key IS NOT NULL AND entityname IS NOT NULL
GROUP BY record_key, entityname QUALIFY names_of_key > 1 OR keys_of_name > 1"""


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's daily load skew and hottest key, to show whether repartitioning would help."""
    return feed_health.compute_shard_skew(Tables(spark, data_dir).raw_quotes)


SHARD_BALANCE_SQL = f"""
WITH per_key AS (
    SELECT {utc("received_at")}::DATE AS received_day, shard, record_key, count(*) AS own
    FROM raw_quotes WHERE record_key IS NOT NULL GROUP BY ALL),
shards AS (
    SELECT received_day, shard, sum(own)::BIGINT AS records, count(*) AS keys,
           first(record_key ORDER BY own DESC, record_key) AS top_key, max(own) AS top_key_records
    FROM per_key GROUP BY ALL)
SELECT *, records / avg(records) OVER (PARTITION BY received_day) AS "load" FROM shards"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's provider coverage as served, failing, silent (no responses) or unwatched."""
    tables = Tables(spark, data_dir)
    return provider.compute_watchlist_coverage(
        tables.provider_payloads, tables.watchlist
    )


WATCHLIST_COVERAGE_SQL = f"""
WITH {POLLS_CTE},
symbols AS (
    SELECT symbol, entityname, count(seq) AS payloads, count(seq) FILTER (reason IS NULL) AS readable,
           {utc("max(fetched_at) FILTER (reason IS NULL)")} AS last_readable_at
    FROM watchlist FULL JOIN polls USING (symbol) WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN entityname IS NULL THEN 'unwatched' WHEN payloads = 0 THEN 'silent'
               WHEN 2 * readable < payloads THEN 'failing' ELSE 'served' END AS status
FROM symbols"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in provider payloads per day to detect schema drift."""
    return provider.profile_fields(Tables(spark, data_dir).provider_payloads)


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more failed polls per symbol, with their recovery times."""
    return provider.detect_outages(Tables(spark, data_dir).provider_payloads)


PROVIDER_OUTAGES_SQL = f"""
WITH {POLLS_CTE},
runs AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER in_order AS run, lead(fetched_at) OVER in_order AS next_at
    FROM polls WHERE symbol IS NOT NULL WINDOW in_order AS (PARTITION BY symbol ORDER BY seq))
SELECT symbol, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
       {utc("first(fetched_at ORDER BY seq)")} AS started_at, {utc("last(next_at ORDER BY seq)")} AS recovered_at
FROM runs WHERE reason IS NOT NULL GROUP BY symbol, run HAVING count(*) >= 3"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quote arrival latency percentiles per shard and hour."""
    return sketches.estimate_delay_quantiles(Tables(spark, data_dir).raw_quotes)


def approx_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and estimate distinct entity and update counts from the sketches alone."""
    summary_log = FolderLog(
        create_scratch_folder(spark, "summaries"), sketches.HOURLY_SUMMARIES_SCHEMA
    )
    summary_log.append(
        sketches.build_hourly_summaries(Tables(spark, data_dir).raw_quotes), segment=0
    )
    return sketches.estimate_distinct_counts(summary_log.read())
