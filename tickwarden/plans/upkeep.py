"""Retention and resharding for the stored logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.jobs.upkeep import reshard_quotes, trim_averages
from tickwarden.plans.definitions import PUBLISHED_CTE, utc
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables

RETENTION_CUTOFF = datetime(2025, 6, 4, tzinfo=UTC)


def average_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the averages log to June 4, 2025 and later, retaining older averages that are still baselines."""
    return trim_averages(
        Tables(spark, data_dir).average_log,
        create_scratch_folder(spark, "trimmed"),
        RETENTION_CUTOFF,
    ).read()


AVERAGE_LOG_RETENTION_SQL = f"""
WITH {PUBLISHED_CTE},
baselines AS (
    SELECT seq FROM usable
    QUALIFY coalesce(epoch(lead(published_at) OVER (PARTITION BY entityname, windowtime ORDER BY seq))
                     >= {RETENTION_CUTOFF.timestamp()}, true))
SELECT seq, entityname, windowtime, stockpriceavg, {utc("published_at")} AS published_at FROM average_log
WHERE epoch(average_log.published_at) >= {RETENTION_CUTOFF.timestamp()} OR seq IN (FROM baselines)"""


def log_reshard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's shard after rebalancing over twice as many shards, without splitting keys or entities."""
    quotes_df = Tables(spark, data_dir).raw_quotes
    num_shards = 2 * max(quotes_df.select("shard").distinct().count(), 1)
    log = reshard_quotes(
        quotes_df, create_scratch_folder(spark, "resharded"), num_shards
    )
    return log.read().select(
        "seq", "record_key", "entityname", col("shard").alias("new_shard")
    )
