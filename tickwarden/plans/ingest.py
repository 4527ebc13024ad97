"""Quote ingestion queries: provider payloads to the raw log, and the raw log to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickwarden.jobs.decode import (
    quarantine_records,
    rebuild_latest_quotes,
    store_typed_quotes,
)
from tickwarden.jobs.publish import publish_quotes, quarantine_payloads
from tickwarden.operators import ingest
from tickwarden.operators.ingest import QUOTE_FIELDS
from tickwarden.operators.records import encode_quote_records
from tickwarden.plans.definitions import (
    LOGGED_QUOTES_CTE,
    POLLED_QUOTES_CTE,
    POLLS_CTE,
    RECORDS_CTE,
    STORED_QUOTES_CTE,
    build_monitor_ctes,
)
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables


def quote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and update time from every valid provider payload, regardless of symbol."""
    polls = ingest.filter_accepted(
        ingest.extract_distinct_polls(Tables(spark, data_dir).provider_payloads)
    )
    return polls.select("seq", "symbol", "currentstockprice", "lastupdatedate")


QUOTE_EXTRACT_SQL = f"""
WITH {POLLS_CTE} SELECT seq, symbol, currentstockprice, lastupdatedate FROM polls WHERE reason IS NULL"""


def watchlist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join valid payloads to the watchlist to add each symbol's entity name."""
    tables = Tables(spark, data_dir)
    polls = ingest.extract_watched_polls(tables.provider_payloads, tables.watchlist)
    return ingest.filter_accepted(polls).select("seq", "symbol", *QUOTE_FIELDS)


WATCHLIST_JOIN_SQL = f"""
WITH {POLLED_QUOTES_CTE} SELECT seq, symbol, entityname, currentstockprice, lastupdatedate FROM valid"""


def quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quotes for watchlist symbols to a raw log and read the records back."""
    tables = Tables(spark, data_dir)
    log = publish_quotes(
        tables.provider_payloads,
        tables.watchlist,
        create_scratch_folder(spark, "publish"),
    )
    string_columns = [col(name).cast("string") for name in ("log_key", "log_value")]
    return ingest.decode_records(log.read()).select(
        "seq", *string_columns, *QUOTE_FIELDS
    )


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads for watchlist symbols and read them back with their rejection reasons."""
    tables = Tables(spark, data_dir)
    log = quarantine_payloads(
        tables.provider_payloads,
        tables.watchlist,
        create_scratch_folder(spark, "quarantine"),
    )
    return log.read().select("seq", "symbol", "entityname", "reason")


PAYLOAD_REJECTS_SQL = f"""
WITH {POLLS_CTE} SELECT seq, symbol, entityname, reason FROM polls JOIN watchlist USING (symbol) WHERE reason IS NOT NULL"""


def quote_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log record's sequence number, shard and key, with its quote fields or rejection reason."""
    records = ingest.decode_records(Tables(spark, data_dir).quote_log)
    fields = [
        when(col("reason").isNull(), col(name)).alias(name) for name in QUOTE_FIELDS
    ]
    return records.select("seq", "shard", "record_key", *fields, "reason")


QUOTE_LOG_SCAN_SQL = f"""
WITH {LOGGED_QUOTES_CTE}
SELECT seq, records.shard, records.record_key, valid.entityname, valid.currentstockprice, valid.lastupdatedate,
       records.reason
FROM records LEFT JOIN valid USING (seq)"""


def quote_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw log records into a typed table with event times and read it back."""
    return store_typed_quotes(
        Tables(spark, data_dir).quote_log, create_scratch_folder(spark, "decode")
    ).read()


_EVENT_TIME = "CASE WHEN lastupdatedate < 253402300800 THEN make_timestamp(lastupdatedate * 1000000) END AS event_time"

QUOTE_DECODE_SQL = f"""
WITH {LOGGED_QUOTES_CTE}
SELECT seq, shard, record_key, entityname, currentstockprice, lastupdatedate, {_EVENT_TIME} FROM valid"""


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw log records and read them back with their rejection reasons and original bytes."""
    log = quarantine_records(
        Tables(spark, data_dir).quote_log, create_scratch_folder(spark, "quarantine")
    )
    return log.read().select("seq", "shard", "reason", "log_value")


QUOTE_REJECTS_SQL = f"WITH {RECORDS_CTE} SELECT seq, shard, reason, log_value FROM records WHERE reason IS NOT NULL"


def latest_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest accepted quote per key from the raw log alone, as when recovering a lost table."""
    table = rebuild_latest_quotes(
        Tables(spark, data_dir).quote_log, create_scratch_folder(spark, "rebuild")
    )
    return table.read().select("record_key", "seq", *QUOTE_FIELDS)


LATEST_QUOTE_TABLE_SQL = f"""
WITH {build_monitor_ctes(LOGGED_QUOTES_CTE)}
SELECT record_key, seq, entityname, currentstockprice, lastupdatedate FROM kept
QUALIFY seq = max(seq) OVER (PARTITION BY record_key)"""


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the event time used for windowing from each valid quote's provider timestamp."""
    quotes = ingest.filter_valid_quotes(Tables(spark, data_dir).raw_quotes)
    return ingest.with_event_time(quotes).select("seq", "lastupdatedate", "event_time")


EVENT_TIME_SQL = (
    f"WITH {STORED_QUOTES_CTE} SELECT seq, lastupdatedate, {_EVENT_TIME} FROM valid"
)


def record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid stored quotes as raw log records for replay through the streaming monitor."""
    records = encode_quote_records(
        ingest.filter_valid_quotes(Tables(spark, data_dir).raw_quotes)
    )
    return records.select(
        "seq", "shard", *[col(name).cast("string") for name in ("log_key", "log_value")]
    )
