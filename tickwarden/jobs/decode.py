"""Jobs that build tables directly from the raw binary log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.operators.blocks import Blocks
from tickwarden.operators.dedup import (
    drop_flagged_duplicates,
    flag_duplicates,
    latest_quotes,
)
from tickwarden.operators.ingest import (
    decode_records,
    decode_valid_quotes,
    filter_rejected,
    with_event_time,
)
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import scratch_scope


def store_typed_quotes(log: DataFrame, output: Folder) -> FolderLog:
    """Write valid records, including duplicates, to ``quotes``."""
    quotes = FolderLog(output / "quotes", schemas.TYPED_QUOTES)
    quotes.append_missing(with_event_time(decode_valid_quotes(log)), ["seq"])
    return quotes


def quarantine_records(log: DataFrame, output: Folder) -> FolderLog:
    """Write invalid records to ``rejected_records`` with their original key, value and rejection reason."""
    rejected_log = FolderLog(output / "rejected_records", schemas.REJECTED_RECORDS)
    rejected_log.append_missing(filter_rejected(decode_records(log)), ["seq"])
    return rejected_log


@scratch_scope()
def rebuild_latest_quotes(log: DataFrame, output: Folder) -> KeyedTable:
    """Rebuild ``latest_quotes`` with the latest accepted quote per key, matching the monitor's final state."""
    blocks = Blocks.plan(
        log.withColumn("record_key", col("log_key").cast("string")),
        "seq",
        ["record_key"],
    )
    deduplicated = drop_flagged_duplicates(
        flag_duplicates(blocks.settle(decode_valid_quotes(log), "record_key"), blocks)
    )
    table = KeyedTable(output / "latest_quotes", schemas.LATEST_QUOTES, ("record_key",))
    table.replace(latest_quotes(deduplicated), table.next_version())
    return table
