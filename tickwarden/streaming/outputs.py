"""Helpers that append a micro-batch's quotes, averages or alarms to a log, as typed rows or keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.operators.blocks import HOT_COL, Blocks
from tickwarden.operators.records import (
    encode_deduped_quote_records,
    encode_series_records,
)
from tickwarden.sources.logs import Log
from tickwarden.streaming.job import MicroBatch


def append_deduped_quotes(
    batch: MicroBatch, log: Log, df: DataFrame, blocks: Blocks
) -> None:
    """Append the deduplicated quotes from a ``DedupStage``."""
    batch.append(
        log,
        (
            encode_deduped_quote_records(_sort_within_keys(df, blocks, "record_key"))
            if log.is_keyed
            else df
        ),
    )


def append_averages(
    batch: MicroBatch, log: Log, averages: DataFrame, blocks: Blocks
) -> None:
    """Append the averages from ``WindowStage.average_each``."""
    append_series(batch, log, averages, "stockpriceavg", blocks)


def append_series(
    batch: MicroBatch, log: Log, df: DataFrame, measure_col: str, blocks: Blocks
) -> None:
    """Append the averages or alarms from a ``WindowStage`` or ``DeviationStage``."""
    if log.is_keyed:
        df = encode_series_records(
            _sort_within_keys(df, blocks, "entityname"), measure_col, batch.source
        )
    batch.append(log, df)


def _sort_within_keys(df: DataFrame, blocks: Blocks, key: str) -> DataFrame:
    """Sort each key's rows by ``seq``. Upstream stages keep a key in one partition unless it had to be split.

    If a stage has isolated the hot keys, only those need a shuffle.
    """
    if HOT_COL in df.columns:
        return (
            df.filter(~col(HOT_COL))
            .sortWithinPartitions("seq")
            .union(df.filter(col(HOT_COL)).orderBy("seq"))
        )
    return df.orderBy("seq") if blocks.splits(key) else df.sortWithinPartitions("seq")
