"""Deduplicate quotes that repeat the previous update time for their key.

Only consecutive quotes are compared, and only by timestamp: the sequence A, B, A keeps all three. Of two
consecutive quotes with the same timestamp, the first is kept regardless of price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tickwarden.operators.blocks import Blocks
from tickwarden.operators.ingest import QUOTE_FIELDS
from tickwarden.operators.scan import previous, scan


def flag_duplicates(
    quotes: DataFrame, blocks: Blocks, last_quotes: DataFrame | None = None
) -> DataFrame:
    """Add ``prev_lastupdatedate`` and ``isduplicate`` to valid quotes.

    Args:
        last_quotes: The latest accepted quote for each key prior to ``quotes``.
    """
    seeds = (
        None
        if last_quotes is None
        else last_quotes.select("record_key", "lastupdatedate")
    )
    lag_columns = {"prev_lastupdatedate": previous("lastupdatedate")}
    lagged = scan(quotes, blocks, ["record_key"], lag_columns, seeds=seeds, deal=True)
    return lagged.withColumn(
        "isduplicate", col("lastupdatedate").eqNullSafe(col("prev_lastupdatedate"))
    )


def drop_flagged_duplicates(flagged: DataFrame) -> DataFrame:
    """Drop the quotes flagged as duplicates."""
    return flagged.filter(~col("isduplicate")).drop("prev_lastupdatedate")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` and ``seq`` from the latest row for each key, in arrival order."""
    latest_values = [max_by(name, "seq").alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*latest_values, F.max("seq").alias("seq"))


def latest_quotes(deduped_quotes: DataFrame) -> DataFrame:
    """Return the latest accepted quote for each key."""
    # Spark sorts a task's entire input to aggregate a string. Pre-aggregating by entity name leaves few rows to sort.
    numeric_cols = [name for name in QUOTE_FIELDS if name != "entityname"]
    return get_latest_per_key(
        get_latest_per_key(deduped_quotes, ["record_key", "entityname"], numeric_cols),
        ["record_key"],
        QUOTE_FIELDS,
    )
