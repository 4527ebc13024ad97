"""The wire format: quotes, averages and alarms as keyed JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, json_tuple, lit, struct, to_json

from tickwarden.functions.json_text import series_key
from tickwarden.operators.ingest import QUOTE_FIELDS
from tickwarden.operators.windows import SERIES_KEY

# The source of an average or alarm. Each source has its own ``seq``, and all historical records precede live ones.
HISTORY, LIVE = "history", "live"


def _encode_records(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    value = to_json(struct(*fields))
    return df.withColumns(
        {"log_key": key.cast("binary"), "log_value": value.cast("binary")}
    )


def encode_quote_records(quotes: DataFrame) -> DataFrame:
    """Add the raw log's ``log_key`` and ``log_value`` to quotes."""
    return _encode_records(quotes, col("record_key"), QUOTE_FIELDS)


def encode_deduped_quote_records(deduped_quotes: DataFrame) -> DataFrame:
    """Add ``log_key`` and ``log_value`` to deduplicated quotes. The value also includes ``isduplicate``."""
    return _encode_records(
        deduped_quotes, col("record_key"), [*QUOTE_FIELDS, "isduplicate"]
    )


def encode_series_records(
    df: DataFrame, measure: str, source: str = HISTORY
) -> DataFrame:
    """Add ``log_key``, ``log_value`` and ``source`` to averages or alarms; rename ``published_at`` to ``received_at``.

    Args:
        measure: ``stockpriceavg`` or ``deviation``. An infinite value is serialized as the string "Infinity".
    """
    encoded = _encode_records(
        df, series_key("entityname", col("windowtime")), [*SERIES_KEY, measure]
    )
    return encoded.withColumnRenamed("published_at", "received_at").withColumn(
        "source", lit(source)
    )


def decode_series_records(
    records: DataFrame, measure: str, *extra_cols: str
) -> DataFrame:
    """Decode averages or alarms written by this library, keeping ``extra_cols`` and the key and value as strings."""
    key, value = (col(name).cast("string") for name in ("log_key", "log_value"))
    fields = json_tuple(value, *SERIES_KEY, measure).alias(*SERIES_KEY, measure)
    decoded = records.select(
        *extra_cols, "seq", key.alias("series_key"), value.alias("log_value"), fields
    )
    return decoded.withColumns(
        {
            "windowtime": col("windowtime").cast("int"),
            measure: col(measure).cast("double"),
        }
    )
