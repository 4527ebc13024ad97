"""Salted and broadcast joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tickwarden.sources.sizing import SHUFFLE_PARTITIONS_SETTING

MAX_BROADCAST_BYTES_SETTING = "spark.tickwarden.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 16 << 20
_FIELD_BYTES = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    The salt is a hash of ``spread``, which should vary within a key. Lookup rows are replicated only for the salt
    values that occur with their key, so rare keys add no overhead. ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    salted = df.withColumn("_lane", pmod(F.hash(spread), lit(num_salts)))
    replicated = salted.select(*on, "_lane").distinct().join(lookup_df, list(on))
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread: str | Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, broadcasting it only if its measured size is within the limit.

    A larger table uses a shuffle join, via ``salted_join`` if ``spread`` is given. The result is the same either way.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return (
        df.join(lookup_df, list(on), how)
        if spread is None
        else salted_join(df, lookup_df, on, spread, how)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its uncompressed size is at most ``spark.tickwarden.maxBroadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (
        df.select(F.sum(_estimate_value_bytes(struct("*"), df.schema))).collect()[0][0]
        or 0
    ) <= max_bytes


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of ``value`` within a Spark row."""
    if isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type.fields
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_bytes = array_size(value).cast("long") * _FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value).cast("long")
    else:
        return lit(_FIELD_BYTES)
    return coalesce(data_bytes, lit(0)) + _FIELD_BYTES
