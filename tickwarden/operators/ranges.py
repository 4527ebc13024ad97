"""Range partitioning for globally ordered computations, without moving the table to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickwarden.functions.evaluation import with_shared_value
from tickwarden.sources.scratch import materialize
from tickwarden.sources.sizing import SHUFFLE_PARTITIONS_SETTING

# Ranges between sampled keys vary in size, so each shuffle partition gets several.
_RANGES_PER_PARTITION = 16


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows with the smallest hashes of ``key``. ``df`` is read twice."""
    # Filter out most rows first; otherwise every task would send ``size`` rows to the final top-k task.
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(size)


class RangePartitioner:
    """Splits a sort key into contiguous ranges. Their number scales with the shuffle partitions, not the data size.

    The boundaries only affect where rows are processed, never the result.
    """

    def __init__(self, df: DataFrame, key: Column) -> None:
        self._most = _RANGES_PER_PARTITION * int(
            df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        sampled_keys = sample_by_hash(df.select(key.alias("key")), "key", self._most)
        self._starts = materialize(
            sampled_keys.agg(sort_array(collect_set("key")).alias("starts"))
        )

    def numbered(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, the index of the range that contains ``key``."""

        def binary_search(boundaries: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                boundary = try_element_at(boundaries, index + step)
                return when(boundary <= key, index + step).otherwise(index)

            steps = [1 << bit for bit in reversed(range(self._most.bit_length()))]
            return aggregate(lit(steps), lit(0), advance)

        return with_shared_value(df, output_col, self._starts, binary_search)


def with_prefix_sums(df: DataFrame, key: Column, **amounts: Column) -> DataFrame:
    """Add the exclusive prefix sum of each named amount, ordered by ``key``. The first row gets 0.

    Ties are ordered arbitrarily. ``df`` is read three times, so it should be materialized.
    """
    amount_cols = [amount.alias(name) for name, amount in amounts.items()]
    keyed = df.select(struct("*").alias("_row"), key.alias("_key"), *amount_cols)
    with_ranges = RangePartitioner(keyed, col("_key")).numbered(
        keyed, col("_key"), "_range"
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    range_totals = with_ranges.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    range_offsets = struct(
        *[sum_preceding(name, Window.orderBy("_range")).alias(name) for name in amounts]
    )
    range_window = Window.partitionBy("_range").orderBy("_key")
    return with_ranges.join(
        broadcast(range_totals.select("_range", range_offsets.alias("_carried"))),
        "_range",
    ).select(
        "_row.*",
        *[
            (col("_carried")[name] + sum_preceding(name, range_window)).alias(name)
            for name in amounts
        ],
    )
