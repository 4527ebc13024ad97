"""Bounded time-range windows that stay parallel when keys are skewed.

Each key's history is split into time buckets that run as separate window partitions. Rows near a bucket boundary are
replicated into the adjacent bucket, where they are visible to window frames but excluded from the output. With at
most one row per key per second, a bucket's duration bounds its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwarden.functions.times import floor_to

# Bucket width as a multiple of the overlap margin replicated into it.
_BUCKET_TO_MARGIN_RATIO = 12


def _explode_time_buckets(
    df: DataFrame, time: str, before: int, after: int
) -> DataFrame:
    """Replicate each row into every time bucket (``_slab``) that needs it; ``_at_home`` is false for replicas."""
    width = _BUCKET_TO_MARGIN_RATIO * (before + after)
    buckets = sequence(
        floor_to(col(time) - after, width),
        floor_to(col(time) + before, width),
        lit(width),
    )
    return df.withColumn("_slab", explode(buckets)).withColumn(
        "_at_home", col("_slab") == floor_to(time, width)
    )


def with_range_windows(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    time: str = "lastupdatedate",
    keys: Sequence[str] = ("entityname",),
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` seconds back and ``after`` seconds ahead."""
    window = Window.partitionBy(*keys, "_slab").orderBy(time)
    windowed = _explode_time_buckets(df, time, before, after).withColumns(
        dict(build_columns(window))
    )
    return windowed.filter("_at_home").drop("_slab", "_at_home")


def with_trailing_moments(
    ticks: DataFrame, lookbacks: Mapping[str, int], *, inclusive: bool = True
) -> DataFrame:
    """Compute rolling price statistics per entity for each name and duration in seconds in ``lookbacks``.

    Adds ``ticks_<name>``, ``avg_<name>`` and ``squares_<name>``, the sum of squared deviations from that average.
    The window ends at the current tick's second if ``inclusive``, and just before it otherwise.

    A sliding frame would work, but Spark re-aggregates the frame for every row: 900 steps per tick for a 15-minute
    window on a busy entity. Instead, Spark only counts the ticks in each window, and NumPy merges them in ten steps.
    """
    end_offset = int(not inclusive)
    max_lookback = max(lookbacks.values())
    window = Window.partitionBy("entityname", "_slab").orderBy("lastupdatedate")

    def count_ticks_until(seconds_back: int) -> Column:
        return count("*").over(
            window.rangeBetween(Window.unboundedPreceding, -end_offset - seconds_back)
        )

    counts = {
        f"ticks_{name}": count_ticks_until(0) - count_ticks_until(seconds)
        for name, seconds in lookbacks.items()
    }
    with_counts = _explode_time_buckets(
        ticks, "lastupdatedate", max_lookback, 0
    ).withColumns(counts)
    sorted_df = with_counts.sortWithinPartitions(
        "entityname", "_slab", "lastupdatedate"
    ).drop("_slab")

    def add_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = np.empty(0)
        for batch in batches:
            prices = np.concatenate(
                [prices[-max_lookback:], batch["currentstockprice"].to_numpy()]
            )
            end_indices = np.arange(len(prices) - len(batch), len(prices)) - end_offset
            for name in lookbacks:
                mean, m2 = compute_range_moments(
                    prices, end_indices, batch[f"ticks_{name}"].to_numpy()
                )
                batch = batch.append_column(f"avg_{name}", mean).append_column(
                    f"squares_{name}", m2
                )
            yield batch.filter(batch["_at_home"])

    moment_fields = [
        StructField(f"{moment}_{name}", DoubleType())
        for name in lookbacks
        for moment in ("avg", "squares")
    ]
    return sorted_df.mapInArrow(
        add_moments, StructType([*sorted_df.schema, *moment_fields])
    ).drop("_at_home")


def compute_range_moments(
    values: np.ndarray, end_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sum of squared deviations (M2) of the ``counts`` values ending at each of ``end_indices``.

    Each range is merged from segments with power-of-two lengths (Chan, Golub and LeVeque, 1979). Unlike subtracting
    prefix sums, this prevents an outlier from degrading the precision of ranges that do not contain it.
    """
    mean, m2 = np.zeros((2, len(end_indices)))
    segment_mean = values
    segment_m2 = np.zeros(len(values))
    size = 1
    while size <= counts.max():
        range_idx = np.flatnonzero(counts & size)
        merged_count = counts[range_idx] & (size - 1)
        segment_idx = end_indices[range_idx] - merged_count
        delta = segment_mean[segment_idx] - mean[range_idx]
        weight = size / (merged_count + size)
        mean[range_idx] += delta * weight
        m2[range_idx] += segment_m2[segment_idx] + delta * weight * merged_count * delta

        delta = segment_mean - np.roll(segment_mean, size)
        segment_m2 = segment_m2 + np.roll(segment_m2, size) + delta * delta * size / 2
        segment_mean = segment_mean - delta / 2
        size = 2 * size
    return mean, m2
