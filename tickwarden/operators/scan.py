"""Per-key running aggregates: window functions that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    when,
)

from tickwarden.operators.blocks import BLOCK_COL, NUM_SALT_BUCKETS, Blocks
from tickwarden.operators.joins import fits_broadcast
from tickwarden.sources.scratch import materialize
from tickwarden.sources.sizing import estimate_task_count


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows. Nulls are ignored.

    Attributes:
        value: The column or expression to aggregate.
        accumulate: The aggregate function applied over an ordered window frame.
        combine: Merges the partial result of earlier rows with that of later rows.
        inclusive: Whether the frame includes the current row.
        ordered: Whether the result depends on row order.
    """

    value: Column | str
    accumulate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    ordered: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within one window partition."""
        return self.accumulate(self.value).over(
            _cumulative_frame(window, self.inclusive)
        )

    def summary(self, order_col: Column) -> Column:
        """Return the aggregate of a whole block, in a form that supports partial aggregation before the shuffle."""
        if self.ordered:
            return max_by(self.value, when(isnotnull(self.value), order_col))
        return self.accumulate(self.value)


def _cumulative_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def latest(value: Column | str, *, inclusive: bool = True) -> RunningAggregate:
    """Build an aggregate for the most recent non-null value (forward fill)."""
    return RunningAggregate(
        value,
        accumulate=lambda column: last(column, ignorenulls=True),
        combine=lambda earlier, later: coalesce(later, earlier),
        inclusive=inclusive,
        ordered=True,
    )


def previous(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the most recent non-null value before the current row."""
    return latest(value, inclusive=False)


def greatest(value: Column | str, *, inclusive: bool = True) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def least(value: Column | str) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(value, F.min, F.least)


def total(value: Column | str) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
    )


def scan(
    df: DataFrame,
    blocks: Blocks,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    seeds: DataFrame | None = None,
    lane: str | None = None,
    deal: bool = False,
) -> DataFrame:
    """Add a column for each of the running ``aggregates``, partitioned by ``keys`` and ordered by ``blocks.order``.

    Args:
        keys: The non-null partition columns. The first must be the one that ``blocks`` was planned for.
        seeds: Initial state, such as the final state of a previous run: at most one row per key, sorted before the
            key's other rows. Seeds contain the keys and the columns to aggregate, and are excluded from the output.
        lane: A tie-breaker column for rows with the same order value; see ``Blocks.assign``.
        deal: Repartition to bound task size; see ``Blocks.deal``. Use when rows are not yet partitioned by key.
    """
    output_cols = list(dict.fromkeys([*df.columns, *aggregates]))
    if seeds is not None:
        df = df.drop(BLOCK_COL).unionByName(
            seeds.drop(blocks.order), allowMissingColumns=True
        )
    order_cols = [blocks.order] if lane is None else [blocks.order, lane]
    if blocks.splits(keys[0]):
        df = df if BLOCK_COL in df.columns else blocks.assign(df, keys[0], lane)
        block_keys = [*keys, BLOCK_COL]
        partial_df = _with_running_aggregates(
            blocks.deal(df, block_keys) if deal else df,
            block_keys,
            order_cols,
            aggregates,
        )
        result_df = _join_block_prefixes(
            partial_df,
            _compute_block_prefixes(df, blocks, keys, aggregates),
            blocks,
            keys,
        ).withColumns(
            {
                name: agg.combine(col(f"_before_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
    else:
        result_df = _with_running_aggregates(
            blocks.deal(df, keys) if deal else df, keys, order_cols, aggregates
        )
    if seeds is not None:
        result_df = result_df.filter(col(blocks.order).isNotNull())
    return result_df.select(*output_cols)


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})


def _compute_block_prefixes(
    df: DataFrame,
    blocks: Blocks,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each block of a hot key, aggregate all preceding blocks. The result is materialized."""
    order_col = coalesce(col(blocks.order), lit(0))
    summaries_df = (
        df.filter(blocks.is_hot(keys[0]))
        .groupBy(*keys, BLOCK_COL)
        .agg(*[agg.summary(order_col).alias(name) for name, agg in aggregates.items()])
    )
    prefix_window = _cumulative_frame(
        Window.partitionBy(*keys).orderBy(BLOCK_COL), inclusive=False
    )
    prefix_cols = {
        f"_before_{name}": agg.accumulate(name).over(prefix_window)
        for name, agg in aggregates.items()
    }
    prefixes_df = summaries_df.withColumns(prefix_cols).drop(*aggregates)
    return materialize(
        prefixes_df.filter(reduce(or_, [isnotnull(name) for name in prefix_cols]))
    )


def _join_block_prefixes(
    df: DataFrame, prefixes_df: DataFrame, blocks: Blocks, keys: Sequence[str]
) -> DataFrame:
    """Join ``prefixes_df`` to ``df``, leaving size-bounded partitions by first key and block for the next scan.

    Prefixes too large to broadcast are joined on keys and block, a join key without skew. Without explicit
    repartitioning, that join would shuffle all rows into the session's number of shuffle partitions.
    """
    join_keys = [*keys, BLOCK_COL]
    if not estimate_task_count(df.sparkSession, blocks.total):
        return df.join(prefixes_df, join_keys, "left")
    if fits_broadcast(prefixes_df):
        return df.join(broadcast(prefixes_df), join_keys, "left")
    joined_df = blocks.deal(df, join_keys).join(
        blocks.deal(prefixes_df, join_keys), join_keys, "left"
    )
    return blocks.deal(joined_df, [keys[0], BLOCK_COL]) if len(keys) > 1 else joined_df


def with_recent_values(
    df: DataFrame, blocks: Blocks, key: str, lag_counts: Mapping[str, int]
) -> DataFrame:
    """For each column and count in ``lag_counts``, add ``recent_<column>``: that many preceding values, newest first.

    The arrays are shorter at the start of a key's history.
    """

    def build_lag_arrays(window: WindowSpec) -> dict[str, Column]:
        num_preceding = row_number().over(window) - 1
        lag_cols = {
            name: [lag(name, n + 1).over(window) for n in range(count)]
            for name, count in lag_counts.items()
        }
        return {
            f"recent_{name}": F.slice(array(*lagged), 1, num_preceding)
            for name, lagged in lag_cols.items()
        }

    key_window = Window.partitionBy(key).orderBy(blocks.order)
    if not blocks.splits(key):
        return df.withColumns(build_lag_arrays(key_window))

    # After filtering to the last few rows of each block, the first of them lags to the values preceding the block.
    df = blocks.assign(df, key)
    block_window = Window.partitionBy(key, BLOCK_COL)
    rank_from_end = row_number().over(block_window.orderBy(desc(blocks.order)))
    tails_df = (
        df.filter(blocks.is_hot(key))
        .withColumn("_place", rank_from_end)
        .filter(col("_place") <= max(lag_counts.values()))
    )
    prefix_cols = [
        min_by(f"recent_{name}", blocks.order).alias(f"_before_{name}")
        for name in lag_counts
    ]
    prefixes_df = materialize(
        tails_df.withColumns(build_lag_arrays(key_window))
        .groupBy(key, BLOCK_COL)
        .agg(*prefix_cols)
    )
    joined_df = df.withColumns(
        build_lag_arrays(block_window.orderBy(blocks.order))
    ).join(prefixes_df, [key, BLOCK_COL], "left")
    for name, count in lag_counts.items():
        combined = concat(f"recent_{name}", coalesce(f"_before_{name}", array()))
        joined_df = joined_df.withColumn(
            f"recent_{name}", F.slice(combined, 1, count)
        ).drop(f"_before_{name}")
    return joined_df.drop(BLOCK_COL)


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, blocks: Blocks, keys: Sequence[str]
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it, with nulls if there is no match.

    Both sides contain ``keys`` and ``blocks.order``; ``right_df`` must be unique on those columns and have no nulls.
    The two are unioned and forward-filled in one scan, so a left row is never paired with more than one right row.
    """
    value_cols = [
        name for name in right_df.columns if name not in (*keys, blocks.order)
    ]
    left_salt = 1 + pmod(F.hash(*left_df.columns), NUM_SALT_BUCKETS - 1)
    union_df = left_df.withColumn("_lane", left_salt).unionByName(
        right_df.withColumn("_lane", lit(0)), allowMissingColumns=True
    )
    filled_df = scan(
        union_df,
        blocks,
        keys,
        {name: latest(name) for name in value_cols},
        lane="_lane",
    )
    return filled_df.filter(col("_lane") > 0).drop("_lane")
