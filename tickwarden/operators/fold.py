"""Stateful recurrences over each key's ordered history, for logic that window functions cannot express.

Rows stream through the recurrence in sorted Arrow batches, so a key's full history is never held in memory, and each
batch is vectorized. The blocks of a hot key run in parallel, initially from a speculative state. Any block whose
assumed start state differs from its predecessor's end state is recomputed until all converge, so the result matches
a single serial pass. A recurrence that becomes independent of its start state within a block needs two or three
passes. If it has not converged by then, each pass runs only the first unresolved block per key, which keeps the
total work linear.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lag,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from tickwarden.operators.blocks import BLOCK_COL, Blocks
from tickwarden.sources.schemas import column_names
from tickwarden.sources.scratch import IterationStore, materialize

_SPECULATIVE_PASSES = 2
_LANE_ROWS = 128

# One array per state column.
States = Sequence[np.ndarray]


@dataclass(frozen=True)
class Recurrence:
    """Defines how a key's state is updated by its rows.

    Attributes:
        advance: Processes a batch made up of runs of consecutive rows with the same key. It takes the start offset
            and start state of each run and one array per column in ``inputs``, and returns the state after
            each row.
        inputs: The columns that ``advance`` reads.
        state: The DDL schema of the state. Its field names must not collide with the input's column names.
        initial: The state before a key's first row.
    """

    advance: Callable[..., States]
    inputs: Sequence[str]
    state: str
    initial: tuple

    def or_initial(self, start_state: Column) -> Column:
        """Return ``start_state``, falling back to the initial state where it is null."""
        return coalesce(
            start_state,
            struct(*map(lit, self.initial)).cast(StructType.fromDDL(self.state)),
        )


def in_lanes(
    step: Callable[..., States], firsts: np.ndarray, starts: States, *inputs: np.ndarray
) -> States:
    """Implement ``Recurrence.advance`` for a vectorized ``step`` that maps states and inputs to the next states.

    Runs are split into short chunks (lanes) that advance in lockstep. Like blocks, lanes start from a speculative
    state and are recomputed until each start state matches the previous lane's end state.
    """
    run_ids = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(inputs[0])))
    lane_offsets = np.flatnonzero(
        (np.arange(len(run_ids)) - firsts[run_ids]) % _LANE_ROWS == 0
    )
    lengths = np.diff(lane_offsets, append=len(run_ids))
    dependent_lanes = np.flatnonzero(lane_offsets != firsts[run_ids[lane_offsets]])
    assumed_starts = [start[run_ids[lane_offsets]] for start in starts]
    states = [start[run_ids] for start in starts]
    pending = np.arange(len(lane_offsets))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending])]
        current = [field[pending] for field in assumed_starts]
        for offset, num_active in enumerate(
            np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]]))
        ):
            row_idx = lane_offsets[pending[:num_active]] + offset
            current = step(
                [field[:num_active] for field in current],
                *(values[row_idx] for values in inputs),
            )
            for state, updated in zip(states, current, strict=True):
                state[row_idx] = updated
        prev_ends = [state[lane_offsets[dependent_lanes] - 1] for state in states]
        pending = dependent_lanes[
            np.any(
                [
                    new != old[dependent_lanes]
                    for new, old in zip(prev_ends, assumed_starts)
                ],
                axis=0,
            )
        ]
        for new, old in zip(prev_ends, assumed_starts):
            old[dependent_lanes] = new
    return states


def fold(
    df: DataFrame,
    blocks: Blocks,
    keys: Sequence[str],
    recurrence: Recurrence,
    *,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Apply ``recurrence`` per key in ``blocks.order``, adding the resulting state to each row.

    Args:
        seeds: The initial states, one row per key, with the key columns and the state columns.
    """
    group_cols = [*keys, BLOCK_COL]
    df = blocks.assign(df, keys[0])
    starts = None
    if seeds is not None:
        starts = seeds.select(
            *keys, struct(*column_names(recurrence.state)).alias("_start")
        )
        starts = blocks.assign(
            starts.withColumn(blocks.order, lit(None)), keys[0]
        ).drop(blocks.order)
    if blocks.splits(keys[0]):
        is_hot = blocks.is_hot(keys[0])
        hot_seeds = None if starts is None else starts.filter(is_hot)
        resolved_starts = _resolve_start_states(
            df.filter(is_hot), hot_seeds, keys, blocks.order, recurrence
        )
        starts = (
            resolved_starts if starts is None else starts.unionByName(resolved_starts)
        )
    return _fold_groups(df, starts, group_cols, blocks.order, recurrence).drop(
        BLOCK_COL
    )


def _resolve_start_states(
    df: DataFrame,
    seeds: DataFrame | None,
    keys: Sequence[str],
    order_col: str,
    recurrence: Recurrence,
) -> DataFrame:
    """Compute the exact start state of each block in ``df``. A seed is treated as a block ending in that state."""
    group_cols = [*keys, BLOCK_COL]
    # Materialize sorted by block, so a pass over a few blocks can skip reading the rest.
    projected = df.select(*dict.fromkeys([*group_cols, order_col, *recurrence.inputs]))
    df = materialize(projected.repartition(*group_cols).sortWithinPartitions(BLOCK_COL))
    end_state = max_by(struct(*column_names(recurrence.state)), order_col).alias("_end")
    block_window = Window.partitionBy(*keys).orderBy(BLOCK_COL)
    is_stale = ~recurrence.or_initial(col("_start")).eqNullSafe(
        recurrence.or_initial(col("_assumed"))
    )

    block_states = (
        _fold_groups(df, None, group_cols, order_col, recurrence)
        .groupBy(*group_cols)
        .agg(end_state)
    )
    if seeds is not None:
        block_states = block_states.unionByName(
            seeds.withColumnRenamed("_start", "_end")
        )
    block_states = block_states.withColumn(
        "_assumed", lit(None).cast(block_states.schema["_end"].dataType)
    )
    iteration_store = IterationStore(df.sparkSession)
    for iteration in count():
        should_rerun = (
            is_stale
            if iteration < _SPECULATIVE_PASSES
            else is_stale & (count_if(is_stale).over(block_window) == 1)
        )
        block_states = iteration_store.store(
            block_states.withColumn(
                "_start", lag("_end").over(block_window)
            ).withColumn("_due", should_rerun)
        )
        pending = block_states.filter("_due").select(*group_cols, "_start")
        if not (block_ids := pending.agg(collect_set(BLOCK_COL)).collect()[0][0]):
            return block_states.select(*group_cols, "_start")
        pending_rows = df.filter(col(BLOCK_COL).isin(block_ids)).join(
            pending, group_cols, "left_semi"
        )
        recomputed = _fold_groups(
            pending_rows, pending, group_cols, order_col, recurrence
        )
        new_states = (
            recomputed.groupBy(*group_cols)
            .agg(end_state)
            .join(pending.withColumnRenamed("_start", "_assumed"), group_cols)
        )
        block_states = (
            block_states.filter("NOT _due")
            .drop("_start", "_due")
            .unionByName(new_states)
        )


def _fold_groups(
    df: DataFrame,
    starts: DataFrame | None,
    group_cols: Sequence[str],
    order_col: str,
    recurrence: Recurrence,
) -> DataFrame:
    """Run one pass of the recurrence over each group, starting from its state in ``starts`` if present."""
    state_type = StructType.fromDDL(recurrence.state)
    columns = df.columns
    state_cols = state_type.names
    advance = recurrence.advance
    inputs = recurrence.inputs

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = None
        for batch in batches:
            run_offsets = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
            start_states = [
                field.to_numpy()
                for field in batch["_start"].take(run_offsets).flatten()
            ]
            if not batch["_first"][0].as_py():
                run_offsets, start_states = np.append(0, run_offsets), [
                    np.append(old[-1], new) for old, new in zip(states, start_states)
                ]
            states = advance(
                run_offsets, start_states, *(batch[name].to_numpy() for name in inputs)
            )
            yield pa.record_batch(
                [*batch.select(columns).columns, *states], [*columns, *state_cols]
            )

    # Each start state is added as a row with a null order column, so it sorts just before its group's first row.
    if starts is None:
        merged = df.withColumn("_start", lit(None).cast(state_type))
    else:
        merged = df.unionByName(starts, allowMissingColumns=True)
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    start_state = recurrence.or_initial(lag("_start").over(window))
    flagged = merged.withColumns(
        {"_first": lag(order_col).over(window).isNull(), "_start": start_state}
    )
    sorted_df = flagged.filter(col(order_col).isNotNull()).sortWithinPartitions(
        *group_cols, order_col
    )
    return sorted_df.mapInArrow(
        fold_partition, StructType([*df.schema.toNullable(), *state_type])
    )
