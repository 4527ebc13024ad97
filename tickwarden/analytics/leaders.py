"""Rank entities by how often their alarms precede those of their peers.

The ranking is a weighted PageRank in which the weight of the edge from B to A is the number of B's alarms that closely
follow one of A's. The edge count can be quadratic in the peer group size, so the full edge list is never materialized.
Instead, each entity has *coverage intervals* just after its alarms, and its inflow is the sum over all alarms in them,
computed as a difference of prefix sums along the group's timeline. Each iteration thus takes one pass over the alarms.

Only the edges within small blocks of peers are materialized. Each iteration solves those blocks exactly (block Jacobi),
so only the flow between blocks has to converge. Groups of typical size converge in one iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tickwarden.analytics.listings import with_peer_group
from tickwarden.functions.times import MICROS_PER_SECOND, floor_to
from tickwarden.operators.alarms import filter_alarms, score_log
from tickwarden.operators.joins import lookup, salted_join
from tickwarden.rules import Rules
from tickwarden.sources.scratch import IterationStore, materialize, scratch_scope

_CONVERGENCE_TOLERANCE = 1e-11
_ENTITY_KEY = ("peer_group", "entityname")


def rank_leaders(
    average_log: DataFrame,
    rules: Rules,
    watchlist: DataFrame,
    windowtime: int = 5,
    within_seconds: int = 120,
    damping: float = 0.85,
    block_size: int = 128,
) -> DataFrame:
    """Return the PageRank ``score`` of every entity that leads or follows a peer. Scores sum to one.

    Edges never cross peer groups and restarts are uniform, so each group is solved independently for the
    expected visits per restart. The visits are then normalized to sum to one.

    Args:
        block_size: Approximate number of peers per block. Affects the number of iterations, not the scores.

    Raises:
        RuntimeError: If the scores do not converge within the iteration limit derived from ``damping``.
    """
    max_lag_micros = within_seconds * MICROS_PER_SECOND
    alarms = filter_alarms(
        score_log(average_log.where(F.col("windowtime") == windowtime)), rules
    )
    timeline = materialize(
        _with_edge_weights(_build_timeline(alarms, watchlist, max_lag_micros))
    )
    entities = materialize(_assign_entity_blocks(timeline, block_size))
    edges = materialize(_edges_within_blocks(timeline, entities))
    timeline = timeline.select(
        *_ENTITY_KEY, "cell", "instant", "alarms", "border"
    ).repartition("peer_group", "cell")
    timeline = timeline.sortWithinPartitions("peer_group", "cell", "instant").persist()
    try:
        iteration_store = IterationStore(timeline.sparkSession)
        state = entities.withColumns({"visits": lit(0.0), "residual": lit(1.0)})
        for _ in range(
            2 * math.ceil(math.log(_CONVERGENCE_TOLERANCE) / math.log(damping))
        ):
            with scratch_scope():
                corrected = materialize(_apply_block_correction(state, edges, damping))
                state = iteration_store.store(
                    _with_residual(corrected, timeline, damping)
                )
            error, total = state.agg(
                F.sum(F.abs("residual")), F.sum("visits")
            ).collect()[0]
            if total is None or error <= _CONVERGENCE_TOLERANCE * total:
                return state.select(
                    "entityname", (F.col("visits") / (total or 1.0)).alias("score")
                )
    finally:
        timeline.unpersist()
    raise RuntimeError(
        f"the leader ranks have not converged; their error is still {error / total:.1e}"
    )


def _build_timeline(
    alarms: DataFrame, watchlist: DataFrame, max_lag_micros: int
) -> DataFrame:
    """Return each entity's ``alarms`` count per timestamp and the boundaries of its coverage intervals.

    Time is bucketed into cells of length ``max_lag_micros``. An entity covers a cell from its start until
    ``max_lag_micros`` after its last alarm in the previous cell, and everything after its first alarm in the cell.
    ``border`` is -1 at the start of an interval (exclusive) and +1 at its end (inclusive).
    """
    instant = F.col("instant")
    cell = floor_to("instant", max_lag_micros)
    events = with_peer_group(alarms, watchlist).select(
        *_ENTITY_KEY, unix_micros("published_at").alias("instant")
    )
    counts = materialize(
        events.groupBy(*_ENTITY_KEY, cell.alias("cell"), "instant").agg(
            count("*").alias("alarms")
        )
    )

    starts = counts.select(*_ENTITY_KEY, "cell", instant.alias("since"))
    ends = counts.select(
        *_ENTITY_KEY,
        (cell + max_lag_micros).alias("cell"),
        (instant + max_lag_micros).alias("until"),
    )
    intervals = starts.unionByName(ends, allowMissingColumns=True).groupBy(
        *_ENTITY_KEY, "cell"
    )
    intervals = intervals.agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    boundaries = [
        (when(F.col("until").isNotNull(), least("until", "since")), 1),
        (F.col("since"), -1),
        (when(F.col("since").isNotNull(), F.col("cell") + max_lag_micros), 1),
    ]
    boundary_array = array(
        *[
            struct(ts.alias("instant"), lit(sign).alias("border"))
            for ts, sign in boundaries
        ]
    )
    boundary_rows = intervals.select(
        *_ENTITY_KEY, "cell", inline(boundary_array)
    ).where(instant.isNotNull())
    return counts.unionByName(boundary_rows, allowMissingColumns=True).fillna(
        0, ["alarms", "border"]
    )


def _sum_over_covered_time(value: Column, *extra_keys: str) -> Column:
    """Return signed prefix sums that, summed per entity, give the total ``value`` within its coverage intervals."""
    return F.col("border") * F.sum(value).over(
        Window.partitionBy("peer_group", "cell", *extra_keys).orderBy("instant")
    )


def _with_edge_weights(timeline: DataFrame) -> DataFrame:
    """Add each row's contribution to its entity's ``outgoing`` and ``incoming`` weights. Both include the self-loop."""
    reverse_window = Window.partitionBy("peer_group", "cell").orderBy(desc("instant"))
    return timeline.withColumns(
        {
            "outgoing": F.col("alarms") * F.sum("border").over(reverse_window),
            "incoming": _sum_over_covered_time(F.col("alarms")),
            "loop": _sum_over_covered_time(F.col("alarms"), "entityname"),
        }
    )


def _assign_entity_blocks(timeline: DataFrame, block_size: int) -> DataFrame:
    """Return each connected entity's ``block``, ``outgoing`` weight to its peers and self-loop weight (``loop``)."""
    weights = [
        F.sum(F.col(name) - F.col("loop")).alias(name)
        for name in ("outgoing", "incoming")
    ]
    entities = (
        timeline.groupBy(*_ENTITY_KEY)
        .agg(*weights, F.sum("loop").alias("loop"))
        .where("outgoing + incoming > 0")
    )
    counts = entities.groupBy("peer_group").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block = pmod(xxhash64("entityname"), F.col("blocks")).alias("block")
    return salted_join(entities, counts, ["peer_group"], "entityname").select(
        *_ENTITY_KEY, block, "outgoing", "loop"
    )


def _edges_within_blocks(timeline: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each edge whose ``follower`` and ``leader`` are in the same block."""
    events = lookup(
        timeline,
        entities.select("entityname", "block"),
        ["entityname"],
        spread="instant",
    )
    join_keys = ["peer_group", "block", "cell"]
    alarms = events.where("alarms > 0").selectExpr(
        *join_keys, "entityname AS follower", "instant", "alarms"
    )
    boundaries = events.where("border != 0").selectExpr(
        *join_keys, "entityname AS leader", "instant AS border_at", "border"
    )
    pairs = alarms.join(boundaries, join_keys).where(
        "follower != leader AND instant <= border_at"
    )
    return pairs.groupBy("peer_group", "block", "follower", "leader").agg(
        expr("sum(alarms * border) AS weight")
    )


def _apply_block_correction(
    state: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Run one block Jacobi step: update each block's ``visits`` to zero its ``residual``, holding the others fixed."""

    def solve_block(block: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        leader, follower = (
            pd.Index(block["entityname"]).get_indexer(edges_pdf[col])
            for col in ("leader", "follower")
        )
        matrix = np.eye(len(block))
        matrix[leader, follower] = (
            -damping
            * edges_pdf["weight"]
            / block["outgoing"].to_numpy()[follower].clip(min=1)
        )
        return block.assign(
            visits=block["visits"] + np.linalg.solve(matrix, block["residual"])
        )

    grouped_state, grouped_edges = (
        df.groupBy("peer_group", "block") for df in (state, edges)
    )
    return (
        grouped_state.cogroup(grouped_edges)
        .applyInPandas(solve_block, state.schema.toNullable())
        .drop("residual")
    )


def _with_residual(state: DataFrame, timeline: DataFrame, damping: float) -> DataFrame:
    """Normalize each group's ``visits`` to one restart per entity and add the ``residual`` (inflow minus visits)."""
    unit_flow = when(
        F.col("outgoing") > 0, damping * F.col("visits") / F.col("outgoing")
    ).otherwise(0.0)
    inflows = (
        lookup(
            timeline,
            state.select("entityname", unit_flow.alias("sent")),
            ["entityname"],
            spread="instant",
        )
        .select(
            "entityname",
            _sum_over_covered_time(F.col("alarms") * F.col("sent")).alias("part"),
        )
        .groupBy("entityname")
        .agg(F.sum("part").alias("received"))
    )
    restarts = state.groupBy("peer_group").agg(
        avg(F.col("visits") - unit_flow * F.col("outgoing")).alias("restarts")
    )
    normalized_cols = {
        "visits": F.col("visits") / F.col("restarts"),
        "residual": 1
        + (F.col("received") - F.col("loop") * unit_flow - F.col("visits"))
        / F.col("restarts"),
    }
    joined = salted_join(state, restarts, ["peer_group"], "entityname").join(
        inflows, "entityname"
    )
    return joined.withColumns(normalized_cols).drop("received", "restarts")
