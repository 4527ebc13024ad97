"""Divergence and correlation of returns within peer groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, struct, try_divide

from tickwarden.analytics.listings import with_peer_group
from tickwarden.functions.numbers import clamp
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import salted_join
from tickwarden.operators.scan import scan, total
from tickwarden.operators.ticks import compute_plausible_returns, returns
from tickwarden.operators.tiles import (
    TILE_SIZE,
    ResultArrays,
    TilePair,
    compare_in_tiles,
    build_return_profiles,
)
from tickwarden.sources.scratch import materialize

MIN_SHARED_WINDOWS = 20

# Below this fraction of the sum of squares, a one-pass variance is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6

# spread_a and spread_b are sums of squared deviations from the mean; cross_spread sums the deviations' products.
_MOMENTS_SCHEMA = (
    "entity_a string, entity_b string, shared bigint, mean_a double, mean_b double, "
    "spread_a double, spread_b double, cross_spread double"
)


def find_divergences(
    quotes: DataFrame, watchlist: DataFrame, min_gap: float = 0.01, min_peers: int = 3
) -> DataFrame:
    """Find five-minute returns that differ from their peer group's median by at least ``min_gap``."""
    returns_df = materialize(
        with_peer_group(returns(quotes), watchlist).withColumnRenamed(
            "log_return", "own_return"
        )
    )
    return (
        returns_df.join(
            _compute_peer_medians(returns_df).filter(col("peers") >= min_peers),
            ["peer_group", "window_start"],
        )
        .filter(F.abs(col("own_return") - col("peer_return")) >= min_gap)
        .select(
            "entityname",
            "window_start",
            "peer_group",
            "peers",
            "own_return",
            "peer_return",
        )
    )


def _compute_peer_medians(returns_df: DataFrame) -> DataFrame:
    """Compute the exact median return per group and window, using cumulative counts to scale to any group size."""
    by_cohort = returns_df.select(
        struct("peer_group", "window_start").alias("cohort"), "own_return"
    )
    value_counts = by_cohort.groupBy("cohort", "own_return").agg(
        F.count("*").alias("copies")
    )
    blocks = Blocks.plan(by_cohort, "own_return", ["cohort"])
    ranked = scan(value_counts, blocks, ["cohort"], {"rank": total("copies")})
    midpoint = col("peers") / 2
    return (
        blocks.lookup(
            ranked,
            by_cohort.groupBy("cohort").agg(F.count("*").alias("peers")),
            ["cohort"],
        )
        .filter((col("rank") >= midpoint) & (col("rank") - col("copies") <= midpoint))
        .groupBy("cohort", "peers")
        .agg(avg("own_return").alias("peer_return"))
        .select("cohort.*", "peers", "peer_return")
    )


def _compute_pair_moments(tiles: TilePair) -> ResultArrays:
    """Compute the ``_MOMENTS_SCHEMA`` columns for each pair over its shared windows in one period."""
    values, present, (left, right) = tiles.values, tiles.present, tiles.pairs
    counts = tiles.products(present, present)
    means = (
        np.array([tiles.products(values, present), tiles.products(present, values)])
        / counts
    )
    sum_squares = np.array(
        [tiles.products(values**2, present), tiles.products(present, values**2)]
    )
    m2, comoments = sum_squares - counts * means**2, tiles.products(
        values, values
    ) - counts * means.prod(axis=0)

    # Shift unstable pairs by one of their own returns, so equal returns have zero variance and close ones keep precision.
    unstable_idx = np.flatnonzero(
        (counts > 1) & (m2 < _CANCELLATION_TOLERANCE * sum_squares).any(axis=0)
    )
    for batch in np.array_split(unstable_idx, len(unstable_idx) // TILE_SIZE + 1):
        shared_mask = present[left[batch]] * present[right[batch]]
        pair_values = values[[left[batch], right[batch]]]
        shifts = pair_values[:, np.arange(len(batch)), shared_mask.argmax(axis=1)]
        means[:, batch] = (
            shifts
            + ((pair_values - shifts[..., None]) * shared_mask).sum(axis=2)
            / counts[batch]
        )
        deviations = (pair_values - means[:, batch, None]) * shared_mask
        m2[:, batch], comoments[batch] = (deviations**2).sum(axis=2), deviations.prod(
            axis=0
        ).sum(axis=1)

    pair_idx, means, m2 = (
        np.where(left < right, array, array[::-1]) for array in (tiles.pairs, means, m2)
    )
    return (
        *map(tiles.names.take, pair_idx),
        counts.astype(np.int64),
        *means,
        *m2,
        comoments,
    )


def compute_correlations(
    quotes: DataFrame,
    watchlist: DataFrame,
    min_shared: int = MIN_SHARED_WINDOWS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of peers over their shared windows."""
    profiles = materialize(
        with_peer_group(
            build_return_profiles(compute_plausible_returns(quotes)), watchlist
        )
    )
    pair_keys = ["entity_a", "entity_b", "peer_group"]
    count = col("shared")
    # Shift the per-period means by their minimum, again for numerical stability.
    offsets = {
        side: col(f"mean_{side}")
        - F.min(f"mean_{side}").over(Window.partitionBy(*pair_keys))
        for side in "ab"
    }

    def merge_moments(moment_col: str, left: str, right: str) -> Column:
        cross_sum = F.sum(count * col(left) * col(right))
        return (
            F.sum(moment_col)
            + cross_sum
            - F.sum(count * col(left)) * F.sum(count * col(right)) / F.sum(count)
        )

    denominator = sqrt(
        merge_moments("spread_a", "a", "a") * merge_moments("spread_b", "b", "b")
    )
    correlation = clamp(
        try_divide(merge_moments("cross_spread", "a", "b"), denominator), -1.0, 1.0
    )
    return (
        compare_in_tiles(
            profiles, "peer_group", _compute_pair_moments, _MOMENTS_SCHEMA, tile_size
        )
        .withColumns(offsets)
        .groupBy(*pair_keys)
        .agg(F.sum(count).alias("shared_windows"), correlation.alias("correlation"))
        .filter((col("shared_windows") >= min_shared) & col("correlation").isNotNull())
    )


def find_correlated_groups(
    quotes: DataFrame,
    watchlist: DataFrame,
    min_correlation: float = 0.5,
    min_shared: int = MIN_SHARED_WINDOWS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group correlated peers into connected components, each named after its first entity in sort order."""
    edges = compute_correlations(quotes, watchlist, min_shared, tile_size).filter(
        col("correlation") >= min_correlation
    )
    members = connected_components(edges.select("entity_a", "entity_b")).toDF(
        "entityname", "group_name"
    )
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return salted_join(members, sizes, ["group_name"], "entityname").select(
        "entityname", "group_name", "group_size"
    )
