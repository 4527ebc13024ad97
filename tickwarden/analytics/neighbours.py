"""Approximate nearest neighbour search over the price returns of all entities.

Entities are bucketed into several hash tables using random-hyperplane LSH (Charikar, STOC 2002). Within a bucket,
quantized returns are used to prune pairs that cannot reach the similarity threshold; each task emits only the remaining
candidates, which are then scored by exact cosine similarity. The method and its recall do not depend on the number of
entities n. At a threshold of 0.5, the comparisons within buckets cost O(n^1.6).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    desc,
    explode,
    lit,
    pandas_udf,
    rint,
    row_number,
    sequence,
    shiftleft,
    size,
    sqrt,
    stack,
    struct,
    transform,
    xxhash64,
)

from tickwarden.operators.joins import salted_join
from tickwarden.operators.ticks import RETURN_SECONDS, compute_plausible_returns
from tickwarden.operators.tiles import (
    PERIOD_WINDOWS,
    TILE_SIZE,
    ResultArrays,
    TilePair,
    compare_in_tiles,
    build_return_profiles,
)
from tickwarden.sources.scratch import materialize

_MIN_BITS = 3

# Unit vectors are quantized to 16-bit integers within buckets. The error in a period's dot product is below _SLACK.
_STEPS = 2**15 - 1
_SLACK = 1.01 * math.sqrt(PERIOD_WINDOWS) / _STEPS


def find_nearest_entities(
    quotes: DataFrame,
    count: int = 5,
    min_similarity: float = 0.5,
    min_moves: int = 20,
    recall: float = 0.95,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return up to ``count`` neighbours per entity, by cosine similarity of their five-minute returns.

    Args:
        min_moves: Minimum number of non-zero returns for an entity to be included.
        recall: Probability of finding a pair at exactly ``min_similarity``; it is higher for more similar pairs.
        tile_size: Approximate number of entities per tile. Each task compares a pair of tiles.
    """
    profiles = materialize(
        build_return_profiles(
            compute_plausible_returns(quotes).where(col("log_return") != 0)
        )
    )
    sum_squares = aggregate("returns", lit(0.0), lambda acc, x: acc + x * x)
    digests = [bit_xor(hash_fn("windows", "returns")) for hash_fn in (xxhash64, F.hash)]
    agg_exprs = F.sum(size("returns")).alias("moves"), sqrt(F.sum(sum_squares)).alias(
        "length"
    )
    entities = profiles.groupBy("entityname").agg(
        *agg_exprs, struct(*digests).alias("twins")
    )
    entities = materialize(entities.where(col("moves") >= min_moves))

    # Ties are broken by name, so only the first count + 1 entities with identical histories can be neighbours.
    # The remaining duplicates skip the search and are assigned the first entities of their group directly.
    duplicate_rank = row_number().over(
        Window.partitionBy("twins").orderBy("entityname")
    )
    indexed = materialize(
        entities.withColumn("twin", duplicate_rank).where(col("twin") <= count + 1)
    )
    top_duplicates = indexed.where(col("twin") <= count).select(
        "twins", col("entityname").alias("neighbour")
    )
    skipped = salted_join(
        entities.join(indexed, "entityname", "left_anti"),
        top_duplicates,
        ["twins"],
        "entityname",
    )

    normalized = transform("returns", lambda x: x / col("length")).alias("returns")
    vectors = materialize(
        profiles.join(indexed, "entityname").select(
            "entityname", "period", "windows", normalized
        )
    )
    buckets = _buckets(
        vectors, *choose_lsh_params(indexed.count(), tile_size, min_similarity, recall)
    )
    bucketed = _compact_profiles(vectors).join(buckets, "entityname")
    prefilter = partial(_find_candidate_pairs, min_similarity)
    candidates = compare_in_tiles(
        bucketed, "bucket", prefilter, "one string, other string", tile_size
    )
    similarities = _compute_cosine_similarities(
        candidates.select("one", "other").distinct(), vectors
    )
    rank_window = Window.partitionBy("entityname").orderBy(
        desc("similarity"), "neighbour"
    )
    return (
        similarities.where(col("similarity") >= min_similarity)
        .select(
            stack(lit(2), "one", "other", "other", "one").alias(
                "entityname", "neighbour"
            ),
            "similarity",
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .drop("place")
        .unionByName(
            skipped.select("entityname", "neighbour", lit(1.0).alias("similarity"))
        )
    )


def choose_lsh_params(
    num_entities: int, tile_size: int, similarity: float, recall: float
) -> tuple[int, int]:
    """Return the bits per hash needed to fit buckets in a tile and the number of hashes needed to reach ``recall``."""
    num_bits = max(math.ceil(math.log2(max(num_entities, 1) / tile_size)), _MIN_BITS)
    collision_probability = (1 - math.acos(similarity) / math.pi) ** num_bits
    return num_bits, math.ceil(
        math.log(1 - recall) / math.log(1 - collision_probability)
    )


def _buckets(profiles: DataFrame, num_bits: int, num_hashes: int) -> DataFrame:
    """Assign each entity one LSH ``bucket`` per hash. Bucket IDs are unique across hashes."""

    @pandas_udf("array<double>")
    def project_udf(windows: pd.Series, returns: pd.Series) -> pd.Series:
        # Seed each hyperplane coordinate with its window, so all tasks get the same planes without shared state.
        seeds = np.unique(np.concatenate(windows.to_list()))
        planes = np.stack(
            [
                np.random.default_rng(seed).standard_normal(
                    num_hashes * num_bits, np.float32
                )
                for seed in seeds
            ]
        )
        return pd.Series(
            [
                values @ planes[np.searchsorted(seeds, starts)]
                for starts, values in zip(windows, returns)
            ]
        )

    def hash_bit(bit: int) -> Column:
        return shiftleft(
            (F.sum(col("distances")[col("hash") * num_bits + bit]) > 0).cast("long"),
            bit,
        )

    projected = profiles.select(
        "entityname", project_udf("windows", "returns").alias("distances")
    )
    per_hash = projected.withColumn(
        "hash", explode(sequence(lit(0), lit(num_hashes - 1)))
    )
    bucket = sum(
        map(hash_bit, range(num_bits)), shiftleft(col("hash").cast("long"), num_bits)
    )
    return materialize(
        per_hash.groupBy("entityname", "hash").agg(bucket.alias("bucket")).drop("hash")
    )


def _compact_profiles(unit_vectors: DataFrame) -> DataFrame:
    """Quantize unit vectors to four bytes per return, since they are shuffled once per hash."""
    windows = transform(
        "windows",
        lambda start: ((start - col("period")) / RETURN_SECONDS).cast("smallint"),
    )
    returns = transform("returns", lambda x: rint(x * _STEPS).cast("smallint"))
    return unit_vectors.withColumns({"windows": windows, "returns": returns})


def _find_candidate_pairs(similarity: float, tiles: TilePair) -> ResultArrays:
    """Return this period's candidate pairs. Any pair that reaches ``similarity`` qualifies in at least one period.

    A pair's mean squared norms sum to 1 across periods, so some period contributes at least its proportional share of
    the cosine. By Cauchy-Schwarz, the other periods contribute at most the product of the remaining norms.
    """
    left, right = tiles.pairs
    values = tiles.values / _STEPS
    partial_dot = tiles.products(values, values) + _SLACK
    squared_norms = np.square(values).sum(axis=1) - _SLACK
    remaining_norms = np.sqrt(np.maximum(1 - squared_norms, 0))
    meets_min_share = (
        partial_dot >= similarity * (squared_norms[left] + squared_norms[right]) / 2
    ) | (similarity < 0)
    is_candidate = meets_min_share & (
        partial_dot + remaining_norms[left] * remaining_norms[right] >= similarity
    )
    return tiles.names.take(np.minimum(left, right)[is_candidate]), tiles.names.take(
        np.maximum(left, right)[is_candidate]
    )


def _compute_cosine_similarities(
    pairs: DataFrame, unit_vectors: DataFrame
) -> DataFrame:
    """Compute each pair's exact cosine ``similarity`` by summing dot products over their shared periods."""

    @pandas_udf("double")
    def dot_product_udf(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        products = np.empty(len(left))
        profile_pairs = zip(
            left["windows"], left["returns"], right["windows"], right["returns"]
        )
        for i, (left_windows, left_returns, right_windows, right_returns) in enumerate(
            profile_pairs
        ):
            _, left_idx, right_idx = np.intersect1d(
                left_windows, right_windows, assume_unique=True, return_indices=True
            )
            products[i] = left_returns[left_idx] @ right_returns[right_idx]
        return pd.Series(products)

    def alias_profiles(name: str) -> DataFrame:
        profile = struct("windows", "returns").alias(f"{name}_profile")
        return unit_vectors.select(col("entityname").alias(name), "period", profile)

    joined = pairs.join(alias_profiles("one"), "one").join(
        alias_profiles("other"), ["other", "period"]
    )
    partial_dots = joined.select(
        "one", "other", dot_product_udf("one_profile", "other_profile").alias("part")
    )
    # Floating-point sums depend on summation order, so round to make equal similarities tie consistently.
    return partial_dots.groupBy("one", "other").agg(
        F.round(F.sum("part"), 13).alias("similarity")
    )
