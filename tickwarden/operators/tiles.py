"""Pairwise comparison of entity returns using tiled matrix multiplication.

A self-join of returns on their window would shuffle a row per entity pair and window. Instead, an entity has one row
per period of about a week, groups of any size are hashed into tiles, and each task multiplies two tiles for one period.
The partial results can be summed across periods, so no row or task ever holds a full history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.functions.times import floor_to
from tickwarden.operators.joins import lookup
from tickwarden.operators.ticks import RETURN_SECONDS
from tickwarden.sources.scratch import materialize

TILE_SIZE = 512
PERIOD_WINDOWS = 2016

ResultArrays = tuple[np.ndarray | pa.Array, ...]


def build_return_profiles(returns: DataFrame) -> DataFrame:
    """Build one row per entity and ``period``, with its sorted ``windows`` and the corresponding ``returns``."""
    points = sort_array(collect_list(struct("window_start", "log_return"))).alias(
        "points"
    )
    array_cols = {
        "windows": col("points.window_start"),
        "returns": col("points.log_return"),
    }
    period = floor_to("window_start", PERIOD_WINDOWS * RETURN_SECONDS).alias("period")
    return (
        returns.groupBy("entityname", period)
        .agg(points)
        .withColumns(array_cols)
        .drop("points")
    )


class TilePair:
    """One period of two tiles, or of a tile paired with itself, as matrices with one row per entity.

    Attributes:
        names: The entity names, sorted in byte order.
        values: The returns, with a column per window in which any entity has one; missing values are zero.
        present: A mask that is one where a return exists and zero elsewhere.
    """

    def __init__(self, table: pa.Table, left_tile: int, right_tile: int) -> None:
        table = table.sort_by("entityname")
        windows = table["windows"].combine_chunks()
        tile_ids = table["_tile"].to_numpy()
        unique_windows, col_indices = np.unique(
            windows.flatten().to_numpy(), return_inverse=True
        )
        indices = (
            np.repeat(np.arange(len(table)), windows.value_lengths().to_numpy()),
            col_indices,
        )
        self.names = table["entityname"].combine_chunks()
        self.values, self.present = np.zeros((2, len(table), len(unique_windows)))
        self.values[indices], self.present[indices] = (
            table["returns"].combine_chunks().flatten().to_numpy(),
            1.0,
        )

        self._left = np.flatnonzero(tile_ids == left_tile)
        self._right = np.flatnonzero(tile_ids == right_tile)
        overlap = self.present[self._left] @ self.present[self._right].T > 0
        self._paired = np.nonzero(
            np.triu(overlap, 1) if left_tile == right_tile else overlap
        )

    @property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The left and right row indices of each unique pair of different entities that share a window."""
        return self._left[self._paired[0]], self._right[self._paired[1]]

    def products(self, left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        """For each of ``pairs``, return the dot product of its ``left_matrix`` row and its ``right_matrix`` row."""
        return (left_matrix[self._left] @ right_matrix[self._right].T)[self._paired]


def compare_in_tiles(
    profiles: DataFrame,
    group_col: str,
    compare_fn: Callable[[TilePair], ResultArrays],
    result_ddl: str,
    tile_size: int,
) -> DataFrame:
    """Apply ``compare_fn`` to tile pairs, covering each pair of entities in a group exactly once per period.

    Args:
        profiles: The output of ``build_return_profiles`` with ``group_col`` added. It is read twice.
        compare_fn: Returns one array per column of ``result_ddl``.
        result_ddl: The result schema as DDL, to which ``group_col`` and ``period`` are appended.
        tile_size: The approximate number of entities per tile.
    """
    group_keys = [group_col, "period"]
    schema = StructType(
        [*StructType.fromDDL(result_ddl), *profiles.select(*group_keys).schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compare_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        *key_values, left_tile, right_tile = key
        arrays = compare_fn(TilePair(table, left_tile.as_py(), right_tile.as_py()))
        return pa.table(
            [*arrays, *(pa.repeat(value, len(arrays[0])) for value in key_values)],
            schema=arrow_schema,
        )

    counts_df = profiles.groupBy(*group_keys).agg(
        ceil(count("*") / tile_size).cast("int").alias("_tiles")
    )
    num_tiles = coalesce("_tiles", lit(1))
    return (
        lookup(
            profiles,
            materialize(counts_df.where(col("_tiles") > 1)),
            group_keys,
            spread="entityname",
            how="left",
        )
        .withColumn("_tile", pmod(xxhash64("entityname"), num_tiles).cast("int"))
        .withColumn("_partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "_left": least("_tile", "_partner"),
                "_right": greatest("_tile", "_partner"),
            }
        )
        .groupBy(*group_keys, "_left", "_right")
        .applyInArrow(compare_tiles, schema)
    )
