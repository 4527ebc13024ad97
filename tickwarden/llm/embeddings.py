"""Near-duplicate embedding detection using spherical k-means and blockwise cosine similarity within each cell.

Follows SemDeDup (Abbas et al., 2023), except that each vector is assigned to several of its nearest cells
(clusters) to find pairs that cross cell boundaries. Exact duplicates are merged first, and oversized cells are
split into tiles. Tasks return link counts and spanning edges rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from tickwarden.llm.arrays import compute_spanning_edges
from tickwarden.llm.grouping import with_component_id
from tickwarden.llm.sharing import share
from tickwarden.operators.joins import lookup
from tickwarden.operators.ranges import sample_by_hash
from tickwarden.sources.scratch import materialize

_MAX_CENTROID_VALUES = 1 << 24
_SCORES_PER_BATCH = 1 << 22
_CELL_KEY = ["label", "dimensions", "cell"]


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors that share a label and a cell and have a cosine similarity of at least ``threshold``.

    Attributes:
        cells: Number of centroids. Defaults to the square root of the number of distinct vectors. The centroid
            matrix is always capped at 2**24 values because it is sent to every task.
        probes: Number of nearest cells each vector is assigned to. Defaults to four, plus one for each doubling of
            the cell count beyond 32, which keeps recall stable.
        fit_rows_per_cell: Number of vectors sampled per centroid for fitting. All vectors are still assigned.
        iterations: Number of k-means iterations. Convergence is not required; cells only need to be compact.
        block_rows: Approximate number of vectors on each side of a task's pairwise comparison.
    """

    threshold: float = 0.93
    cells: int | None = None
    probes: int | None = None
    fit_rows_per_cell: int = 64
    iterations: int = 4
    block_rows: int = 1024

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Group near-duplicates using ``vec_id``, ``embedding`` and ``label``; other columns are ignored.

        A vector is never linked if its label is null, or if it is null, empty, all zeros or contains a null or
        non-finite value. Vectors of different dimensions never link. Duplicate rows link to each other.

        Returns:
            One row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly linked),
            ``component_id`` (the minimum ID in the connected component) and ``kept`` (true for the row with that
            ID, which is the group's representative).
        """
        all_finite = forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        is_valid = (
            col("label").isNotNull()
            & all_finite
            & exists("embedding", lambda value: value != 0)
        )
        hashes = [
            xxhash64(lit(salt), "label", "embedding").alias(salt)
            for salt in ("high", "low")
        ]
        hashed = vectors.select(
            "vec_id",
            "label",
            "embedding",
            when(is_valid, struct(*hashes)).alias("digest"),
        )

        grouped = hashed.filter("digest IS NOT NULL").groupBy(
            "digest", "label", "embedding"
        )
        grouped = grouped.agg(
            count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        distinct_vectors = grouped.withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
        )
        distinct_vectors = materialize(distinct_vectors, release_shuffles=True)

        matches = materialize(
            self._compare(self._assign(distinct_vectors)), release_shuffles=True
        )
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = distinct_vectors.select("node", "digest", "copies", "least_id").join(
            degrees, "node", "left"
        )
        components = with_component_id(
            nodes, matches.select("node", "root"), node="node", member="least_id"
        )

        link_count = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("component_id", "vec_id")
        return lookup(
            hashed.select("vec_id", "digest"),
            components,
            ["digest"],
            spread="vec_id",
            how="left",
        ).select(
            "vec_id",
            link_count.alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )

    def _fit(self, distinct_vectors: DataFrame) -> np.ndarray:
        """Fit unit-norm centroids using the most common vector dimension."""
        num_vectors, dim = distinct_vectors.agg(
            count("*"), mode("dimensions", deterministic=True)
        ).collect()[0]
        if not num_vectors:
            return np.ones((1, 1))
        num_cells = max(
            min(
                self.cells or math.isqrt(num_vectors),
                num_vectors,
                _MAX_CENTROID_VALUES // dim,
            ),
            1,
        )
        is_sampled = (
            pmod("digest.low", lit(num_vectors)) < num_cells * self.fit_rows_per_cell
        )
        sample = materialize(distinct_vectors.filter(is_sampled).select("embedding"))
        seeds = (
            sample_by_hash(distinct_vectors, "digest", num_cells)
            .select("embedding")
            .toArrow()
        )
        centroids = _normalize_vectors(seeds["embedding"].combine_chunks(), dim)
        for _ in range(self.iterations):
            sums = _sum_by_centroid(sample, centroids)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        return centroids

    def _assign(self, distinct_vectors: DataFrame) -> DataFrame:
        """Assign each vector to its nearest ``cells`` and materialize the result."""
        centroids = self._fit(distinct_vectors)
        shared_centroids = share(distinct_vectors.sparkSession, centroids)
        num_probes = self.probes or max(len(centroids).bit_length() - 2, 4)

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            cells = _nearest(
                _normalize_vectors(vectors, shared_centroids.value.shape[1]),
                shared_centroids.value,
                num_probes,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, cells.size + 1, cells.shape[1], np.int32), cells.ravel()
            )

        projected = distinct_vectors.select(
            "node", "label", "dimensions", "copies", "embedding"
        )
        return materialize(
            projected.withColumn("cells", find_nearest_cells("embedding"))
        )

    def _compare(self, assigned: DataFrame) -> DataFrame:
        """Return each matched node's link count and the root of its component, per tile."""
        exploded = assigned.withColumn("cell", explode("cells"))
        oversized_cells = materialize(
            exploded.groupBy(*_CELL_KEY).count().filter(col("count") > self.block_rows)
        )
        num_blocks = coalesce(ceil(col("count") / self.block_rows), lit(1))
        tiled = (
            lookup(exploded, oversized_cells, _CELL_KEY, spread="node", how="left")
            .withColumn("block", pmod(xxhash64("node"), num_blocks))
            .withColumn("facing", explode(sequence(lit(0), num_blocks - 1)))
            .withColumn("tile", _pair_id(col("block"), col("facing")))
            .drop("count")
        )
        threshold = self.threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            src, dst = _find_similar_pairs(tile, threshold)
            link_counts = np.bincount(
                np.append(src, dst), copies[np.append(dst, src)], len(nodes)
            ).astype(np.int64)
            roots = nodes.copy()
            node_indices, root_indices = compute_spanning_edges(src, dst)
            roots[node_indices] = nodes[root_indices]
            return pa.table(
                {"node": nodes, "links": link_counts, "root": roots}
            ).filter(link_counts > 0)

        return tiled.groupBy(*_CELL_KEY, "tile").applyInArrow(
            compare_tile, "node long, links long, root long"
        )


def _pair_id(left: Column, right: Column) -> Column:
    return shiftleft(least(left, right), 32) + greatest(left, right)


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs in a tile. A pair is emitted only in its lowest-numbered shared cell."""
    unit_vectors = _normalize_vectors(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    block = tile["block"].to_numpy()
    paired_block = tile["facing"].to_numpy()
    left = np.flatnonzero(block <= paired_block)
    right = np.flatnonzero(block >= paired_block)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if block[0] == paired_block[0] else is_similar
    )
    src = left[left_matches]
    dst = right[right_matches]

    cells = (
        tile["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(unit_vectors), -1)
    )
    shares_lower_cell = np.zeros(len(src), bool)
    for src_cells in cells[src].T:
        shares_lower_cell |= (src_cells < tile["cell"][0].as_py()) & (
            cells[dst] == src_cells[:, None]
        ).any(axis=1)
    return src[~shares_lower_cell], dst[~shares_lower_cell]


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` dimensions, then L2-normalize them in double precision."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths == dim).all():
        matrix = values.reshape(-1, dim)
    else:
        indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(dim)
        matrix = np.where(
            np.arange(dim) < lengths[:, None], values.take(indices, mode="clip"), 0.0
        )
    # Scale by the maximum absolute value first to avoid overflow when squaring.
    for order in (np.inf, 2):
        scale = np.linalg.norm(matrix, order, axis=1, keepdims=True)
        np.divide(matrix, scale, out=matrix, where=scale > 0)
    return matrix


def _nearest(unit_vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each vector."""
    k = min(k, len(centroids))
    batch_size = max(_SCORES_PER_BATCH // len(centroids), 1)
    nearest = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), batch_size):
        similarities = unit_vectors[start : start + batch_size] @ centroids.T
        nearest[start : start + batch_size] = np.argpartition(similarities, -k, axis=1)[
            :, -k:
        ]
    return nearest


def _sum_by_centroid(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the normalized sample vectors by nearest centroid."""
    shared_centroids = share(sample.sparkSession, centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(shared_centroids.value)
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["embedding"], sums.shape[1])
            np.add.at(
                sums,
                _nearest(unit_vectors, shared_centroids.value, 1)[:, 0],
                unit_vectors,
            )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "total": sums.flat[indices]})

    partial_sums = sample.mapInArrow(compute_partial_sums, "place long, total double")
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    shared_centroids.unpersist()
    sums = np.zeros_like(centroids)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return sums
