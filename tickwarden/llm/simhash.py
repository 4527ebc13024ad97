"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a meet-in-the-middle search of Hamming balls.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``floor(r / 2)`` bit flips
of one and ``ceil(r / 2)`` of the other. Each distinct fingerprint therefore emits all its variants, and the shuffle
co-locates equal variants in a cell (a hash bucket computed by XOR-folding the variant's bits). Many variants of a
fingerprint fall in the same cell, so they are shuffled as a single row and expanded in the task.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from tickwarden.llm.arrays import SMALL_BATCH_CONF, run_starts, compute_spanning_edges
from tickwarden.llm.columns import document_key
from tickwarden.llm.grouping import with_component_id
from tickwarden.operators.joins import lookup
from tickwarden.sources.scratch import materialize

_BITS = 64
_MIN_CELL_BITS = 8
_FINGERPRINTS_PER_CELL = 1024
_SHINGLES_PER_BATCH = 1 << 15
_VARIANTS_PER_BATCH = 1 << 20

# The bit-flip masks of a Hamming ball, keyed by the XOR delta they apply to the cell id.
HammingBall = dict[int, np.ndarray]


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased
    shingles of ``shingle_words`` words. A shorter text forms a single shingle. A null text or one with no words has
    a fingerprint of zero and is matched like any other.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

        ``component_id`` is the group's minimum ``doc_id``, or null if all its ids are null. Other columns are ignored.
        """
        return self._grouped(docs).select(
            "document.doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each group, with all its columns. If several rows tie, keep only one."""
        candidates = self._grouped(docs).where(
            col("document.doc_id").eqNullSafe(col("component_id"))
        )
        per_component = candidates.groupBy("component").agg(
            F.min("document").alias("document"), F.count("*").alias("rows")
        )
        canonical_keys = materialize(per_component.drop("component"))
        keyed = docs.select(
            struct("*").alias("given"), document_key().alias("document")
        )
        # Only rows with duplicate ids need dropDuplicates, so all other texts avoid its shuffle.
        unique_rows = lookup(
            keyed,
            canonical_keys.where("rows = 1").drop("rows"),
            ["document"],
            how="left_semi",
        )
        duplicate_rows = lookup(
            keyed,
            canonical_keys.where("rows > 1").drop("rows"),
            ["document"],
            how="left_semi",
        )
        return unique_rows.unionByName(
            duplicate_rows.dropDuplicates(["document"])
        ).select("given.*")

    def fingerprint(self, text: Column) -> Column:
        """Compute the SimHash fingerprint of a text column."""
        settings = self.shingle_words, self.seed

        @arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_fingerprint(value.as_py() or b"", *settings)
                    for value in texts
                ],
                pa.int64(),
            )

        return compute_fingerprints(text.cast("binary"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges that connect all near-duplicate fingerprints, without enumerating every matching pair.

        The input must be materialized and its ``fingerprint`` values must be distinct.
        """
        cell_bits = max(
            _MIN_CELL_BITS,
            (fingerprints.count() // _FINGERPRINTS_PER_CELL).bit_length(),
        )
        radius = self.max_distance
        inner_ball = _build_hamming_ball(radius // 2, cell_bits)
        outer_ball = _build_hamming_ball(radius - radius // 2, cell_bits)

        shifted = [
            shiftrightunsigned("fingerprint", shift)
            for shift in range(0, _BITS, cell_bits)
        ]
        base_cell = reduce(Column.bitwiseXOR, shifted).bitwiseAND((1 << cell_bits) - 1)
        exploded = fingerprints.select(
            "fingerprint", explode(lit(sorted(outer_ball))).alias("move")
        )
        cells = exploded.withColumn("cell", base_cell.bitwiseXOR(col("move"))).groupBy(
            "cell"
        )
        return cells.applyInArrow(
            lambda cell: _find_cell_edges(cell, inner_ball, outer_ball, radius),
            "one long, other long",
        ).distinct()

    def _grouped(self, docs: DataFrame) -> DataFrame:
        hashed = docs.select(
            document_key().alias("document"),
            self.fingerprint(col("text")).alias("fingerprint"),
        )
        hashed = materialize(hashed, settings=SMALL_BATCH_CONF)
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(
                F.min("document.doc_id").alias("least_id")
            )
        )
        components = with_component_id(
            distinct, self.links(distinct), node="fingerprint", member="least_id"
        )
        return lookup(
            hashed, components.drop("least_id"), ["fingerprint"], spread="document"
        )


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[i : i + _SHINGLES_PER_BATCH]
                    for i in range(start, start + width)
                )
            ),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8
        )
        bit_counts += (
            np.unpackbits(hashes).reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _find_cell_edges(
    cell: pa.Table, inner_ball: HammingBall, outer_ball: HammingBall, max_distance: int
) -> pa.Table:
    """Return spanning edges between fingerprints whose variants collide in a cell, verified by Hamming distance."""
    fingerprints = cell["fingerprint"].to_numpy()
    cell_deltas = cell["move"].to_numpy()
    variants, build_side = map(
        np.concatenate,
        zip(
            *_iter_variants(fingerprints, cell_deltas, inner_ball),
            (fingerprints[:0], fingerprints[:0]),
        ),
    )
    # A probe that hits a variant matches every fingerprint whose inner ball contains it, so index only the smallest.
    order = np.lexsort((build_side, variants))
    order = order[run_starts(variants[order])]
    variant_index = pd.Index(variants[order])
    build_side = build_side[order]

    src = dst = fingerprints[:0]
    for variants, probe_side in _iter_variants(fingerprints, cell_deltas, outer_ball):
        positions = variant_index.get_indexer(variants)
        left = probe_side[positions >= 0]
        right = build_side[positions[positions >= 0]]
        is_match = (left != right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        if is_match.any():
            src, dst = compute_spanning_edges(
                np.append(src, left[is_match]), np.append(dst, right[is_match])
            )
    return pa.table({"one": src, "other": dst})


def _build_hamming_ball(radius: int, cell_bits: int) -> HammingBall:
    flip_masks = defaultdict(list)
    for bits in (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    ):
        flip_masks[
            reduce(operator.xor, (1 << bit % cell_bits for bit in bits), 0)
        ].append(sum(1 << bit for bit in bits))
    return {
        delta: np.array(masks, np.uint64).view(np.int64)
        for delta, masks in flip_masks.items()
    }


def _iter_variants(
    fingerprints: np.ndarray, cell_deltas: np.ndarray, ball: HammingBall
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the variants of ``ball`` that fall in one cell, with their source fingerprints, in bounded batches."""
    for delta, masks in ball.items():
        selected, batch_size = fingerprints[cell_deltas == delta], max(
            _VARIANTS_PER_BATCH // len(masks), 1
        )
        for batch in (
            selected[start : start + batch_size]
            for start in range(0, len(selected), batch_size)
        ):
            yield (batch[:, None] ^ masks).ravel(), np.repeat(batch, len(masks))
