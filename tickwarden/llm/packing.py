"""Bin packing of documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths. The histogram has
at most ``capacity`` entries regardless of corpus size and yields a single global plan. Spark then ranks the pieces
and joins each rank to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tickwarden.functions.evaluation import let
from tickwarden.llm.arrays import SMALL_BATCH_CONF
from tickwarden.llm.tokenizing import ID_TYPE
from tickwarden.operators.ranges import with_prefix_sums
from tickwarden.sources.scratch import materialize


class Layout(NamedTuple):
    """A packing pattern: the number of ``pieces`` of each length, and the number of ``sequences`` that use it."""

    pieces: Counter[int]
    sequences: int


class _PieceInventory:
    """Unassigned pieces, indexed for subset-sum lookups of one, two or three lengths.

    ``counts`` indexes single lengths and ``pair_sums`` indexes pairs; a triple combines one entry from each.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        present = np.sign(self.counts)
        self.pair_sums = np.convolve(present, present)

    def change(self, length: int, delta: int) -> None:
        """Adjust the count for ``length`` by ``delta`` and update the pair index."""
        presence_delta = np.sign(self.counts[length] + delta) - np.sign(
            self.counts[length]
        )
        if presence_delta:
            self.pair_sums[length : length + len(self.counts)] += (
                2 * presence_delta * np.sign(self.counts)
            )
            self.pair_sums[2 * length] += 1
        self.counts[length] += delta

    def complement(self, gap: int) -> tuple[int, ...]:
        """Return the lengths of the fewest available pieces (at most three) that fill ``gap`` exactly, or ``()``."""
        return (gap,) if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def best_fit(self, gap: int) -> tuple[int, ...]:
        """Return the longest available length that fits in ``gap`` as a 1-tuple, or ``()`` if none fits."""
        return tuple(np.flatnonzero(self.counts[: gap + 1])[-1:].tolist())

    def _pair(self, total: int, beside: tuple[int, ...] = ()) -> tuple[int, ...]:
        """Find the most balanced pair that sums to ``total``, which saves short pieces for small gaps."""
        if not self.pair_sums[total]:
            return ()
        shorter = np.arange(total // 2, 0, -1)
        both_present = (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        candidates = (
            (*beside, total - length, length)
            for length in map(int, shorter[both_present])
        )
        return next(
            (
                lengths
                for lengths in candidates
                if all(self.counts[n] >= lengths.count(n) for n in lengths)
            ),
            (),
        )

    def _triple(self, total: int) -> tuple[int, ...]:
        shortest = np.arange(total // 3, 0, -1)
        is_candidate = (self.counts[shortest] > 0) & (
            self.pair_sums[total - shortest] > 0
        )
        return next(
            filter(
                None,
                (
                    self._pair(total - n, beside=(n,))
                    for n in map(int, shortest[is_candidate])
                ),
            ),
            (),
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Yield layouts that cover every piece in a histogram of piece lengths.

    Each sequence starts with the longest available piece and is completed with an exact complement. If there is
    none, the best-fitting piece is added and the search repeats. A layout is reused until too few pieces of one of
    its lengths remain, so the number of layouts depends on the capacity rather than the number of pieces.
    """
    inventory = _PieceInventory(histogram, capacity)
    while selected := inventory.best_fit(capacity):
        piece_counts, gap = Counter(), capacity
        while selected:
            for length in selected:
                inventory.change(length, -1)
            piece_counts.update(selected)
            gap -= sum(selected)
            selected = inventory.complement(gap) or inventory.best_fit(gap)
        repeats = min(
            int(inventory.counts[length]) // count
            for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            inventory.change(length, -count * repeats)
        yield Layout(piece_counts, 1 + repeats)


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from ranges of piece ranks (ordered by length) to sequence ids and offsets."""
    next_rank, cumulative_count = {}, 0
    for length in sorted(histogram):
        next_rank[length], cumulative_count = (
            cumulative_count,
            cumulative_count + histogram[length],
        )
    slots, first_sequence = [], 0
    for layout in plan_layouts(histogram, capacity):
        offset = 0
        for length, count in layout.pieces.items():
            end_rank = next_rank[length] + count * layout.sequences
            slots.append(
                (length, next_rank[length], end_rank, count, first_sequence, offset)
            )
            next_rank[length], offset = end_rank, offset + count * length
        first_sequence += layout.sequences
    column_names = [
        "slot_length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row returned by ``tokenize`` into pieces of ``capacity`` token ids. The last piece may be shorter.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    piece_bytes = capacity * ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(piece_bytes)),
            lambda pos: substring(ids, pos, piece_bytes),
        )

    return tokenized.select(
        "doc_id", posexplode(let(col("ids"), split_ids)).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, so that a sequence's pieces are contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Every row gets its own slot, including duplicates and rows
    with a null id. Empty input gives empty output. The result does not depend on input partitioning.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("given"))
    materialized = materialize(
        nested.withColumn("serial", monotonically_increasing_id()),
        settings=SMALL_BATCH_CONF,
    )
    length = col("given.length")
    histogram = dict(
        materialized.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    sort_key = struct(length, "given.doc_id", "given.piece", "serial")
    ranked = with_prefix_sums(materialized, sort_key, rank=lit(1))
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )
    rank = col("rank")
    join_condition = (
        (length == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    return ranked.join(slots, join_condition).select(
        "given.*",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * slot_length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id``, and collect ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
