"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021).

A k-mer (``k`` consecutive bytes) is a closed syncmer if its minimum-hash s-mer is its first or last. Selection is
context-free, so a passage yields the same syncmers at any position. Any ``k - s`` consecutive k-mers contain a
syncmer, so every shared passage of at least ``2k - s - 1`` bytes is detected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    lead,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickwarden.functions.evaluation import let
from tickwarden.operators.ranges import RangePartitioner

_LONG_MIN = -(1 << 63)
_HASH_BITS = 32
_HASH_MASK = (1 << _HASH_BITS) - 1


@dataclass(frozen=True)
class Syncmers:
    """Selects ``k``-byte syncmers from UTF-8 text by their ``s``-byte s-mers. Density is about ``2 / (k - s + 1)``."""

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")

    def positions(self, data: Column) -> Column:
        """Return the zero-based syncmer offsets in binary ``data``. The first and last s-mers win hash ties."""
        last_offset = self.k - self.s
        # Precompute sliding minima of the s-mer hashes by doubling, so most k-mers need only one comparison.
        doublings = max(last_offset.bit_length() - 3, 0)
        span = 1 << doublings

        def find_syncmers(hashes: Column) -> Column:
            def select_offsets(edge_mins: Column, span_mins: Column) -> Column:
                def has_min_at_edge(end: Column) -> Column:
                    # Nest the ANDs to the right to short-circuit on the first span with a smaller hash.
                    lags = [
                        *range(span, last_offset + 1 - span, span),
                        last_offset + 1 - span,
                    ]
                    checks = [
                        edge_mins[end] <= span_mins[end],
                        *(edge_mins[end] <= span_mins[end - lag] for lag in lags),
                    ]
                    return reduce(lambda acc, check: check & acc, reversed(checks))

                ends = F.filter(
                    sequence(lit(last_offset), size(hashes) - 1), has_min_at_edge
                )
                return transform(ends, lambda end: end - last_offset)

            sliding_mins = reduce(
                _min_with_lag, (1 << step for step in range(doublings)), hashes
            )
            return let(
                _min_with_lag(hashes, last_offset),
                lambda edges: let(
                    sliding_mins, lambda mins: select_offsets(edges, mins)
                ),
            )

        def scan_bytes(content: Column) -> Column:
            starts = sequence(lit(1), length(content) - self.s + 1)
            offsets = let(
                transform(starts, lambda pos: F.hash(substring(content, pos, self.s))),
                find_syncmers,
            )
            return when(length(content) >= self.k, offsets).otherwise(array())

        return let(data, scan_bytes)

    def fingerprint(self, text: Column) -> Column:
        """Return one long per syncmer, in order: distance from the previous one (high bits) and hash (low 32 bits).

        Delta encoding preserves positions and is robust to shifts of the text. A text with no syncmers (e.g. null,
        empty or very short) gets a single hash of its full content. Null is treated as empty.
        """

        def encode_syncmers(data: Column, positions: Column) -> Column:
            def pack(position: Column, index: Column) -> Column:
                distance = (
                    position - coalesce(get(positions, index - 1), lit(0))
                ).cast("long")
                return shiftleft(distance, _HASH_BITS) + _short_hash(
                    substring(data, position + 1, self.k)
                )

            return when(size(positions) > 0, transform(positions, pack)).otherwise(
                array(_short_hash(data))
            )

        return let(
            _utf8(text),
            lambda data: let(
                self.positions(data), lambda positions: encode_syncmers(data, positions)
            ),
        )

    def beside_next(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text`` and ``fingerprint``, plus ``next_text`` and ``next_fingerprint``.

        Useful for measuring overlap between successive versions or crawls. Rows are ordered by ``doc_id`` (nulls
        first), then by text, and the last row wraps around to the first. Null text is treated as empty. Other
        columns are ignored.
        """
        key = coalesce(col("doc_id").cast("long"), lit(_LONG_MIN))
        texts = docs.select(
            "doc_id", coalesce("text", lit("")).alias("text"), key.alias("key")
        )
        partitioner = RangePartitioner(texts, col("key"))
        min_key = texts.agg(F.min("key")).collect()[0][0]
        # Replicate each range's first rows to the end of the previous range, so its last row has a successor.
        ranged = partitioner.numbered(texts, col("key"), "home")
        ranged = partitioner.numbered(
            ranged,
            when(col("key") > min_key, col("key") - 1).otherwise(~_LONG_MIN),
            "host",
        )
        is_boundary = (col("home") != col("host")) | (col("key") == min_key)
        replicated = ranged.withColumn(
            "visits",
            explode(when(is_boundary, lit([False, True])).otherwise(lit([False]))),
        )
        assigned = replicated.select(
            "doc_id", "text", "visits", expr("IF(visits, host, home)").alias("range")
        )

        sort_cols = ["visits", "doc_id", "text"]
        window = Window.partitionBy("range").orderBy(*sort_cols)
        # Compute fingerprints after repartitioning, so only the texts are shuffled.
        partitioned = assigned.repartition("range").sortWithinPartitions(
            "range", *sort_cols
        )
        fingerprinted = partitioned.withColumn(
            "fingerprint", self.fingerprint(col("text"))
        )
        lead_cols = {
            f"next_{name}": lead(name).over(window) for name in ("text", "fingerprint")
        }
        return (
            fingerprinted.withColumns(lead_cols)
            .filter("NOT visits")
            .drop("visits", "range")
        )

    def shared_passages(
        self, pairs: DataFrame, key: str, left_col: str, right_col: str
    ) -> DataFrame:
        """Find passages shared by the texts in ``left_col`` and ``right_col``. ``key`` must be unique per row.

        Each syncmer in the left text is matched to its first occurrence in the right text. Adjacent or overlapping
        matches with the same shift are merged into one passage. Null texts produce no matches.

        Returns:
            ``key``, zero-based ``start`` and ``other_start``, and ``length``. Offsets and lengths are in bytes.
        """

        def explode_syncmers(text_col: str) -> DataFrame:
            def extract_kmers(data: Column) -> Column:
                return transform(
                    self.positions(data),
                    lambda pos: struct(pos, substring(data, pos + 1, self.k)),
                )

            exploded = inline(let(_utf8(col(text_col)), extract_kmers)).alias(
                "at", "run"
            )
            return pairs.select(struct(key).alias("pair"), exploded)

        first_offsets = (
            explode_syncmers(right_col)
            .groupBy("pair", "run")
            .agg(F.min("at").alias("other_at"))
        )
        matches = (
            explode_syncmers(left_col)
            .join(first_offsets, ["pair", "run"])
            .withColumn("shift", col("other_at") - col("at"))
        )
        shift_window = Window.partitionBy("pair", "shift").orderBy("at")
        is_passage_start = coalesce(
            col("at") - F.lag("at").over(shift_window) > self.k, lit(True)
        )
        with_passage_id = matches.withColumn(
            "passage", count_if(is_passage_start).over(shift_window)
        )
        passages = with_passage_id.groupBy("pair", "shift", "passage").agg(
            F.min("at").alias("start"),
            F.min("other_at").alias("other_start"),
            (F.max("at") - F.min("at") + self.k).alias("length"),
        )
        return passages.select("pair.*", "start", "other_start", "length")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints. Syncmers must match on both hash and distance."""

    def intersection_over_union(union_size: Column) -> Column:
        return (
            size(array_distinct(left)) + size(array_distinct(right)) - union_size
        ) / union_size

    return let(size(array_union(left, right)), intersection_over_union)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(fingerprint, lambda entry: F.hex(entry)), " ")


def _min_with_lag(values: Column, distance: int) -> Column:
    """Return the element-wise minimum of ``values`` and its lag by ``distance``, with that many extra at the end."""
    padding = array_repeat(lit(None).cast("int"), distance)
    return let(
        values,
        lambda arr: zip_with(
            arr, concat(padding, arr), lambda value, lagged: least(value, lagged)
        ),
    )


def _utf8(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _short_hash(data: Column) -> Column:
    return xxhash64(data).bitwiseAND(_HASH_MASK)
