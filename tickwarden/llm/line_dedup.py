"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join.

Each line is treated as the set of its lower-cased words. With words sorted rarest first, two similar lines must share
one of their first few words (prefix filter), early enough to leave room for the required overlap (positional filter),
and must have similar sizes (length filter); see Xiao et al., WWW 2008. A bitmap filter (Sandes et al., 2020) prunes
most remaining pairs. Long lines saturate the bitmap, so they are pruned by comparing their full prefixes. The filters
produce no false negatives, and the remaining candidates are verified against the actual words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    arrays_overlap,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    element_at,
    explode,
    expr,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickwarden.functions.evaluation import evaluate_once, let, with_shared_value
from tickwarden.llm.columns import WHITESPACE_PATTERN, document_key
from tickwarden.operators.joins import fits_broadcast, lookup, salted_join
from tickwarden.sources.scratch import materialize, create_scratch_folder, scratch_scope

# A token packs a word's frequency level (high bits) and short hash (low bits). Collisions only affect performance.
_HASH_BITS = 25
_TOP_LEVEL = 63
_LEVELS_PER_DOUBLING = 2

_DIGEST_COLUMNS = ("digest", "more_digest")

# Line metadata carried by each posting. ``rest`` counts the tokens from this one to the end. Keep the columns in
# creation order, so both sides of the screening join have the same plan and Spark reuses one shuffle.
_SKETCH_COLUMNS = ("size", "bits", "more_bits", "rest")

# The postings are the largest shuffle, so tokens are split into this many shards, with only one on disk at a time.
_SCREEN_SHARES = 2

# Size Spark's first-level aggregation hash map for about a million keys.
_FAST_AGGREGATE_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}

# The legacy Parquet format does not wrap non-nullable array elements in a group, so it is twice as fast to write.
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}

# By default, a sort-merge join buffers all rows for a key in memory that cannot spill.
_JOIN_SPILL_CONF = {"spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "512"}


@dataclass(frozen=True)
class LineDedup:
    """Removes every line whose Jaccard similarity to some earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number. The earlier line
    may be in the same document, and may itself be removed. Lines without words are always kept.

    Attributes:
        threshold: Similarity threshold in (0, 1], rounded to four decimals.
        rarity_slots: Fixed size of the word frequency table sent to each task. Does not affect the result.
        max_postings: Maximum number of postings per token that a task compares against. Does not affect the result.
    """

    threshold: float = 0.8
    rarity_slots: int = 1 << 20
    max_postings: int = 512

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(f"{self.threshold:.4f}")

    def apply(self, docs: DataFrame, report: str | None = "removed_lines") -> DataFrame:
        """Remove near-duplicate lines from ``text``, listing their zero-based numbers in the ``report`` column, if set.

        All rows and other columns are preserved. Null and empty texts are unchanged, and a text with every line
        removed becomes empty. Rows with the same id and text count as one document and get the same result;
        different texts with the same id are ordered by their hash.
        """
        output_folder = create_scratch_folder(docs.sparkSession, "removed-lines")
        with scratch_scope():
            line_numbers = sort_array(collect_set("place.line")).alias("removed")
            removals = materialize(
                self.repeated_lines(docs).groupBy("place.document").agg(line_numbers),
                into=output_folder,
            )

        def join_retained_lines(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), "removed"
            )
            return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

        keyed_docs = docs.select(
            struct("*").alias("given"), document_key().alias("document")
        )
        text = when(col("removed").isNull(), col("given.text"))
        text = text.otherwise(let(split("given.text", "\n"), join_retained_lines))
        updated_row = col("given").withField("text", text)
        if report:
            updated_row = updated_row.withField(
                report, coalesce("removed", array().cast("array<int>"))
            )
        return (
            lookup(keyed_docs, removals, ["document"], how="left")
            .select(updated_row.alias("row"))
            .select("row.*")
        )

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``place`` (``document`` key and ``line`` number) of each line to remove. Rows may repeat."""
        keyed_docs = docs.select(document_key().alias("document"), "text")
        exact_duplicates, sketches = self._copies_and_sketches(
            _explode_lines(keyed_docs)
        )
        hot_tokens = self._crowded(sketches)
        screened = lookup(sketches, self._screen(sketches, hot_tokens), ["serial"])
        candidates = materialize(screened, dictionaries=False, release_shuffles=True)
        candidate_docs = lookup(
            keyed_docs,
            candidates.select("place.document"),
            ["document"],
            how="left_semi",
        )
        texts = lookup(
            _explode_lines(candidate_docs),
            candidates.select("place", "serial"),
            ["place"],
        )
        texts = materialize(texts, dictionaries=False, release_shuffles=True)
        near_duplicates = self._near_copies(candidates, hot_tokens, texts)
        return reduce(
            DataFrame.union,
            [df.select("place") for df in (exact_duplicates, *near_duplicates)],
        )

    def _copies_and_sketches(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return exact duplicates of earlier lines, and sketches (size, prefix, bitmap) of the other non-blank lines."""
        duplicates_folder, sketches_folder = (
            create_scratch_folder(lines.sparkSession, name)
            for name in ("copies", "sketches")
        )
        with scratch_scope():
            hashed = materialize(
                _hash_lines(lines), dictionaries=False, settings=_LEGACY_PARQUET_CONF
            ).filter("size > 0")
            duplicate_digests = (
                hashed.groupBy("digest").count().filter("count > 1").drop("count")
            )
            duplicate_digests = materialize(duplicate_digests, release_shuffles=True)
            candidates = lookup(
                hashed.select(*_DIGEST_COLUMNS, "place", "serial"),
                duplicate_digests,
                ["digest"],
                spread="serial",
            )
            candidates = materialize(
                candidates, dictionaries=False, release_shuffles=True
            )
            first_seen = materialize(
                candidates.groupBy(*_DIGEST_COLUMNS).agg(F.min("place").alias("first")),
                release_shuffles=True,
            )
            occurrences = lookup(
                candidates, first_seen, _DIGEST_COLUMNS, spread="serial"
            )
            duplicates = occurrences.filter("place > first").select("serial", "place")
            duplicates = materialize(
                duplicates, into=duplicates_folder, release_shuffles=True
            )
            distinct_lines = lookup(
                hashed.drop(*_DIGEST_COLUMNS),
                duplicates.select("serial"),
                ["serial"],
                how="left_anti",
            )
            sketches = self._with_prefix(distinct_lines)
            return duplicates, materialize(
                sketches,
                into=sketches_folder,
                dictionaries=False,
                release_shuffles=True,
                settings=_LEGACY_PARQUET_CONF,
            )

    def _rarity_levels(self, hashed: DataFrame) -> DataFrame:
        """Return one row with an array holding the log-scaled frequency level of each word hash slot across all lines."""
        spark = hashed.sparkSession
        # Each task holds and emits at most one count per slot regardless of input size, so fewer tasks shuffle less.
        hashes = hashed.select("hashes").coalesce(spark.sparkContext.defaultParallelism)
        # A union copies every row, so apply it before exploding lines into words.
        all_slots = spark.range(self.rarity_slots).select(array(col("id").cast("int")))
        words = hashes.union(all_slots).select(explode("hashes").alias("hash"))
        counts = words.groupBy((col("hash") % self.rarity_slots).alias("slot")).count()
        level = least(floor(_LEVELS_PER_DOUBLING * log2("count")), lit(_TOP_LEVEL))
        sorted_entries = sort_array(
            collect_list(col("slot").cast("long") * (_TOP_LEVEL + 1) + level)
        )
        shifted_levels = transform(
            sorted_entries,
            lambda entry: shiftleft(entry.bitwiseAND(_TOP_LEVEL), _HASH_BITS).cast(
                "int"
            ),
        )
        return materialize(
            counts.agg(shifted_levels.alias("levels")),
            release_shuffles=True,
            settings=_FAST_AGGREGATE_CONF,
        )

    def _with_prefix(self, hashed: DataFrame) -> DataFrame:
        """Replace each line's ``hashes`` with the ``prefix`` of its tokens, sorted rarest first."""

        def encode_tokens(levels: Column) -> Column:
            def encode_token(word_hash: Column) -> Column:
                # Spark sorts an array much faster when its elements are non-nullable.
                return coalesce(
                    levels[word_hash % self.rarity_slots].bitwiseOR(word_hash), lit(0)
                )

            return transform("hashes", encode_token)

        max_distance = 1 - self._ratio
        prefix_length = expr(
            f"int(size(tokens) * {max_distance.numerator}L div {max_distance.denominator}) + 1"
        )
        tokenized = with_shared_value(
            hashed, "tokens", self._rarity_levels(hashed), encode_tokens
        )
        return tokenized.withColumn(
            "prefix", F.slice(sort_array("tokens"), 1, prefix_length)
        ).drop("hashes", "tokens")

    def _may_match(self, left: str, right: str) -> Column:
        """Return whether two postings of a token pass the bitmap, length and positional filters."""
        (left_size, left_remaining, left_bits), (
            right_size,
            right_remaining,
            right_bits,
        ) = (
            [col(f"{side}.{name}").cast("long") for name in ("size", "rest", "bits")]
            for side in (left, right)
        )
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        max_scaled_diff = (left_size + right_size) * (denominator - numerator)
        # ``bits`` alone is a weaker filter than the full bitmap, but prunes nearly every pair at half the cost.
        return (
            (
                bit_count(left_bits.bitwiseXOR(right_bits)) * (denominator + numerator)
                <= max_scaled_diff
            )
            & (
                least(left_size, right_size) * denominator
                >= greatest(left_size, right_size) * numerator
            )
            & (
                least(left_remaining, right_remaining) * (denominator + numerator)
                >= (left_size + right_size) * numerator
            )
            & (
                _symmetric_difference_lower_bound(left, right)
                * (denominator + numerator)
                <= max_scaled_diff
            )
        )

    def _is_candidate(self) -> Column:
        """Return whether the ``later`` posting's line may be a near duplicate of the ``earlier`` posting's line."""
        return self._may_match("later", "earlier") & expr("earlier.place < later.place")

    def _crowded(self, sketches: DataFrame) -> DataFrame:
        """Return the hot tokens (too many postings for one task) and the number of ``tiles`` to split each into.

        Tiles are salt buckets. Their count is a power of two, so tokens with similar posting lists can be split alike.
        """
        min_level = min(
            int(_LEVELS_PER_DOUBLING * math.log2(self.max_postings)), _TOP_LEVEL
        )
        tokens = sketches.select(explode("prefix").alias("token"))
        counts = (
            tokens.filter(col("token") >= min_level << _HASH_BITS)
            .groupBy("token")
            .count()
        )
        num_tiles = F.pow(2.0, ceil(log2(col("count") / self.max_postings))).cast("int")
        return materialize(
            counts.select("token", num_tiles.alias("tiles")).filter("tiles > 1"),
            release_shuffles=True,
        )

    def _is_indexed(self) -> Column:
        """Return whether a posting is early enough in the prefix to match a line at least as long. About half are."""
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        return col("rest").cast("long") * (denominator + numerator) >= col("size").cast(
            "long"
        ) * (2 * numerator)

    def _screen(self, sketches: DataFrame, hot_tokens: DataFrame) -> DataFrame:
        """Return the ``serial`` of each line that may match another, using semi-joins to avoid enumerating pairs.

        In a candidate pair, the shorter line's posting is always indexed. All postings therefore probe only the
        indexed ones, and the few non-indexed postings that found a candidate are then probed in the reverse direction.

        ``partnered`` is a bitmask of the positions, modulo 64, at which the line has a candidate match or a hot token.
        ``lead`` is the first such position.
        """
        postings = _build_postings(sketches, hot_tokens)
        cold_postings, hot_postings = (
            postings.filter(f"tiles {condition}").select(
                "token", "serial", *_SKETCH_COLUMNS
            )
            for condition in ("= 1", "> 1")
        )
        join_condition = expr("one.token = other.token") & self._may_match(
            "one", "other"
        )
        join_condition &= expr("one.serial != other.serial")

        def semi_join(left: DataFrame, right: DataFrame, hint: str) -> DataFrame:
            return left.alias("one").join(
                right.alias("other").hint(hint), join_condition, "left_semi"
            )

        shard_matches = []
        for shard in range(_SCREEN_SHARES):
            partitioned = cold_postings.filter(
                col("token") % _SCREEN_SHARES == shard
            ).repartition("token")
            # The generator blocks filter and join pushdown below this shuffle, so both sides can reuse it.
            shard_postings = partitioned.withColumn("rest", evaluate_once(col("rest")))
            indexed = shard_postings.filter(self._is_indexed())
            shard_matches.append(
                materialize(
                    semi_join(shard_postings, indexed, "merge"),
                    dictionaries=False,
                    release_shuffles=True,
                )
            )
        matches = reduce(DataFrame.union, shard_matches)
        unindexed_matches = matches.filter(~self._is_indexed())
        hint = "broadcast" if fits_broadcast(unindexed_matches) else "merge"
        reverse_matches = semi_join(
            cold_postings.filter(self._is_indexed()), unindexed_matches, hint
        )
        position = col("size") - col("rest")
        aggregates = bit_or(_bit_mask(position)).alias("partnered"), F.min(
            position
        ).alias("lead")
        return materialize(
            matches.union(reverse_matches)
            .union(hot_postings)
            .groupBy("serial")
            .agg(*aggregates),
            release_shuffles=True,
        )

    def _near_copies(
        self, candidates: DataFrame, hot_tokens: DataFrame, texts: DataFrame
    ) -> list[DataFrame]:
        """Return DataFrames of the ``candidates`` that are near duplicates of an earlier line.

        One match is enough to resolve a line. In each round, a line considers the first and the preceding unresolved
        line in the tiles of its lead token and hot tokens, and verifies the most likely match. Rounds continue while
        they resolve at least a quarter of the hot postings, which handles large near-duplicate clusters in linear
        time. Only the lines still unresolved are then compared with all earlier postings of their tokens.
        """
        posting = struct("place", "serial", *_SKETCH_COLUMNS)
        tile_id = pmod(xxhash64("serial", "token"), "tiles")
        tile_window = Window.partitionBy("token", tile_id).orderBy("place")
        best_candidate = min_by(
            "earlier.serial", _symmetric_difference_lower_bound("later", "earlier")
        ).alias("witness")

        resolved = []
        unresolved = candidates
        hot_count = _build_postings(candidates, hot_tokens).filter("tiles > 1").count()
        while True:
            neighbors = array(
                first("later").over(tile_window), lag("later").over(tile_window)
            )
            probe_postings = _build_postings(unresolved, hot_tokens).filter(
                "tiles > 1 OR position = lead"
            )
            with_neighbors = probe_postings.withColumn("later", posting).select(
                "later", neighbors.alias("seen")
            )
            pairs = with_neighbors.select(
                "later", explode("seen").alias("earlier")
            ).filter(self._is_candidate())
            resolved.append(
                self._verified(pairs.groupBy("later.serial").agg(best_candidate), texts)
            )
            unresolved = materialize(
                lookup(
                    unresolved, resolved[-1].drop("place"), ["serial"], how="left_anti"
                )
            )
            prev_hot_count = hot_count
            hot_count = (
                _build_postings(unresolved, hot_tokens).filter("tiles > 1").count()
            )
            if hot_count <= self.max_postings or 4 * hot_count > 3 * prev_hot_count:
                break
        return [
            *resolved,
            self._searched(
                self._circles(unresolved, candidates, hot_tokens), candidates, texts
            ),
        ]

    def _circles(
        self, unresolved: DataFrame, candidates: DataFrame, hot_tokens: DataFrame
    ) -> DataFrame:
        """Group each unresolved line (``is_later``) into blocks with all its candidates, without enumerating pairs.

        A tile's postings with a candidate match use the longest line among them as their blocking key, ``circle``.
        Lines sharing many ``tokens`` then fall into a few blocks instead of being shuffled and compared once per token.
        """
        # Pack token and tile into one long, since Spark sorts much faster on a single numeric key.
        first_tile = shiftleft(col("token").cast("long"), 32)
        all_tiles = explode(sequence(first_tile, first_tile + col("tiles") - 1))
        assigned_tile = first_tile + pmod(xxhash64("serial"), "tiles")
        later, earlier = (
            _build_candidate_postings(lines, hot_tokens)
            .select(tile.alias("tile"), "token", "place", "serial", *_SKETCH_COLUMNS)
            .alias(name)
            for name, lines, tile in (
                ("later", unresolved, all_tiles),
                ("earlier", candidates, assigned_tile),
            )
        )
        join_condition = expr("later.tile = earlier.tile") & self._is_candidate()
        later_matches = later.join(
            earlier.hint("merge"), join_condition, "left_semi"
        ).withColumn("is_later", lit(True))
        later_matches = materialize(later_matches, release_shuffles=True)
        hinted_later = later_matches.alias("later").hint(
            "broadcast" if fits_broadcast(later_matches) else "merge"
        )
        earlier_matches = earlier.join(
            hinted_later, join_condition, "left_semi"
        ).withColumn("is_later", lit(False))
        longest_line = F.max(struct("size", "serial")).over(Window.partitionBy("tile"))
        members = (
            later_matches.union(earlier_matches)
            .withColumn("circle", longest_line["serial"])
            .groupBy("circle", "is_later", "serial")
        )
        blocks = members.agg(
            collect_set("token").alias("tokens"), F.max("rest").alias("rest")
        )
        return materialize(blocks, release_shuffles=True, settings=_JOIN_SPILL_CONF)

    def _searched(
        self, blocks: DataFrame, candidates: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return ``serial`` and ``place`` for each unresolved line matched in its blocks, stopping at its first match."""
        lines = candidates.join(blocks, "serial", "left_semi").join(
            texts.drop("place"), "serial"
        )
        members = materialize(
            blocks.join(lines, "serial"), dictionaries=False, release_shuffles=True
        )
        with_words = members.withColumn("words", _words(col("text"))).drop("text")
        later = with_words.filter("is_later").alias("later")
        earlier = with_words.filter("NOT is_later").alias("earlier")
        join_condition = (
            expr("later.circle = earlier.circle")
            & self._is_candidate()
            & arrays_overlap("later.tokens", "earlier.tokens")
            & self._has_close_prefix()
            & self._is_similar(col("later.words"), col("earlier.words"))
        )
        matches = (
            later.join(earlier.hint("merge"), join_condition, "left_semi")
            .select("serial", "place")
            .distinct()
        )
        return materialize(matches, release_shuffles=True, settings=_JOIN_SPILL_CONF)

    def _has_close_prefix(self) -> Column:
        """Return whether the ``later`` and ``earlier`` prefixes are within the difference allowed for the full lines.

        Up to the smaller of their last tokens, both prefixes contain every token of their lines. Each token in that
        range found in only one prefix represents at least one word unique to that line.
        """
        later_prefix = col("later.prefix")
        earlier_prefix = col("earlier.prefix")
        cutoff = least(element_at(later_prefix, -1), element_at(earlier_prefix, -1))
        symmetric_diff = F.filter(
            concat(
                array_except(later_prefix, earlier_prefix),
                array_except(earlier_prefix, later_prefix),
            ),
            lambda token: token <= cutoff,
        )
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        max_scaled_diff = (col("later.size").cast("long") + col("earlier.size")) * (
            denominator - numerator
        )
        return (
            size(symmetric_diff).cast("long") * (denominator + numerator)
            <= max_scaled_diff
        )

    def _is_similar(self, left_words: Column, right_words: Column) -> Column:
        overlap = size(array_intersect(left_words, right_words)).cast("long")
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        return (
            overlap * (denominator + numerator)
            >= (size(left_words) + size(right_words)).cast("long") * numerator
        )

    def _verified(self, candidate_pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``serial`` and ``place`` for each candidate that meets the threshold against its ``witness`` line."""
        witness_texts = texts.select(
            col("serial").alias("witness"), col("text").alias("witness_text")
        )
        pairs = salted_join(
            materialize(candidate_pairs, release_shuffles=True),
            witness_texts,
            ["witness"],
            "serial",
        )
        word_sets = array(_words(col("text")), _words(col("witness_text")))
        matches = pairs.join(texts, "serial").filter(
            let(word_sets, lambda pair: self._is_similar(pair[0], pair[1]))
        )
        return materialize(matches.select("serial", "place"), release_shuffles=True)


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    return lines.select(struct("document", "line").alias("place"), "text")


def _words(line: Column) -> Column:
    return array_except(_split_words(line), array(lit("")))


def _split_words(line: Column) -> Column:
    """Split a line into lower-cased words, possibly with empty strings. Space-only splitting is the fast path."""
    has_other_whitespace = reduce(
        or_, [contains(line.cast("binary"), lit(char.encode())) for char in "\t\v\f\r"]
    )
    return when(has_other_whitespace, split(lower(line), WHITESPACE_PATTERN)).otherwise(
        split(lower(line), " ")
    )


def _bit_mask(bit_index: Column) -> Column:
    """Return a mask with only bit ``bit_index`` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _symmetric_difference_lower_bound(left: str, right: str) -> Column:
    """Return a lower bound on the number of words in only one of two lines: the Hamming distance of their bitmaps.

    Each word flips one of 128 bits. ``more_bits`` is one half of the bitmap, and ``bits`` is the XOR of both halves.
    """
    folded_diff, half_diff = (
        col(f"{left}.{name}").bitwiseXOR(col(f"{right}.{name}"))
        for name in ("bits", "more_bits")
    )
    return bit_count(half_diff) + bit_count(folded_diff.bitwiseXOR(half_diff))


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Compute each line's unique id (``serial``), 128-bit digest, distinct word count, word ``hashes`` and bitmap.

    Spark interprets a lambda for every element, but generates code for casts, sorts and slices of whole arrays. Those
    operations therefore split the hashes between the two bitmap halves, so one small lambda visits each hash once.
    """

    def flip_bit(bits: Column, word_hash: Column) -> Column:
        return bits.bitwiseXOR(_bit_mask(word_hash))

    hashes = transform(
        _words(col("text")),
        lambda word: shiftrightunsigned(F.hash(word), 32 - _HASH_BITS),
    )
    digests = [xxhash64(lit(name), "text").alias(name) for name in _DIGEST_COLUMNS]
    pivot = lit(1 << (_HASH_BITS - 1))
    empty_bitmap = lit(0).cast("long")
    sorted_hashes = sort_array(concat(hashes, array(pivot))).alias("in_order")
    hashed = lines.select("place", *digests, sorted_hashes).withColumn(
        "size", size("in_order") - 1
    )
    pivot_position = array_position("in_order", pivot).cast("int")
    halves = {
        "low": F.slice("in_order", 1, pivot_position - 1),
        "high": F.slice("in_order", pivot_position + 1, col("size")),
    }
    with_halves = hashed.withColumns(halves).withColumn(
        "more_bits", aggregate("high", empty_bitmap, flip_bit)
    )
    return with_halves.select(
        "place",
        monotonically_increasing_id().alias("serial"),
        *_DIGEST_COLUMNS,
        "size",
        concat("low", "high").alias("hashes"),
        aggregate("low", col("more_bits"), flip_bit).alias("bits"),
        "more_bits",
    )


def _build_postings(sketches: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Return one row per ``token`` in each line's prefix, with that token's number of ``tiles``."""
    exploded = sketches.select(
        "*", posexplode("prefix").alias("position", "token")
    ).drop("prefix")
    postings = lookup(exploded, hot_tokens, ["token"], spread="serial", how="left")
    # Only ``tiles`` can be null, but filling the other columns marks them non-nullable, which speeds up comparisons.
    return postings.withColumn("rest", col("size") - col("position")).fillna(
        1, ["tiles", "serial", *_SKETCH_COLUMNS]
    )


def _build_candidate_postings(
    candidates: DataFrame, hot_tokens: DataFrame
) -> DataFrame:
    """Return the postings of candidate lines, excluding those that screening found to have no possible match."""
    return _build_postings(candidates, hot_tokens).filter(
        col("partnered").bitwiseAND(_bit_mask(col("position"))) != 0
    )
