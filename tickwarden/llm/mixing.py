"""Mix sources to target weights using deterministic hash-based sampling.

Each source is included in as many full passes as its target allows. The remainder is filled with the documents whose
hash is below the source's threshold. The threshold is found from histograms of word counts per hash bucket, refining
only the bucket in which the budget runs out, so documents are never sorted. Hashes do not depend on the budget, so
the mix for a smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickwarden.llm.columns import WORD_PATTERN
from tickwarden.operators.joins import lookup
from tickwarden.operators.ranges import with_prefix_sums
from tickwarden.sources.scratch import materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts by code point, nulls last."""
    return struct(
        col("source").isNull().alias("is_null"), col("source").alias("source")
    )


def _sample_hash(seed: int | Column) -> Column:
    return shiftrightunsigned(
        xxhash64("doc_id", lit(seed).cast("long")), 64 - _SAMPLE_HASH_BITS
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and word count (``size``). Null text has size 0."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    ranked = with_prefix_sums(
        materialize(sizes.select("source").distinct()), _source_key(), rank=lit(1)
    )
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-source sampling plan for one or more budgets.

    Each source gets a share of the budget proportional to its weight, capped at ``max_repeats`` times its own size;
    the excess is redistributed by weight. The sampled word count is within half a document of the target, where rows
    with the same ``doc_id`` (including null) count as one document.

    Args:
        sizes: The result of ``compute_document_sizes``.
        weights: ``source`` and ``weight`` columns. Null is treated as a regular source. Weights for the same source
            are summed, and sources with no positive weight or no words are excluded from the mix.
        budgets: The size of each mix, as a fraction of the total word count.

    Returns:
        A materialized DataFrame with one row per ``budget`` and ``source``, containing ``source_size``, ``target``
        and the sampling parameters used by ``apply_mix``.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs budgets that are not negative, and at least one repeat"
        )
    hashed_docs = sizes.select(
        _source_key().alias("key"), _sample_hash(seed).alias("draw"), "size"
    )
    source_sizes = hashed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").withColumn("weight", weight)
    )

    target_words = "CAST(round(target) AS bigint)"
    divisor = "greatest(source_size, 1)"
    quotas = _allocate_targets(
        sources, sorted({float(budget) for budget in budgets}), max_repeats
    ).withColumns(
        {
            "passes": expr(f"{target_words} div {divisor}"),
            "rest": expr(f"{target_words} % {divisor}"),
        }
    )
    thresholds = _compute_sampling_thresholds(
        hashed_docs.filter("size > 0"), quotas.filter("rest > 0")
    )
    return materialize(
        quotas.join(thresholds, ["key", "budget"], "left").select(
            "budget",
            "key.source",
            "source_size",
            "target",
            "passes",
            coalesce("threshold", lit(0)).alias("threshold"),
            lit(seed).alias("seed"),
        )
    )


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Add ``budget`` and ``target`` by water-filling: each target is weight times a common level, up to the source's cap.

    Sources saturate in order of cap per weight. Assuming that all sources before a given one are saturated never
    overestimates the level, and the correct assumption gives it exactly, so the true level is the maximum estimate.
    """
    cap = col("source_size").cast("double") * max_repeats
    weight = col("weight")
    sort_key = struct((-cap / weight).alias("limit_per_weight"), "key")
    cumulative = with_prefix_sums(
        sources.filter(weight > 0), sort_key, later_limit=cap, later_weight=weight
    )
    total_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, cap))
    ).collect()[0]

    def compute_level(budget: float) -> Column:
        remaining_words = (
            budget * (total_words or 0)
            - (total_capacity or 0)
            + col("later_limit")
            + cap
        )
        return coalesce(
            F.max(remaining_words / (col("later_weight") + weight)), lit(0.0)
        )

    levels = cumulative.agg(array(*map(compute_level, budgets))).collect()[0][0]
    budget_levels = explode(map_from_arrays(lit(budgets), lit(levels))).alias(
        "budget", "level"
    )
    return sources.select("*", budget_levels).withColumn(
        "target", least(cap, col("level") * weight)
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, quotas: DataFrame
) -> DataFrame:
    """For each ``key`` and ``budget``, find the hash ``threshold`` whose sampled word count is closest to ``rest``."""
    boundary = quotas.select(
        "key", "budget", "rest", lit(0).cast("long").alias("prefix")
    )
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = hashed_docs.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            lookup(
                prefixed,
                boundary.select("key", "budget", "rest", "prefix"),
                ["key", "prefix"],
                spread="draw",
            )
            .groupBy("key", "budget", "rest", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
        )
        remaining_quotas = histogram.withColumn(
            "rest", col("rest") - F.sum("words").over(bucket_window) + col("words")
        )
        boundary = materialize(
            remaining_quotas.filter("rest >= 0 AND rest < words").withColumnRenamed(
                "bucket", "prefix"
            )
        )
        if boundary.filter("least < greatest").isEmpty():
            break
    return boundary.select(
        "key", "budget", expr("least + IF(2 * rest > words, 1, 0)").alias("threshold")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, the number of times the row appears in the mix for ``budget``.

    ``docs`` must have ``doc_id`` and ``source``. All rows and columns are preserved, except that the new columns
    replace any with the same name. ``repeats`` is 0 if the row's source or the budget is not in the plan.
    """
    budget_plan = (
        plan.filter(col("budget") == budget)
        .withColumn("key", _source_key())
        .drop("source")
    )
    base_docs = docs.drop("source_size", "target", "repeats")
    keyed_docs = base_docs.select(
        struct("*").alias("given"), "doc_id", _source_key().alias("key")
    )
    repeats = col("passes") + (_sample_hash(col("seed")) < col("threshold")).cast("int")
    return lookup(keyed_docs, budget_plan, ["key"], spread="doc_id", how="left").select(
        "given.*",
        "source_size",
        "target",
        coalesce(repeats, lit(0)).cast("int").alias("repeats"),
    )


def resample_rows(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return the resampled dataset: each row of ``docs``, unchanged, repeated as many times as the plan specifies."""
    with_repeats = apply_mix(
        docs.select(struct("*").alias("whole"), "doc_id", "source"), plan, budget
    )
    return with_repeats.select(
        "whole", explode(array_repeat(lit(0), col("repeats")))
    ).select("whole.*")
