"""Tests that source mixing meets its targets as closely as a full sort by hash would."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpora import make_documents_df, generate_messy_documents, split_words
from tickwarden.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    resample_rows,
    plan_mix,
)


def reference_targets(totals, weights, budget):
    """Compute per-source targets by repeatedly redistributing the excess from capped sources."""
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        remaining = budget * sum(totals.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * totals[source]
                for source in uncapped
                if targets[source] > 3 * totals[source]
            }
        ):
            return capped | targets
        capped |= newly_capped
    return capped


def test_targets_and_sampled_rows_match_full_sort(either):
    rng = random.Random(1)
    sources = (
        ["hot"] * 30_000
        + ["B"] * 5
        + ["a"] * 900
        + ["é"] * 3000
        + ["😀"] * 200
        + ["￮"] * 4000
        + [None] * 2500
    )
    rows = [
        (doc_id, source, rng.choice([0, 1, 5, 40, 300]))
        for doc_id, source in enumerate(sources)
    ]
    sizes_df = either.createDataFrame(
        [*rows, (-1, "wordless", 0)], "doc_id long, source string, size long"
    )
    plan = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)), budgets=(0.3, 1.0, 5.0)
    )
    weights = dict(
        zip(["B", "a", "hot", "wordless", "é", "￮", "😀", None], (5, 2, 1) * 3)
    )
    sampling_hash = shiftrightunsigned(xxhash64("doc_id", lit(0).cast("long")), 4)

    previous_repeats = {}
    for budget in (0.3, 1.0, 5.0):
        rows_by_source = defaultdict(list)
        for row in apply_mix(sizes_df, plan, budget).orderBy(sampling_hash).collect():
            rows_by_source[row.source].append(row)
            assert previous_repeats.get(row.doc_id, 0) <= row.repeats <= 3
            previous_repeats[row.doc_id] = row.repeats
        totals = {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
        for source, target in reference_targets(totals, weights, budget).items():
            source_rows = rows_by_source[source]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                totals[source],
                pytest.approx(target),
            )
            counts = [row.repeats for row in source_rows]
            assert (
                counts == sorted(counts, reverse=True) and counts[0] - counts[-1] <= 1
            )
            assert (
                abs(sum(row.size * row.repeats for row in source_rows) - target)
                <= 150.5
            )


def test_resampling_repeats_whole_rows_and_drops_unweighted_sources(spark):
    docs = [
        (doc_id, text, None, ["a", None, "b"][doc_id % 3])
        for doc_id, text in generate_messy_documents()[:-1]
    ]
    docs += [(None, "no id", None, "a"), docs[1]]
    input_df = make_documents_df(spark, docs, clashing=True).withColumn(
        "repeats", lit("mine")
    )
    sizes_df = compute_document_sizes(input_df)
    assert Counter(map(tuple, sizes_df.collect())) == Counter(
        (doc[0], doc[3], len(split_words(doc[1]))) for doc in docs
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("unknown", 9.0)], "source string, weight double"
    )
    mixed_df = resample_rows(input_df, plan_mix(sizes_df, weights_df))
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(split_words(row.text))
    target_words = sum(len(split_words(doc[1])) for doc in docs) / 2
    assert word_counts == {
        "a": pytest.approx(target_words, abs=200),
        None: pytest.approx(target_words, abs=200),
    }
    assert (
        mixed_df.columns == input_df.columns
        and mixed_df.distinct().exceptAll(input_df).isEmpty()
    )


@pytest.mark.parametrize("docs", [[], [(1, None, None, None), (2, " ", None, "a")]])
def test_corpus_without_words_produces_empty_mix(spark, docs):
    sizes_df = compute_document_sizes(make_documents_df(spark, docs))
    mixed_df = apply_mix(
        sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)))
    )
    assert [(row.target, row.repeats) for row in mixed_df.collect()] == [
        (0.0, 0)
    ] * len(docs)
