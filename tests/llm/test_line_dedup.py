"""Tests for line deduplication against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, lit

from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    generate_messy_documents,
    split_words,
)
from tickwarden.llm.line_dedup import LineDedup, _hash_lines
from tickwarden.sources.scratch import materialize


def brute_force_line_dedup(docs, threshold):
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed = (text or "").split("\n"), []
        for line_index, line in enumerate(lines):
            if words := frozenset(split_words(line.lower())):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen
                ):
                    removed.append(line_index)
                seen.add(words)
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results.append((doc_id, text and deduped_text, removed))
    return results


def generate_near_duplicate_docs(rng):
    """Generate documents whose lines mostly come from a few templates, with words dropped, added or replaced."""
    templates = [
        generate_text(rng, num_words, 300).split()
        for num_words in (1, 4, 5, 9, 10, 10, 10, 25, 60, 400)
    ]

    def generate_line():
        if rng.random() < 0.2:
            return generate_text(rng, rng.randrange(12), 40)
        words = rng.choice(templates)
        max_edits = rng.randrange(len(words) // 6 + 2)
        sampled_words = rng.sample(words, len(words) - rng.randint(0, max_edits))
        return " ".join(
            sampled_words
            + [f"W{rng.randrange(400)}" for _ in range(rng.randint(0, max_edits))]
        )

    return [
        (1000 + i, "\n".join(generate_line() for _ in range(6))) for i in range(150)
    ]


@pytest.mark.parametrize(
    ("session", "threshold", "rarity_slots", "max_postings"),
    [
        ("spark", "0.8", 4096, 512),
        ("shuffling", "0.8", 64, 8),
        ("spark", "0.5", 1, 30),
        ("spark", "1", 4096, 512),
    ],
)
def test_removed_lines_match_brute_force(
    request, session, threshold, rarity_slots, max_postings
):
    docs = generate_messy_documents(20) + generate_near_duplicate_docs(random.Random(3))
    input_df = make_documents_df(request.getfixturevalue(session), docs).select(
        "doc_id", "text"
    )
    result_df = LineDedup(float(threshold), rarity_slots, max_postings).apply(input_df)
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        docs, Fraction(threshold)
    )


def test_handles_threshold_boundaries_chained_matches_and_edge_cases(spark):
    docs = [
        (None, "a b c d"),
        (1, "A b c d e\n\n\na b c d e f\nz\n"),
        (2, "a b c x\nown line"),
        (2, "a b c x\nown line"),
        (3, "z"),
        (4, None),
    ]
    input_df = make_documents_df(spark, docs, clashing=True).withColumn(
        "removed_lines", lit("stale")
    )
    result_df = LineDedup(rarity_slots=64).apply(input_df)
    assert result_df.columns == input_df.columns
    assert Counter(
        (row.doc_id, row.text, tuple(row.removed_lines), row.removed)
        for row in result_df.collect()
    ) == {
        (None, "a b c d", (), "extra"): 1,
        (1, "\n\nz\n", (0, 3), "extra"): 1,
        (2, "a b c x\nown line", (), "extra"): 2,
        (3, "", (0,), "extra"): 1,
        (4, None, (), "extra"): 1,
    }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert LineDedup(rarity_slots=64).apply(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        LineDedup(0)


def test_dissimilar_long_lines_are_pruned_before_verification(spark, monkeypatch):
    # Synthetic lines long enough to saturate the bitmap. They share a few words; the last nearly duplicates the first.
    rng = random.Random(5)
    docs = [
        (doc_id, " ".join(f"w{word}" for word in rng.sample(range(6000), 600)))
        for doc_id in range(80)
    ]
    docs.append((80, docs[0][1].replace(" ", "\t\v\f\r", 9) + " more"))
    candidate_counts = []
    original_verified = LineDedup._verified

    def count_and_verify(self, candidates, texts):
        candidate_counts.append(candidates.count())
        return original_verified(self, candidates, texts)

    monkeypatch.setattr(LineDedup, "_verified", count_and_verify)
    result_df = LineDedup(rarity_slots=64).apply(
        make_documents_df(spark, docs).select("doc_id", "text")
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        docs, Fraction("0.8")
    )
    assert sum(candidate_counts) <= 2 * len(docs)


def test_releases_shuffles_after_each_postings_batch(spark, monkeypatch):
    # Synthetic sketches of 40 lines in 20 pairs, each sharing a token unique to that pair.
    columns = (
        "id AS serial",
        "1 AS size",
        "0L AS bits",
        "0L AS more_bits",
        "array(int(id div 2)) AS prefix",
    )
    sketches_df = spark.range(40).selectExpr(*columns)
    hot_tokens_df = spark.range(0).selectExpr("0 AS token", "2 AS tiles")
    calls = []

    def materialize_and_record(df, **options):
        materialized_df = materialize(df, **options)
        calls.append((materialized_df.count(), options["release_shuffles"]))
        return materialized_df

    monkeypatch.setattr("tickwarden.llm.line_dedup.materialize", materialize_and_record)
    LineDedup()._screen(sketches_df, hot_tokens_df)
    assert calls == [(20, True), (20, True), (40, True)]


def test_large_group_just_below_threshold_avoids_pair_explosion(spark, monkeypatch):
    # Synthetic variants of one line. Each has three of its 40 words replaced, so most pairs just miss the threshold.
    rng = random.Random(7)
    variants = [
        [f"w{word}" for word in rng.sample(range(40), 37)]
        + [f"{prefix}{n}" for prefix in "xyz"]
        for n in range(600)
    ]
    docs = list(enumerate(map(" ".join, variants)))
    row_counts = []

    def materialize_and_record(df, **options):
        materialized_df = materialize(df, **options)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tickwarden.llm.line_dedup.materialize", materialize_and_record)
    result_df = LineDedup(rarity_slots=4096).apply(
        make_documents_df(spark, docs).select("doc_id", "text")
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        docs, Fraction("0.8")
    )
    assert max(row_counts) <= 6 * len(docs)


def test_unresolved_line_search_prunes_dissimilar_long_lines_without_comparing_words(
    spark, monkeypatch
):
    # Synthetic lines that saturate the bitmap. The stubs resolve no line early and make every word comparison match.
    rng = random.Random(5)
    docs = [
        (doc_id, " ".join(f"w{word}" for word in rng.sample(range(6000), 600)))
        for doc_id in range(80)
    ]
    docs.append((80, docs[0][1] + " more"))
    monkeypatch.setattr(
        LineDedup,
        "_verified",
        lambda self, candidates, texts: texts.drop("text").limit(0),
    )
    monkeypatch.setattr(
        LineDedup, "_is_similar", lambda self, words, other_words: lit(True)
    )
    result_df = LineDedup(rarity_slots=64).apply(
        make_documents_df(spark, docs).select("doc_id", "text")
    )
    assert [row.doc_id for row in result_df.collect() if row.removed_lines] == [80]


def test_word_counting_coalesces_to_default_parallelism(spark, monkeypatch, capsys):
    def explain_and_materialize(df, **options):
        df.explain()
        return materialize(df, **options)

    monkeypatch.setattr(
        "tickwarden.llm.line_dedup.materialize", explain_and_materialize
    )
    hashed_df = spark.range(63, numPartitions=63).selectExpr("array(1) AS hashes")
    assert LineDedup(rarity_slots=3)._rarity_levels(hashed_df).first().levels == [
        0,
        12 << 25,
        0,
    ]
    assert (
        f"Coalesce {spark.sparkContext.defaultParallelism}" in capsys.readouterr().out
    )


def test_hash_lines_flips_one_bit_per_distinct_word_without_rlike(spark, capsys):
    texts = [
        "",
        " ",
        "a",
        "A a\tb\vc\fd\re  é É",
        " ".join(f"w{word}" for word in range(300)),
    ]
    hashed_df = _hash_lines(
        make_documents_df(spark, list(enumerate(texts))).selectExpr(
            "doc_id AS place", "text"
        )
    )
    for row in hashed_df.collect():
        assert (
            row.size
            == len(row.hashes)
            == len(set(split_words(texts[row.place].lower())))
        )
        for bitmap, min_hash in ((row.bits, 0), (row.more_bits, 1 << 24)):
            flips = Counter(
                word_hash % 64 for word_hash in row.hashes if word_hash >= min_hash
            )
            assert [bitmap >> bit & 1 for bit in range(64)] == [
                flips[bit] % 2 for bit in range(64)
            ]
    hashed_df.explain()
    assert "RLIKE" not in capsys.readouterr().out


def test_prefilter_flags_both_lines_when_only_shorter_is_indexed(either):
    # Synthetic sketches. Token 7 is just early enough in line 1's prefix to match the shorter line 2.
    # Token 9 is too late in the prefixes of both lines 3 and 4.
    rows = [
        (1, 10, [1, 2, 7]),
        (2, 8, [7, 8]),
        (3, 10, [3, 4, 9]),
        (4, 10, [5, 6, 9]),
        (5, 10, [10, 11, 12]),
    ]
    sketches_df = either.createDataFrame(
        rows, "serial long, size int, prefix array<int>"
    )
    hot_tokens_df = either.createDataFrame([(11, 2), (12, 2)], "token int, tiles int")
    flags_df = LineDedup()._screen(
        sketches_df.selectExpr("*", "0L AS bits", "0L AS more_bits"), hot_tokens_df
    )
    assert sorted(map(tuple, flags_df.collect())) == [
        (1, 0b100, 2),
        (2, 0b1, 0),
        (5, 0b110, 1),
    ]


def test_full_and_indexed_postings_reuse_one_shuffle(spark, monkeypatch, capsys):
    # Synthetic sketches of 40 lines in 20 pairs, each sharing a token unique to that pair.
    columns = (
        "id AS serial",
        "int(id div 2) + 1 AS size",
        "id AS bits",
        "id AS more_bits",
    )
    sketches_df = materialize(
        spark.range(40).selectExpr(*columns, "array(int(id div 2)) AS prefix")
    )

    def explain_and_materialize(df, **options):
        df.collect()
        df.explain()
        return materialize(df, **options)

    monkeypatch.setattr(
        "tickwarden.llm.line_dedup.materialize", explain_and_materialize
    )
    LineDedup()._screen(
        sketches_df, spark.range(0).selectExpr("0 AS token", "2 AS tiles")
    )
    assert (
        len(
            re.findall(
                r"ReusedExchange .*\(token#.*REPARTITION_BY_COL",
                capsys.readouterr().out,
            )
        )
        == 2
    )


def test_hashes_and_prefixes_use_two_level_parquet_lists(spark, monkeypatch):
    column_paths = set()

    def materialize_and_record(df, **options):
        materialized_df = materialize(df, **options)
        column_paths.update(
            column.path
            for column in pq.read_metadata(materialized_df.inputFiles()[0]).schema
        )
        return materialized_df

    monkeypatch.setattr("tickwarden.llm.line_dedup.materialize", materialize_and_record)
    LineDedup(rarity_slots=64)._copies_and_sketches(
        make_documents_df(spark, [(1, "a b")]).selectExpr("doc_id AS place", "text")
    )
    assert {"hashes.array", "prefix.array"} <= column_paths


def test_words_with_colliding_hashes_remain_distinct(spark):
    # Generate enough synthetic words to cause collisions in the short hash.
    words_df = spark.range(30_000).selectExpr(
        "concat('w', id) AS place", "concat('w', id) AS text"
    )
    collisions_df = (
        _hash_lines(words_df)
        .groupBy("hashes")
        .agg(collect_list("place").alias("words"))
        .filter("size(words) = 2")
    )
    word_a, word_b = collisions_df.first().words
    docs = list(
        enumerate(
            [word_a, word_b, f"{word_a} {word_b} a b c", f"{word_a} {word_b} a b"]
        )
    )
    result_df = LineDedup(rarity_slots=64).apply(
        make_documents_df(spark, docs).select("doc_id", "text")
    )
    assert [row.doc_id for row in result_df.collect() if row.removed_lines] == [3]
