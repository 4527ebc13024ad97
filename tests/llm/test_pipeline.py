"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import make_documents_df
from tickwarden.llm import queries
from tickwarden.llm.stages import keep_known_languages, run_stages

# Synthetic test data.
FIRST_LINE = "the old keeper walked along the shore and counted the boats"
SECOND_LINE = "another story tells of the mountain where the river begins"
THIRD_LINE = "these are the notes that the teacher left on the table"
FOOTER = "thanks for reading this"


def test_each_stage_produces_expected_output(spark, ids_of):
    docs = [
        (1, f"{FIRST_LINE}\n{FOOTER}", "en", "a"),
        (2, f"{SECOND_LINE}\n{FOOTER} page", None, None),
        (3, THIRD_LINE, "en", None),
        (3, THIRD_LINE, "en", None),
        (4, THIRD_LINE.replace(" that ", "\nthat "), "en", None),
        (5, FIRST_LINE, "en", "a"),
        (6, "1234 5678", "en", "a"),
        (7, "совсем другое письмо", None, "a"),
        (8, None, "en", "a"),
        (9, "", None, None),
    ]
    input_df = make_documents_df(spark, docs, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    results, current_df = {}, input_df
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = run_stages([(name, stage)], current_df, "")
        results[name] = current_df.orderBy("doc_id").collect()

    doc_ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in results.items()
    }
    assert doc_ids_by_stage["language_id"] == [1, 2, 3, 3, 4, 5] and doc_ids_by_stage[
        "line_dedup"
    ] == [1, 2, 3, 3, 4]
    assert (results["line_dedup"][1].text, results["line_dedup"][1].n_chars) == (
        SECOND_LINE,
        len(SECOND_LINE),
    )
    assert doc_ids_by_stage["simhash_near_dedup"] == [1, 2, 3]
    # Of 36 words, the target is 26 for source a (which has 15 per epoch) and 10 for the null source.
    assert doc_ids_by_stage["source_mixing"] in ([1, 1, 2], [1, 1, 3])
    expected_lengths = Counter(
        (row.doc_id, len(ids_of(row.text))) for row in results["source_mixing"]
    )
    assert (
        Counter((row.doc_id, row.length) for row in results["best_fit_packing"])
        == expected_lengths
    )


def test_pipeline_handles_empty_corpus(spark):
    assert (
        run_stages(corpus_pipeline.STAGES, make_documents_df(spark, []), "").count()
        == 0
    )


def test_language_filter_retains_nearly_all_sample_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    assert (
        keep_known_languages(spark, docs_df, medium_dir).count()
        >= 0.995 * docs_df.count()
    )


def test_pipeline_packs_sequences_near_capacity(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    token_counts = (
        packed_df.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).toPandas()
    )
    assert (
        token_counts.tokens.max() == 4096
        and len(token_counts) <= token_counts.tokens.sum() / 4096 + 2
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.token_files, queries.ngram_scores]
)
def test_queries_return_one_row_per_document(spark, small_dir, query):
    expected = (
        queries.read_table(spark, small_dir, "documents").select("doc_id").collect()
    )
    assert sorted(query(spark, small_dir).select("doc_id").collect()) == sorted(
        expected
    )
