"""Tests that syncmer anchors match their definition, are context-independent and locate shared passages."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sequence, substring, transform

from tests.llm.corpora import make_documents_df, generate_text, generate_messy_documents
from tickwarden.llm.syncmers import Syncmers, jaccard_similarity


@pytest.mark.parametrize(("k", "s"), [(24, 5), (3, 2)])
def test_fingerprints_match_reference_implementation(spark, k, s):
    text_bytes = coalesce("text", lit("")).cast("binary")
    smer_hashes = transform(
        sequence(lit(1), F.length(text_bytes) + 1),
        lambda pos: F.hash(substring(text_bytes, pos, s)),
    )
    docs_df = make_documents_df(
        spark, [*generate_messy_documents(20)[:-1], (1, "y" * k), (2, "z" * (k - 1))]
    )
    for content, hashes, actual in docs_df.select(
        text_bytes, smer_hashes, Syncmers(k, s).fingerprint(col("text"))
    ).collect():
        windows = {
            pos: hashes[pos : pos + k - s + 1] for pos in range(len(content) - k + 1)
        }
        anchors = [
            pos
            for pos, window in windows.items()
            if min(window) in (window[0], window[-1])
        ]
        gaps = [pos - prev_pos for pos, prev_pos in zip(anchors, [0, *anchors])]
        kmers = [(gap, content[pos : pos + k]) for gap, pos in zip(gaps, anchors)] or [
            (0, content)
        ]
        assert actual == [
            (gap << 32) + xxhash.xxh64_intdigest(kmer, 42) % 2**32
            for gap, kmer in kmers
        ]
        assert max(gaps, default=0) <= k - s


def test_shifted_passage_keeps_anchors_and_is_located(spark):
    rng, syncmers = random.Random(6), Syncmers()
    passage, left_prefix, right_prefix = (
        generate_text(rng, count, 10**9) for count in (300, 10, 150)
    )
    rows = [
        (1, f"{left_prefix}<{passage}>", f"{right_prefix}[{passage}]"),
        (2, left_prefix, right_prefix),
        (3, None, ""),
    ]
    pairs_df = spark.createDataFrame(rows, "pair_id int, one string, other string")
    fingerprints_df = pairs_df.select(
        syncmers.fingerprint(col("one")), syncmers.fingerprint(col("other"))
    ).toDF("a", "b")
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            jaccard_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert similarities == [pytest.approx(300 / 460, abs=0.08), 0.0, 1.0]

    ((pair_id, left_start, right_start, length),) = syncmers.shared_passages(
        pairs_df, "pair_id", "one", "other"
    ).collect()
    assert (pair_id, right_start - left_start) == (
        1,
        len(right_prefix) - len(left_prefix),
    )
    assert (
        0 <= left_start - len(left_prefix) - 1 < 20 and 0 <= len(passage) - length < 40
    )


def test_pairs_each_document_with_the_next(either):
    docs = [
        (None, "no id"),
        *generate_messy_documents(400),
        (10**6, "a"),
        (10**6, "b"),
        (10**6, "b"),
        (2**63 - 1, "last"),
    ]
    actual = (
        Syncmers().beside_next(make_documents_df(either, docs, clashing=True)).collect()
    )
    texts = [text or "" for _, text in docs]
    fingerprints = {row.text: row.fingerprint for row in actual}
    expected = zip((doc_id for doc_id, _ in docs), texts, [*texts[1:], texts[0]])
    assert sorted(
        ((row.doc_id, row.text, row.next_text) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert all(row.next_fingerprint == fingerprints[row.next_text] for row in actual)


@pytest.mark.parametrize("docs", [[], [(4, "alone")]])
def test_single_document_is_paired_with_itself(spark, docs):
    assert [
        (row.doc_id, row.next_text)
        for row in Syncmers().beside_next(make_documents_df(spark, docs)).collect()
    ] == docs
