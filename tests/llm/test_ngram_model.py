"""Tests for the compressed, sharded n-gram model against a dictionary-based reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod

from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    generate_messy_documents,
    split_words,
)
from tickwarden.llm.arrays import IntCodec
from tickwarden.llm.elias_fano import EliasFano, PackedInts
from tickwarden.llm.ngram_model import NgramModel
from tickwarden.llm.trie import STEPS_PER_DECADE, Smoothing

NUMBERS = st.one_of(st.integers(0, 40), st.integers(0, 5000), st.integers(0, 2**50))
SMOOTHING = Smoothing(bigram_prior=7.0, trigram_prior=3.0)


class ReferenceModel:
    """In-memory model with the same smoothing but no quantization, sharding or pre-applied backoff weights.

    ``None`` marks a document boundary.
    """

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in self.with_contexts(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.followed = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def with_contexts(text):
        padded = (None, *split_words(ascii_lower(text)), None)
        return [padded[max(end - 3, 0) : end] for end in range(2, len(padded) + 1)]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.followed[()] + len(self.words) + 1)
        prior = SMOOTHING.bigram_prior if len(ngram) == 2 else SMOOTHING.trigram_prior
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            self.followed[ngram[:-1]] + prior
        )


@given(st.lists(NUMBERS, min_size=1), st.lists(NUMBERS))
def test_elias_fano_lookups_match_sorted_array(numbers, extra_keys):
    values = np.sort(numbers)
    keys = np.array(numbers + extra_keys)
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_equal = sequence.successor(keys)
    assert (
        sequence[np.arange(len(values))].tolist() == values.tolist()
        and len(sequence.rest) == 0
    )
    assert indices.tolist() == np.searchsorted(values, keys).tolist()
    assert is_equal.tolist() == np.isin(keys, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 10, 100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 12.1


@given(st.lists(NUMBERS))
def test_packed_integers_round_trip(numbers):
    values = np.array(numbers, np.int64)
    codec = IntCodec()
    assert (
        PackedInts(PackedInts.encode(7 - values))[np.arange(len(values))].tolist()
        == (7 - values).tolist()
    )
    assert codec.unpack(codec.pack(values)).tolist() == numbers


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(["a b a b c", "", "b a"])
    for context in [(None,), (None, "a"), ("a", "b"), ("c", "a"), ("a", "unknown")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_model(either, folder):
    docs = [
        *generate_messy_documents(),
        (None, "no id at all"),
        (3, "twice the same row"),
        (3, "twice the same row"),
    ]
    reference = ReferenceModel(
        text for doc_id, text in docs if doc_id is not None and doc_id % 4 != 1
    )
    model = NgramModel(type(folder)(either, folder.path), SMOOTHING, shard_tokens=2000)
    results = model.fit_and_score(
        make_documents_df(either, docs, clashing=True), pmod("doc_id", 4) != 1
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in docs
    )
    for row in results:
        ngrams = reference.with_contexts(dict(docs)[row.doc_id])
        assert (row.n_tokens, row.train_tokens) == (len(ngrams), reference.followed[()])
        assert row.n_known == sum(ngram[-1:] in reference.counts for ngram in ngrams)
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.probability(ngram[-1:])) for ngram in ngrams)
        )
        tolerance = (
            min(len(ngrams), 2 * len(ngrams) ** 0.5 + len(ngrams) / 4)
            / STEPS_PER_DECADE
        )
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams),
            abs=tolerance,
        )


def test_saved_model_scores_learned_word_order_higher(spark, folder):
    rng = random.Random(2)

    def generate_random_walk():
        positions = np.cumsum(rng.choices([1, 2], k=60))
        return [f"w{position % 50}" for position in positions]

    train_df = make_documents_df(
        spark, [(doc_id, " ".join(generate_random_walk())) for doc_id in range(100)]
    )
    words = generate_random_walk()
    test_df = make_documents_df(
        spark,
        [
            (0, " ".join(words)),
            (1, " ".join(reversed(words))),
            (2, "never seen"),
            (3, None),
        ],
    )
    NgramModel(folder / "few", SMOOTHING).fit(train_df)
    NgramModel(folder / "many", SMOOTHING, shard_tokens=10).fit(train_df)
    results, sharded_results = (
        NgramModel(folder / name).score(test_df).orderBy("doc_id").collect()
        for name in ("few", "many")
    )
    assert (
        results == sharded_results
        and spark.read.parquet(f"{folder.path}/many/frequent_bigrams").count() > 50
    )
    assert (
        results[0].score > results[0].base_score / 3
        and results[1].score < results[1].base_score
    )
    assert [row.n_known for row in results] == [61, 61, 1, 1]
    with pytest.raises(FileExistsError):
        NgramModel(folder / "few").fit(train_df)


@pytest.mark.parametrize("docs", [[], [(1, "some words")]])
def test_empty_training_set_yields_no_known_tokens(spark, folder, docs):
    result_df = NgramModel(folder).fit_and_score(
        make_documents_df(spark, docs), lit(False)
    )
    assert list(map(tuple, result_df.collect())) == [(1, 3, 0, 0, 0.0, 0.0)] * len(docs)
