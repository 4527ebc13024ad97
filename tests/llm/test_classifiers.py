"""Tests for the language and toxicity classifiers, including evaluation on held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, generate_text, generate_messy_documents
from tickwarden.llm import language
from tickwarden.llm.language import fit_languages
from tickwarden.llm.queries import language_id, read_table, toxicity_scores
from tickwarden.llm.toxicity import Ftrl, fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

SENTENCES = [
    (1, "the quick brown fox jumps over the lazy dog and then the other one", "en"),
    (2, "der schnelle braune Fuchs springt über den faulen Hund und die Straße", "de"),
    (3, "le renard brun rapide saute par-dessus le chien paresseux de l'été", "fr"),
    (4, "a text whose language is not given", None),
    (5, None, "en"),
]


def reference_profile(texts, size):
    words = "".join(
        char if char.isalpha() else " " for char in " ".join(texts).lower()
    ).split()
    ngrams = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del ngrams[" "]
    return sorted(ngrams, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles, size):
    if not (doc_profile := reference_profile([text or ""], size)):
        return "und", 0.0
    distances = {
        lang: sum(
            abs(profile.index(ngram) - rank) if ngram in profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        for lang, profile in sorted(profiles.items())
    }
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (len(doc_profile) * size)
    )


def test_predictions_match_reference_out_of_place_distances(either, monkeypatch):
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 1000)
    profiles = {lang: reference_profile([text], 60) for _, text, lang in SENTENCES[:3]}
    docs = [
        *(row[:2] for row in SENTENCES),
        *generate_messy_documents(3),
        (None, "Über die Straße"),
        (None, "Über die Straße"),
    ]
    input_df = make_documents_df(either, docs, clashing=True)
    result_df = fit_languages(make_documents_df(either, SENTENCES), size=60).identify(
        input_df
    )
    assert result_df.columns == [
        *input_df.drop("score").columns,
        "lang_pred",
        "score",
    ] and result_df.count() == len(docs)
    for row in result_df.collect():
        assert (row.lang_pred, row.score) == reference_prediction(
            row.text, profiles, 60
        )


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = fit_languages(make_documents_df(spark, []))
    assert {
        row.lang_pred
        for row in profiles.identify(make_documents_df(spark, SENTENCES)).collect()
    } == {"und"}
    assert profiles.identify(make_documents_df(spark, [])).count() == 0


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = (
        language_id(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert predictions.score.between(0, 1).all()


def test_ftrl_matches_published_update_rule():
    examples = [(np.array([0, 1]), True)]
    ftrl = Ftrl(epochs=2, alpha=1.0, beta=1.0, l1=0.25, l2=0.5)
    # The first gradient is -0.5, which gives each feature the weight (0.5 - 0.25) / (1 + 0.5 + 0.5).
    gradient = 1 / (1 + np.exp(-0.25)) - 1
    sqrt_n = np.hypot(0.5, gradient)
    z = -0.5 + gradient - (sqrt_n - 0.5) * 0.125
    feature_indices, weights = ftrl.minimise(examples)
    assert feature_indices.tolist() == [0, 1] and weights == pytest.approx(
        -(z + 0.25) / (1.5 + sqrt_n)
    )


def test_learns_sparse_weights_for_bigrams_and_skip_grams(spark):
    # Synthetic toxic phrases: the same words occur in non-toxic texts, but never in this order.
    rng = random.Random(4)
    toxic_phrases = ["zib zab", "blort {} snarf", "blort {} {} snarf"]
    non_toxic_phrases = ["zab zib", "snarf {} blort"]

    def make_text(is_toxic):
        phrase = rng.choice(toxic_phrases if is_toxic else non_toxic_phrases).format(
            *generate_text(rng, 2).split()
        )
        return f"{generate_text(rng, 15)} {phrase}, {generate_text(rng, 15)}"

    docs = [(doc_id, make_text(doc_id % 4 == 0)) for doc_id in range(1500)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9999, 1),
    ]
    input_df = make_documents_df(spark, [*docs, docs[0]], clashing=True)
    model = fit_toxicity(input_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    predictions = model.score(input_df.where("doc_id >= 1200")).toPandas()
    assert (
        (predictions.score >= 0.5) == (predictions.doc_id % 4 == 0)
    ).mean() > 0.98 and len(model.slots) < 200


def test_scores_edge_case_texts_and_limits_training_sample(spark):
    docs_df = make_documents_df(spark, [*generate_messy_documents(9), (None, "no id")])
    untrained_model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in untrained_model.score(docs_df).collect()} == {0.5}
    assert untrained_model.score(make_documents_df(spark, [])).count() == 0

    single_word_df = make_documents_df(spark, [(i, f"word{i}") for i in range(50)])
    labels_df = spark.createDataFrame([(i, 1) for i in range(50)], LABELS_SCHEMA)
    dense_ftrl = Ftrl(l1=0.0)
    assert (
        len(fit_toxicity(single_word_df, labels_df, dense_ftrl, max_rows=10).slots)
        == 11
    )
    model = fit_toxicity(single_word_df, labels_df, dense_ftrl, max_words=5)
    assert (
        len(model.slots) == 6
        and model.score(docs_df).toPandas().score.between(0.5, 1).sum()
        == docs_df.count()
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, medium_dir):
    predictions = (
        toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.6
        and true_positives / held_out.predicted.sum() > 0.8
    )
