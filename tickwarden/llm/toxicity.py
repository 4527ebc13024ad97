"""Toxicity classifier: logistic regression with FTRL-Proximal (McMahan et al., KDD 2013) on hashed word features.

Features are unigrams, bigrams, and skip-grams with a gap of one or two words. Each feature has its own learning
rate, and L1 regularisation keeps nearly all weights at exactly zero, so the model broadcast for scoring is only a
few kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    split,
    transform,
    xxhash64,
)

from tickwarden.llm.arrays import rows_of, run_starts
from tickwarden.llm.sharing import share
from tickwarden.operators.ranges import sample_by_hash
from tickwarden.sources.scratch import materialize

# Unigrams and word pairs hash into separate slot ranges. The intercept uses the slot after both.
_SLOT_BITS = 22
_FIRST_PAIR_SLOT = 1 << _SLOT_BITS
_INTERCEPT_SLOT = 2 << _SLOT_BITS

# Most word pairs occur only once and would cause overfitting, so scale them down to require more evidence.
_PAIR_VALUE = 0.25
_MAX_SKIP = 2

# Large odd constants for multiplicative hashing of word pairs.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _word_hashes() -> Column:
    words = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return transform(array_remove(words, ""), lambda word: xxhash64(word))


def _feature_slots(word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash slots of a text's features, including duplicates."""
    words = word_hashes.view(np.uint64)
    pairs = [
        (words[: -skip - 1] * _HASH_MULTIPLIERS[0] + min(skip, 1) ^ words[skip + 1 :])
        for skip in range(_MAX_SKIP + 1)
    ]
    pair_slots = (
        np.concatenate(pairs) * _HASH_MULTIPLIERS[1] >> 64 - _SLOT_BITS
    ) + _FIRST_PAIR_SLOT
    return np.concatenate(
        [words >> 64 - _SLOT_BITS, pair_slots, [_INTERCEPT_SLOT]],
        dtype=np.int32,
        casting="unsafe",
    )


def _distinct_slots(slots: np.ndarray) -> np.ndarray:
    sorted_slots = np.sort(slots)
    return sorted_slots[run_starts(sorted_slots)]


def _feature_values(slots: np.ndarray) -> np.ndarray:
    """Return the feature value for each slot. Values reflect presence, not term frequency."""
    return np.where(
        (slots >= _FIRST_PAIR_SLOT) & (slots < _INTERCEPT_SLOT), _PAIR_VALUE, 1.0
    )


def _logistic(margin: float) -> float:
    return 0.5 + 0.5 * float(np.tanh(margin / 2))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the non-zero ``weights`` and their ``slots``, in ascending slot order."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for the full ``text`` of each input row.

        Text that is null or has no words is scored using only the intercept. Document ids are passed through.
        """
        shared_model = share(docs.sparkSession, self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = pa.array(
                    map(shared_model.value._probability, rows_of(batch["words"])),
                    pa.float64(),
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        hashed = docs.select(
            docs["doc_id"].cast("long").alias("doc_id"), _word_hashes().alias("words")
        )
        return hashed.mapInArrow(score_batches, "doc_id long, score double")

    @cached_property
    def _has_weight(self) -> np.ndarray:
        mask = np.zeros(_INTERCEPT_SLOT + 1, bool)
        mask[self.slots] = True
        return mask

    def _probability(self, word_hashes: np.ndarray) -> float:
        slots = _feature_slots(word_hashes)
        slots = _distinct_slots(slots[self._has_weight[slots]])
        return _logistic(
            self.weights[np.searchsorted(self.slots, slots)] @ _feature_values(slots)
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    Attributes:
        alpha: With ``beta``, sets the per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1: L1 penalty. A weight stays zero until its accumulated gradient exceeds this in magnitude.
        monotone: Constrain all weights except the intercept to be non-negative, so padding cannot mask toxic text.
    """

    epochs: int = 6
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    monotone: bool = True

    def minimise(
        self, examples: Sequence[tuple[np.ndarray, bool]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on ``(distinct slots, label)`` examples and return the slots and values of the non-zero weights."""
        z, n = np.zeros((2, _INTERCEPT_SLOT + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for slots, label in map(
                examples.__getitem__, rng.permutation(len(examples))
            ):
                active_z = z.take(slots)
                active_n = n.take(slots)
                values = _feature_values(slots)
                weights = self._weights(slots, active_z, active_n)
                gradients = (_logistic(weights @ values) - label) * values
                n[slots] = updated_n = active_n + gradients**2
                z[slots] = (
                    active_z
                    + gradients
                    - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
                )
        slots = np.flatnonzero(np.abs(z) > self.l1)
        weights = self._weights(slots, z[slots], n[slots]).astype(np.float64)
        return slots[weights != 0], weights[weights != 0]

    def _weights(self, slots: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        if self.monotone:
            np.minimum(
                soft_thresholded,
                0,
                out=soft_thresholded,
                where=slots != _INTERCEPT_SLOT,
            )
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: Ftrl = Ftrl(),
    *,
    max_rows: int = 20_000,
    max_words: int = 10_000_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels, null ids and labels with no matching document are ignored. Texts are deduplicated and treated as
    toxic if any of their labels is positive. With no labels, the model scores every text 0.5.

    Args:
        max_rows: Maximum number of labelled documents, sampled by a hash of ``doc_id``. FTRL is sequential, so
            training runs in a single task.
        max_words: Word limit for the sample. The document that reaches the limit is the last one included.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
    sampled_labels = sample_by_hash(
        materialize(doc_labels.join(docs.select("doc_id").distinct(), "doc_id")),
        "doc_id",
        max_rows,
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    id_cols = [
        xxhash64("text").alias("key"),
        monotonically_increasing_id().alias("serial"),
    ]
    examples = materialize(
        examples.select(*id_cols, "toxic", _word_hashes().alias("words"))
    )

    deduped = examples.groupBy("key", size("words").alias("size"))
    deduped = deduped.agg(
        F.max("toxic").alias("toxic"), F.min("serial").alias("serial")
    )
    words_before = F.sum("size").over(Window.orderBy("key")) - col("size")
    selected = (
        deduped.withColumn("before", words_before)
        .filter(col("before") < max_words)
        .select("serial", "toxic")
    )
    sample = examples.drop("toxic").join(broadcast(selected), "serial")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_key = {}
        for batch in batches:
            features = (
                _distinct_slots(_feature_slots(words))
                for words in rows_of(batch["words"])
            )
            by_key.update(
                zip(batch["key"].to_pylist(), zip(features, batch["toxic"].to_pylist()))
            )
        yield pa.record_batch(
            list(ftrl.minimise([by_key[key] for key in sorted(by_key)])),
            ["slot", "weight"],
        )

    fitted = sample.coalesce(1).mapInArrow(train, "slot long, weight double").toArrow()
    return ToxicityModel(fitted["slot"].to_numpy(), fitted["weight"].to_numpy())
