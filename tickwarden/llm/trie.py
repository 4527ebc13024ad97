"""Elias-Fano trie for one shard of a trigram model (based on Pibiri and Venturini, SIGIR 2017).

The trigram ``earlier previous word`` is stored at the path ``previous``, ``word``, ``earlier``. Probabilities use
hierarchical Dirichlet smoothing (MacKay and Peto, 1995)::

    p(word | previous)          = (count(previous word) + a * p(word)) / (count(previous) + a)
    p(word | earlier previous)  = (count(earlier previous word) + b * p(word | previous))
                                  / (count(earlier previous) + b)

Only the last denominator depends on a bigram other than ``previous word``. It is applied one token earlier, as that
bigram's back-off weight. This leaves a text's total score unchanged and lets each token be scored using only its
bigram's shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickwarden.llm.arrays import numbered, lengths_to_offsets, run_starts
from tickwarden.llm.elias_fano import EliasFano, PackedInts
from tickwarden.llm.vocabulary import UnigramCounts

# Log probabilities are quantised to integer steps. They take about 11 bits, and their sums are order-independent.
STEPS_PER_DECADE = 256

# Large odd constants for multiplicative hashing of bigrams.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Trigrams(NamedTuple):
    """Word id arrays, in trie level order."""

    previous: np.ndarray
    word: np.ndarray
    earlier: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strengths: the pseudo-counts given to the lower-order model for bigrams and trigrams."""

    bigram_prior: float = 2000.0
    trigram_prior: float = 200.0


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions trigrams by bigram across ``shards`` tries, salting hot bigrams to avoid skew.

    A hot bigram's trigrams are spread over all shards, each of which stores a node with the bigram's global count.

    Attributes:
        frequent: Hot bigram keys in ascending order, encoded as ``previous * word_limit + word``.
        counts: Global count of each hot bigram.
        word_limit: Exclusive upper bound on the word ids in hot bigrams.
    """

    shards: int
    word_limit: int
    frequent: np.ndarray
    counts: np.ndarray

    def whole_counts(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the global count for each hot bigram, and 0 for all others."""
        counts = np.zeros_like(word)
        if len(self.frequent):
            candidates = np.flatnonzero(np.maximum(previous, word) < self.word_limit)
            keys = previous[candidates] * self.word_limit + word[candidates]
            indices = np.searchsorted(self.frequent[:-1], keys)
            counts[candidates] = self.counts[indices] * (self.frequent[indices] == keys)
        return counts

    def shard_of(self, trigrams: Trigrams) -> np.ndarray:
        """Return the shard index of each trigram."""
        previous, word, earlier = (ids.view(np.uint64) for ids in trigrams)
        is_hot = self.whole_counts(trigrams.previous, trigrams.word) > 0
        hashes = (
            (previous * _HASH_MULTIPLIERS[0] ^ word) * _HASH_MULTIPLIERS[1] >> 32
        ) + earlier * is_hot
        return hashes.view(np.int64) % self.shards


class _Level:
    """One trie level: monotone pointers to each parent's range of children, and the word ids in those ranges.

    Word ids are offset by the last value of the previous range, so the whole level is one increasing sequence.
    """

    @staticmethod
    def encode(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        pointers = np.append(run_starts(parents), len(parents))
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        return np.concatenate(
            [
                EliasFano.encode(pointers),
                EliasFano.encode(np.append(0, bases[parents] + words + 1)),
            ]
        )

    def __init__(self, buffer: np.ndarray) -> None:
        self._pointers = EliasFano(buffer)
        self._words = EliasFano(self._pointers.rest)
        self.rest = self._words.rest

    def find(self, parents: np.ndarray, words: np.ndarray, id_limit: int) -> np.ndarray:
        """Return each word's node under its parent, or -1, using successor search from the parent's range start."""
        parents, words, inverse = get_distinct_children(parents, words, id_limit)
        starts = run_starts(parents)
        parent_ids = parents[starts]
        repeats = np.diff(starts, append=len(parents))
        indices, is_equal = self._words.successor(
            np.repeat(self._words[self._pointers[parent_ids]], repeats) + words + 1
        )
        return np.where(
            is_equal & (indices <= np.repeat(self._pointers[parent_ids + 1], repeats)),
            indices - 1,
            -1,
        )[inverse]


def get_distinct_children(
    parents: np.ndarray, words: np.ndarray, id_limit: int
) -> tuple[np.ndarray, ...]:
    """Return the parents and words of the sorted distinct pairs, and each input pair's index into them."""
    pairs, inverse = numbered(parents * id_limit + words)
    parents = pairs // id_limit
    return parents, pairs - parents * id_limit, inverse


def _quantise_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


class TrigramTrie:
    """Scores tokens using a buffer produced by ``encode``, which may be memory-mapped."""

    @staticmethod
    def encode(
        trigrams: Trigrams,
        counts: np.ndarray,
        unigrams: UnigramCounts,
        smoothing: Smoothing,
        sharding: Sharding,
    ) -> np.ndarray:
        """Build a serialised trie from all trigrams in one shard. Counts of duplicate trigrams are summed."""
        contexts, nodes = numbered(trigrams.previous)
        context_idx, words, nodes = get_distinct_children(
            nodes, trigrams.word, unigrams.id_limit
        )
        bigram_counts = np.maximum(
            np.bincount(nodes, counts),
            sharding.whole_counts(contexts[context_idx], words),
        )
        bigram_idx, earlier, nodes = get_distinct_children(
            nodes, trigrams.earlier, unigrams.id_limit
        )

        bigram_probability = (
            bigram_counts + smoothing.bigram_prior * unigrams.probability(words)
        )
        bigram_probability /= (
            unigrams.count(contexts)[context_idx] + smoothing.bigram_prior
        )
        # Trigrams don't cross documents: nothing follows the end token, and it is a first token's only context.
        prefix_counts = np.where(words == unigrams.end_id, 0, bigram_counts)
        trigram_counts = np.where(
            (contexts == unigrams.end_id)[context_idx][bigram_idx],
            0,
            np.bincount(nodes, counts),
        )
        probabilities = [
            bigram_probability,
            smoothing.trigram_prior / (prefix_counts + smoothing.trigram_prior),
            bigram_probability[bigram_idx] + trigram_counts / smoothing.trigram_prior,
        ]
        levels = [
            (np.zeros_like(contexts), contexts),
            (context_idx, words),
            (bigram_idx, earlier),
        ]
        values = [
            PackedInts.encode(_quantise_log_probs(probs)) for probs in probabilities
        ]
        return np.concatenate([*(_Level.encode(*level) for level in levels), *values])

    def __init__(self, buffer: np.ndarray) -> None:
        self._contexts = _Level(buffer)
        self._bigrams = _Level(self._contexts.rest)
        self._trigrams = _Level(self._bigrams.rest)
        self._bigram_steps = PackedInts(self._trigrams.rest)
        self._backoff_steps = PackedInts(self._bigram_steps.rest)
        self._trigram_steps = PackedInts(self._backoff_steps.rest)

    def known_steps(
        self, tokens: Trigrams, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``tokens`` that end a known bigram, and their quantised log-probability terms."""
        contexts = self._contexts.find(
            np.zeros_like(tokens.previous), tokens.previous, id_limit
        )
        matched = np.flatnonzero(contexts >= 0)
        bigrams = self._bigrams.find(contexts[matched], tokens.word[matched], id_limit)
        matched = matched[bigrams >= 0]
        bigrams = bigrams[bigrams >= 0]
        trigrams = self._trigrams.find(bigrams, tokens.earlier[matched], id_limit)
        scores = np.where(
            trigrams >= 0,
            self._trigram_steps[np.maximum(trigrams, 0)],
            self._bigram_steps[bigrams],
        )
        return matched, scores + self._backoff_steps[bigrams]


def score_tokens(
    tokens: Trigrams,
    trie: TrigramTrie | None,
    unigrams: UnigramCounts,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each token's quantised log-probability term. ``trie`` is None if its shard had no training tokens."""
    scores = np.empty_like(tokens.word)
    is_unseen = np.ones(len(tokens.word), bool)
    if trie:
        matched, matched_scores = trie.known_steps(tokens, unigrams.id_limit)
        scores[matched], is_unseen[matched] = matched_scores, False
    backoff = smoothing.bigram_prior / (
        unigrams.count(tokens.previous[is_unseen]) + smoothing.bigram_prior
    )
    scores[is_unseen] = _quantise_log_probs(
        backoff * unigrams.probability(tokens.word[is_unseen])
    )
    return scores
