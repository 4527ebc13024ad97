"""Tests for SimHash and embedding near-duplicate detection against brute-force all-pairs references."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    generate_text,
    generate_messy_documents,
    split_words,
)
from tickwarden.llm.arrays import compute_spanning_edges
from tickwarden.llm.embeddings import EmbeddingDedup
from tickwarden.llm.simhash import SimHash

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_point_to_min_node_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reference_connected_components({*src, *dst}, edges)
    assert dict(zip(*compute_spanning_edges(src, dst))) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_components_within_hamming_radius_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    while len(fingerprints) < 500:
        base = (
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(sorted(fingerprints))
        )
        fingerprints.add(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = (
        SimHash(max_distance=radius)
        .links(spark.createDataFrame(signed, "long").toDF("fingerprint"))
        .collect()
    )
    expected_edges = [
        pair for pair in combinations(signed, 2) if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_simhash_groups_match_brute_force(either):
    rng = random.Random(5)
    words = generate_text(rng, 900).split()
    edited_docs = []
    for i in range(60):
        words[rng.randrange(900)] = f"changed{i}"
        edited_docs.append((2000 - i, " ".join(words)))
    docs = generate_messy_documents() + edited_docs
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    results = SimHash().groups(make_documents_df(either, docs, clashing=True)).collect()
    assert sorted(
        (doc_id, signed % 2**64, root) for doc_id, signed, root in results
    ) == [
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in sorted(fingerprints)
    ]
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 3
        for doc_id, root in roots.items()
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    docs = [
        (3, "a b c d"),
        (2, "A  b c d"),
        (2, "A  b c d"),
        (2, "other words"),
        (None, "alone"),
        (None, "a b c d"),
    ]
    input_df = make_documents_df(spark, [*docs, (7, None), (8, "")], clashing=True)
    deduped_df = SimHash().deduplicate(input_df)
    assert deduped_df.columns == input_df.columns
    assert [row[:2] for row in deduped_df.orderBy("text").collect()] == [
        (7, None),
        docs[1],
        docs[4],
        docs[3],
    ]
    assert SimHash().deduplicate(make_documents_df(spark, [])).count() == 0


def generate_similar_vectors(num_pairs, cosine_range, crowd):
    """Generate pairs with similarity in ``cosine_range``, plus ``crowd`` near or exact duplicates of one vector.

    Return the embedding rows and the expected adjacency matrix.
    """
    rng = np.random.default_rng(11)

    def normalize(rows):
        return rows / np.linalg.norm(rows, axis=-1, keepdims=True)

    base_vectors, noise = normalize(rng.normal(size=(2, num_pairs, 64)))
    orthogonal = normalize(
        noise - (noise * base_vectors).sum(1)[:, None] * base_vectors
    )
    cosine = rng.uniform(*cosine_range, (num_pairs, 1))
    duplicates = base_vectors[0] + rng.normal(size=(crowd, 64)) * rng.choice(
        [0, 0.01, 0.04], (crowd, 1)
    )
    vectors = np.concatenate(
        [
            base_vectors,
            3 * (cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal),
            duplicates,
        ]
    )
    pair_ids = np.arange(num_pairs)
    labels = np.concatenate(
        [pair_ids % 3, pair_ids % 3 + (pair_ids % 50 == 7), np.zeros(crowd)]
    )
    adjacency = (
        (normalize(vectors) @ normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return (
        list(zip(range(len(labels)), vectors.tolist(), labels.astype(int).tolist())),
        adjacency,
    )


def test_embedding_groups_match_brute_force_when_all_cells_are_probed(either):
    rows, adjacency = generate_similar_vectors(100, (0.9, 0.96), crowd=120)
    result_df = EmbeddingDedup(cells=3, probes=3, block_rows=40).groups(
        either.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    roots = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_default_cells_achieve_high_recall_near_threshold(spark):
    rows, adjacency = generate_similar_vectors(2000, (0.9301, 0.935), crowd=0)
    results = (
        EmbeddingDedup()
        .groups(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
        .orderBy("vec_id")
        .toPandas()
    )
    assert (
        results.n_links <= adjacency.sum(axis=1)
    ).all() and results.n_links.sum() >= 0.98 * adjacency.sum()


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
    ]
    matching_rows = [
        (30, [1.0, 0.0], 0),
        (31, [1e300, 1e298], 0),
        (32, [1e-300, 0.0], 0),
        (32, [1e-300, 0.0], 0),
    ]
    input_df = spark.createDataFrame(
        rows + matching_rows, EMBEDDINGS_SCHEMA
    ).selectExpr("*", "0 AS node", "0 AS digest", "0 AS kept")
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matching_rows
    ]
    assert sorted(map(tuple, EmbeddingDedup().groups(input_df).collect())) == expected
    assert (
        EmbeddingDedup().groups(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).count()
        == 0
    )
