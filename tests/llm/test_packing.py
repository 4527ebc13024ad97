"""Tests that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, generate_messy_documents
from tickwarden.llm import tokenizing
from tickwarden.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_layouts,
)
from tickwarden.llm.queries import packed_pieces, read_table, load_word_encoder
from tickwarden.llm.tokenizing import Encoder, tokenize


@pytest.fixture(scope="module")
def encoder(vocabulary_dir):
    return load_word_encoder(vocabulary_dir)


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        np.frombuffer(ids, "<u4").tolist()
        for _, batch in batches
        for ids in batch.to_pylist()
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(
            st.one_of(st.sampled_from(" \t\n'sΣİ́ .1a"), st.characters(codec="utf-8"))
        )
    )
)
def test_encoding_by_word_matches_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encoding_is_unchanged_when_full_word_cache_resets(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 500)
    texts = [text or "" for _, text in generate_messy_documents(30)]
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encoding_by_word_rejects_whitespace_preserving_vocabulary(vocabulary_dir):
    with pytest.raises(ValueError, match="independently"):
        Encoder(vocabulary_dir / "byte_bpe_50k.json", 0, by_word=True)
    assert encode_texts(
        Encoder(vocabulary_dir / "byte_bpe_50k.json", 50256), ["Hello world"]
    ) == [[15496, 995, 50256]]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.one_of(st.integers(1, 4), st.integers(1, 10**12))
    )
)
def test_layouts_use_all_pieces_and_leave_no_room_for_later_pieces(histogram):
    layouts = list(plan_layouts(histogram, 60))
    packed_counts = Counter()
    for i, (pieces, num_sequences) in enumerate(layouts):
        free_space = 60 - sum(pieces.elements())
        assert (
            0
            <= free_space
            < min(
                (length for layout in layouts[i + 1 :] for length in layout.pieces),
                default=60,
            )
        )
        packed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert packed_counts == histogram


def test_prefers_exact_fit_over_longest_first():
    # Greedy longest-first packing gives 5+4, 3+3+3 and a third sequence for the 2.
    assert [
        sorted(layout.pieces.elements())
        for layout in plan_layouts({5: 1, 4: 1, 3: 3, 2: 1}, 10)
    ] == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    assert sorted(
        next(plan_layouts({50: 1, 45: 1, 20: 1, 15: 2}, 100)).pieces.elements()
    ) == [15, 15, 20, 50]
    assert sorted(
        next(plan_layouts({50: 1, 45: 1, 20: 1, 15: 1}, 100)).pieces.elements()
    ) == [45, 50]


def test_documents_round_trip_through_packed_sequences(either, encoder, ids_of):
    docs = [
        *generate_messy_documents(),
        (None, "no id"),
        (0, "an id that is taken"),
        (0, "an id that is taken"),
    ]
    pieces_df = split_into_pieces(
        tokenize(make_documents_df(either, docs, clashing=True), encoder), 128
    )
    packed_df = pack(
        pieces_df.withColumns(
            {
                "rank": pieces_df.piece,
                "offset": pieces_df.piece,
                "serial": pieces_df.piece,
            }
        ),
        128,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_df.filter("rank = piece AND serial = piece").collect()
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in docs]
    expected = [
        (doc_id, i // 128, i, tuple(ids[i : i + 128]))
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 128)
    ]
    total_tokens = sum(len(ids) for _, ids in tokenized_docs)
    assert actual == Counter(expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.01 * total_tokens / 128
    )


def test_sample_dataset_packs_into_minimum_number_of_sequences(
    spark, medium_dir, ids_of
):
    docs = read_table(spark, medium_dir, "documents").collect()
    token_ids = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in docs}
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, medium_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][:4096])
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(sequence_lengths.values()) == total_tokens and len(
        sequence_lengths
    ) == math.ceil(total_tokens / 4096)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, encoder):
    assert (
        pack(
            split_into_pieces(tokenize(make_documents_df(spark, []), encoder), 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            spark.sql(
                "SELECT * FROM VALUES (1, 0, 9), (2, 0, NULL), (3, 0, 8) AS t(doc_id, piece, length)"
            ),
            8,
        )
