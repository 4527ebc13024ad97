"""Tests for lossless token file round trips and random access by document."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpora import make_documents_df, generate_messy_documents
from tickwarden.llm.queries import load_word_encoder
from tickwarden.llm.seekable import FrameReader, FrameWriter
from tickwarden.llm.token_store import TokenStore


def serialize_documents(documents, id_bytes):
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, id_bytes, level=3)
    for doc_id, token_ids in documents:
        writer.append(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue().to_pybytes()


def read_all(content):
    reader = FrameReader(pa.BufferReader(content))
    return [
        (doc_id, reader.ids(index).tolist())
        for index, doc_id in enumerate(reader.doc_ids.to_pylist())
    ]


def test_token_file_is_valid_zstandard_stream():
    documents = [(None, [7]), (-3, [70_000, 2, 2]), (2**62, list(range(1000)))]
    content = serialize_documents(documents, id_bytes=4)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [
        token_id for _, token_ids in documents for token_id in token_ids
    ]
    assert (
        content.endswith(bytes.fromhex("04000000 80 b1ea928f"))
        and read_all(content) == documents
    )


def test_corrupt_or_truncated_file_never_returns_wrong_ids():
    documents = [(1, [5, 6, 7]), (2, [8] * 50)]
    content = serialize_documents(documents, id_bytes=2)
    for offset in range(len(content)):
        # Deliberately corrupt the file by flipping a bit or truncating at this offset.
        for corrupted in (
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :],
            content[:offset],
        ):
            try:
                actual = read_all(corrupted)
            except ValueError:
                continue
            assert actual == documents


def test_documents_round_trip_in_order_with_token_offsets(
    either, folder, vocabulary_dir, ids_of
):
    docs = [
        *generate_messy_documents(),
        (None, "no id"),
        (0, "a shared id"),
        (0, "a shared id"),
    ]
    store = TokenStore(folder)
    store.write(
        make_documents_df(either, docs, clashing=True),
        load_word_encoder(vocabulary_dir),
        file_tokens=3000,
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0], doc[1] or "")
    ):
        expected.append(
            (doc_id, start, len(ids_of(text)), np.array(ids_of(text), "<u4").tobytes())
        )
        start += len(ids_of(text))
    assert store.files().count() > 5
    assert list(map(tuple, store.read().orderBy("start").collect())) == expected
    assert list(map(tuple, store.read([25, 26, 0]).orderBy("start").collect())) == [
        row for row in expected if row[0] in (0, 25)
    ]


def test_only_requested_frames_are_read(spark, folder, vocabulary_dir):
    store = TokenStore(folder / "with a space")
    store.write(
        make_documents_df(spark, [(1, "first text"), (2, "second text")]),
        load_word_encoder(vocabulary_dir),
    )
    file_path = Path(store.folder.path, store.files().orderBy("start").first().file)
    content = bytearray(file_path.read_bytes())
    content[10] ^= 0xFF  # Deliberately corrupt the first document.
    file_path.write_bytes(content)
    assert [row.doc_id for row in store.read([2]).collect()] == [2]
    with pytest.raises(PythonException, match="document 1 is damaged"):
        store.read([1]).collect()


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    spark, folder, vocabulary_dir
):
    store = TokenStore(folder)
    store.write(make_documents_df(spark, []), load_word_encoder(vocabulary_dir))
    assert store.read().count() == 0
    with pytest.raises(FileExistsError):
        store.write(
            make_documents_df(spark, [(1, "text")]), load_word_encoder(vocabulary_dir)
        )
