"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickwarden.llm.arrays import split_by_bytes
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.sharing import share

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_CALL_BYTES = 2 << 10
_CACHE_BYTES = 64 << 20
_PROBE = " It's 12  o'clock,\tnaïve\nΟΔΟΣ é ́x -- 東京!\r\n"


class Encoder:
    """Encodes each text without special tokens and appends ``end_id``.

    Args:
        path: The vocabulary file. It is read where the job is submitted and travels with the job.
        by_word: Encode each distinct word once and reuse its ids, which is several times faster. Only for
            vocabularies that drop white space and never merge across it; one that plainly does is refused.
    """

    def __init__(self, path: str | Path, end_id: int, *, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._by_word = by_word
        self._forget_words()

        tokenizer = self._load()
        self.id_limit = max(end_id, *tokenizer.get_vocab().values()) + 1
        whole, *words = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_PROBE, *_PROBE.split()]
        )
        if by_word and whole != list(chain(*words)):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Yield runs of rows, of bounded size, with each text's ids as little-endian unsigned 32-bit integers."""
        for span in split_by_bytes(texts, _SLICE_BYTES):
            ids = (
                self._encode_by_word(texts[span])
                if self._by_word
                else self._encode_whole(texts[span])
            )
            yield span, pc.binary_join_element_wise(ids, self._end, b"")
            pa.default_memory_pool().release_unused()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
                np.int32
            )
            * ID_TYPE.itemsize
        )
        buffers = map(pa.py_buffer, (offsets, np.array(encoding.ids, ID_TYPE)))
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.values.dictionary_encode()
        ids = self._look_up(coded.dictionary).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct ``words``, of which only those not met before go through the tokenizer."""
        if self._known.nbytes > _CACHE_BYTES:
            self._forget_words()
        asked = pc.index_in(self._known["word"], value_set=words)
        known_places = asked.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[known_places] = False
        ids = self._known["ids"].filter(asked.is_valid()).chunks
        new_words = words.filter(is_new)
        if len(new_words):
            ids.append(
                pa.concat_arrays(
                    [
                        self._encode_words(new_words[at])
                        for at in split_by_bytes(new_words, _CALL_BYTES)
                    ]
                )
            )
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": ids[-1]})]
            )
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(known_places, np.flatnonzero(is_new)))
        )

    def _forget_words(self) -> None:
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """One row per input row: ``doc_id`` and ``ids``, as little-endian unsigned 32-bit integers.

    A null or empty text gives the end id alone. Null and repeated ids pass through; other columns are ignored.
    """
    shared = share(docs.sparkSession, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, ids in shared.value.encode(batch["text"]):
                yield pa.record_batch({"doc_id": batch["doc_id"][span], "ids": ids})

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(encode, "doc_id long, ids binary")
