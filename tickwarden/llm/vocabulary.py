"""Corpus word counts and encoding of text as frequency-ranked word ids.

The vocabulary grows with the corpus, so it is kept as a distributed table. Texts are processed in chunks of a few
megabytes, and only each chunk's distinct words are joined to it, so a frequent word adds just one row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
    when,
)

from tickwarden.llm.arrays import (
    SMALL_BATCH_CONF,
    IntCodec,
    lengths_to_offsets,
    split_by_bytes,
)
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.sharing import share
from tickwarden.operators.ranges import with_prefix_sums
from tickwarden.sources.scratch import materialize

VOCABULARY_SCHEMA = "word string, id long, count long"

# End-of-text token. Words are lower-cased, so none can collide with it.
_END_TOKEN = "END"

_CHUNK_BYTES = 8 << 20
_INDEX_BITS = 26

_DOCUMENTS_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>"


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded word counts: ids in the run starting at ``first_ids[i]`` have count ``counts[i]``.

    The distinct counts sum to at most the number of tokens, so there are fewer than ``sqrt(2 * tokens)`` runs. The
    last run is the out-of-vocabulary id, with count 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def id_limit(self) -> int:
        """The vocabulary size, plus one for the out-of-vocabulary id."""
        return int(self.first_ids[-1]) + 1

    @cached_property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training data."""
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all out-of-vocabulary words as a single word."""
        return (self.count(ids) + 1) / (self.tokens + self.id_limit)


def split_into_chunks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Materialize ``docs`` as one row per ``chunk``, with its distinct ``words`` and ``tokens`` indexing into them.

    Each text is ASCII lower-cased, split into words and terminated with an end token. ``counts`` covers only the
    documents where ``is_training`` is true.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = IntCodec()
        for chunk in (
            batch[span]
            for batch in batches
            for span in split_by_bytes(batch["text"], _CHUNK_BYTES)
        ):
            terminated = pc.binary_join_element_wise(
                pc.ascii_lower(chunk["text"].cast(pa.string())), _END_TOKEN, " "
            )
            tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
            encoded = tokens.values.dictionary_encode()
            lengths = tokens.value_lengths().to_numpy().astype(np.int64)
            indices = encoded.indices.to_numpy()
            training_indices = indices[
                np.repeat(chunk["training"].to_numpy(zero_copy_only=False), lengths)
            ]
            columns = {
                "doc_ids": chunk["doc_id"],
                "training": chunk["training"],
                "lengths": lengths,
                "words": encoded.dictionary,
                "counts": np.bincount(
                    training_indices, minlength=len(encoded.dictionary)
                ),
            }
            yield pa.record_batch(
                {**_to_single_row(columns), "tokens": [codec.pack(indices)]}
            )
        pa.default_memory_pool().release_unused()

    training_flag = coalesce(is_training, lit(False)).alias("training")
    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        training_flag,
        sanitized_text().alias("text"),
    )
    chunks = texts.mapInArrow(
        build_chunks,
        f"{_DOCUMENTS_SCHEMA}, words array<string>, counts array<long>, tokens binary",
    )
    with_chunk_id = chunks.withColumn("chunk", monotonically_increasing_id())
    return materialize(with_chunk_id, dictionaries=False, settings=SMALL_BATCH_CONF)


def rank_words(chunks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``, ranked from 0 by descending frequency."""
    chunk_counts = chunks.select(inline(arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts = chunk_counts.groupBy(col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    sort_key = struct((-col("count")).alias("rarity"), "word")
    ranked = with_prefix_sums(
        materialize(word_counts, release_shuffles=True), sort_key, id=lit(1)
    )
    return ranked.select("word", "id", "count")


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary backed by the materialized output of ``rank_words``."""

    table: DataFrame

    @cached_property
    def unigrams(self) -> UnigramCounts:
        """Unigram counts by word id."""
        end_id = F.min(when(col("word") == _END_TOKEN, col("id"))).alias("end_id")
        runs = (
            self.table.groupBy("count")
            .agg(F.count("*").alias("words"), end_id)
            .toArrow()
        )
        runs = runs.sort_by([("count", "descending")])
        first_ids = lengths_to_offsets(runs["words"].to_numpy())
        counts = np.append(runs["count"].to_numpy(), 0)
        return UnigramCounts(first_ids, counts, pc.min(runs["end_id"]).as_py() or 0)

    def encode(self, chunks: DataFrame) -> DataFrame:
        """Map each chunk's ``tokens`` to word ids, adding per-document ``known`` token counts and ``base_scores``."""
        shared_unigrams = share(chunks.sparkSession, self.unigrams)

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = IntCodec()
            unigrams = shared_unigrams.value
            for chunk in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                packed_entries = chunk["found"].flatten().to_numpy()
                ids = np.full(chunk["distinct"][0].as_py(), unigrams.id_limit - 1)
                ids[packed_entries & (1 << _INDEX_BITS) - 1] = (
                    packed_entries >> _INDEX_BITS
                )
                indices = codec.unpack(chunk["tokens"][0].as_py())
                doc_offsets = lengths_to_offsets(chunk["lengths"].flatten().to_numpy())[
                    :-1
                ]
                totals = {
                    "known": np.add.reduceat(
                        np.sign(unigrams.count(ids))[indices], doc_offsets
                    ),
                    "base_scores": np.add.reduceat(
                        np.log10(unigrams.probability(ids))[indices], doc_offsets
                    ),
                }
                passthrough = {
                    name: chunk[name]
                    for name in ("chunk", "doc_ids", "training", "lengths")
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        **_to_single_row(totals),
                        "tokens": [codec.pack(ids[indices])],
                    }
                )

        words = chunks.select("chunk", posexplode("words").alias("place", "word"))
        words = words.join(self.table.hint("shuffle_hash"), "word")
        entries = collect_list(shiftleft("id", _INDEX_BITS) + col("place")).alias(
            "found"
        )
        # Repartition first: every entry of a chunk ends up in one row, so map-side aggregation saves nothing.
        id_mappings = words.repartition("chunk").groupBy("chunk").agg(entries)
        joined = (
            chunks.withColumn("distinct", size("counts"))
            .drop("words", "counts")
            .join(id_mappings, "chunk", "left")
        )
        schema = f"chunk long, {_DOCUMENTS_SCHEMA}, known array<long>, base_scores array<double>, tokens binary"
        return joined.mapInArrow(encode_chunks, schema)


def _to_single_row(
    columns: dict[str, pa.Array | np.ndarray],
) -> dict[str, pa.ListArray]:
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
