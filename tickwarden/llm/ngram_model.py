"""A distributed trigram language model that is trained, stored and queried in shards.

No n-grams are pruned from the training data. Trigrams are sharded by bigram hash, which spreads a frequent word
across all shards. Very frequent bigrams are also spread across shards to avoid skew.

Scoring shuffles tokens to their shards, looks them up in memory-mapped tries, and sums the partial scores per
document. Tokens are shuffled as compressed columns, with one row per text chunk and shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, least, lit

from tickwarden.llm.arrays import IntCodec, numbered, lengths_to_offsets, run_starts
from tickwarden.llm.elias_fano import WORD
from tickwarden.llm.files import new_file, open_file
from tickwarden.llm.sharing import share
from tickwarden.llm.trie import (
    STEPS_PER_DECADE,
    Sharding,
    Smoothing,
    Trigrams,
    TrigramTrie,
    get_distinct_children,
    score_tokens,
)
from tickwarden.llm.vocabulary import (
    VOCABULARY_SCHEMA,
    UnigramCounts,
    Vocabulary,
    rank_words,
    split_into_chunks,
)
from tickwarden.operators.joins import lookup
from tickwarden.sources.folders import Folder
from tickwarden.sources.scratch import materialize, create_scratch_folder, scratch_scope

_TRIGRAM_BLOCKS_SCHEMA = "shard long, previous binary, word binary, earlier binary"
_BIGRAM_COUNTS_SCHEMA = "bigram long, count long"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class NgramModel:
    """A trigram model stored in ``folder``, which must be accessible to PyArrow on every executor.

    Attributes:
        smoothing: Smoothing parameters for training. Scoring uses the parameters saved with the model.
        shard_tokens: Target number of training tokens per shard. Building a shard takes about 150 bytes per token.
            This setting does not affect scores.
    """

    folder: Folder
    smoothing: Smoothing = Smoothing()
    shard_tokens: int = 1 << 20

    def fit(self, docs: DataFrame) -> None:
        """Train on all rows of ``docs``. The model folder must be new."""
        with scratch_scope():
            self._fit(docs, lit(True))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``doc_id`` and ``text``, preserving rows with null or duplicate ids.

        A text is tokenized into ASCII-lowercased words plus one end token; null text is treated as empty. A model
        trained on no data has no known tokens and assigns every text a log probability of 0.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram
            log10 probability with add-one smoothing) and ``score`` (log10 probability under the trigram model).
        """
        tokens_folder = create_scratch_folder(self.folder.spark, "tokens")
        with scratch_scope():
            chunks = self._vocabulary.encode(split_into_chunks(docs, lit(False)))
            chunks = materialize(
                chunks, into=tokens_folder, dictionaries=False, release_shuffles=True
            )
        return self._score(chunks)

    def fit_and_score(self, docs: DataFrame, training: Column) -> DataFrame:
        """Train on the rows where ``training`` is true and score all rows, reading the texts only once."""
        return self._score(self._fit(docs, training))

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(
            self.folder.spark.read.schema(VOCABULARY_SCHEMA).parquet(
                (self.folder / "vocabulary").path
            )
        )

    @property
    def _unigrams(self) -> UnigramCounts:
        return self._vocabulary.unigrams

    @cached_property
    def _shared(self) -> Broadcast:
        """A broadcast of the saved model's ``UnigramCounts``, ``Smoothing`` and ``Sharding``, needed by every task."""
        spark = self.folder.spark
        settings = spark.read.parquet((self.folder / "settings").path).first().asDict()
        hot_bigrams = spark.read.schema(_BIGRAM_COUNTS_SCHEMA).parquet(
            (self.folder / "frequent_bigrams").path
        )
        columns = (
            column.to_numpy()
            for column in hot_bigrams.toArrow().sort_by("bigram").columns
        )
        sharding = Sharding(
            settings.pop("shards"), settings.pop("word_limit"), *columns
        )
        return share(spark, (self._unigrams, Smoothing(**settings), sharding))

    def _fit(self, docs: DataFrame, training: Column) -> DataFrame:
        """Train and save the model, and return the encoded chunks of ``docs``."""
        if (self.folder / "vocabulary").exists():
            raise FileExistsError(f"{self.folder.path} already holds a model")
        spark = self.folder.spark
        tokens_folder = create_scratch_folder(spark, "tokens")
        with scratch_scope():
            chunks = split_into_chunks(docs, training)
            materialize(
                rank_words(chunks),
                into=self.folder / "vocabulary",
                dictionaries=False,
                release_shuffles=True,
            )
            chunks = self._vocabulary.encode(chunks)
            chunks = materialize(
                chunks, into=tokens_folder, dictionaries=False, release_shuffles=True
            )
        num_shards = max(
            math.ceil(self._unigrams.tokens / self.shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        word_limit = int(
            self._unigrams.first_ids[
                np.count_nonzero(self._unigrams.counts > self.shard_tokens)
            ]
        )
        settings = {
            "shards": num_shards,
            "word_limit": word_limit,
            **asdict(self.smoothing),
        }
        self.folder.publish(
            "settings", spark.createDataFrame(pa.Table.from_pylist([settings]))
        )
        self.folder.publish(
            "frequent_bigrams", self._frequent_bigrams(chunks, word_limit)
        )
        materialize(
            self._build_tries(chunks),
            into=self.folder / "manifest",
            release_shuffles=True,
        )
        return chunks

    def _frequent_bigrams(self, chunks: DataFrame, word_limit: int) -> DataFrame:
        """Return the bigrams whose count exceeds ``shard_tokens``. There are fewer of these than there are shards."""
        end_id = self._unigrams.end_id

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = IntCodec()
            for chunk in _iter_rows(batches):
                previous, word, _ = _training_trigrams(chunk, end_id, codec)
                both_frequent = np.maximum(previous, word) < word_limit
                keys = previous[both_frequent] * word_limit + word[both_frequent]
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["bigram", "count"]
                )

        counts = chunks.select("training", "lengths", "tokens").mapInArrow(
            count_bigrams, _BIGRAM_COUNTS_SCHEMA
        )
        return (
            counts.groupBy("bigram")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > self.shard_tokens)
        )

    def _build_tries(self, chunks: DataFrame) -> DataFrame:
        """Write a trie for each non-empty ``shard`` and return a manifest of their sizes."""
        (self.folder / "tries").create()
        uri = (self.folder / "tries").uri
        broadcast = self._shared

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec, (unigrams, _, sharding) = IntCodec(), broadcast.value
            for chunk in _iter_rows(batches):
                trigrams = _training_trigrams(chunk, unigrams.end_id, codec)
                counts = _merge_trigram_counts(
                    [*trigrams, np.ones_like(trigrams[0])], unigrams.id_limit
                )
                yield _pack_shard_blocks(counts, "counts", sharding, codec)

        def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec, (unigrams, smoothing, sharding) = IntCodec(), broadcast.value
            for shard, blocks in groupby(_iter_rows(batches), itemgetter("shard")):
                counts = None
                for _, _, partial in _unpack_blocks(blocks, "counts", codec):
                    counts = (
                        _merge_trigram_counts(
                            list(map(np.append, counts, partial)), unigrams.id_limit
                        )
                        if counts
                        else partial
                    )
                trie = TrigramTrie.encode(
                    Trigrams(*counts[:3]), counts[3], unigrams, smoothing, sharding
                )
                with new_file(f"{uri}/{shard}.trie") as stream:
                    stream.write(trie)
                yield pa.record_batch({"shard": [shard], "trie_bytes": [trie.nbytes]})

        blocks = chunks.select("training", "lengths", "tokens").mapInArrow(
            count_trigrams, f"{_TRIGRAM_BLOCKS_SCHEMA}, counts binary"
        )
        by_shard = blocks.repartition("shard").sortWithinPartitions("shard")
        return by_shard.mapInArrow(write_tries, "shard long, trie_bytes long")

    def _score(self, chunks: DataFrame) -> DataFrame:
        totals = (
            self._steps_by_shard(chunks)
            .groupBy("chunk")
            .applyInArrow(_merge_document_sums, "chunk long, steps array<long>")
        )
        per_document = arrays_zip("doc_ids", "lengths", "known", "base_scores", "steps")
        return (
            chunks.join(totals, "chunk")
            .select(inline(per_document))
            .select(
                col("doc_ids").alias("doc_id"),
                col("lengths").alias("n_tokens"),
                col("known").alias("n_known"),
                lit(self._unigrams.tokens).cast("long").alias("train_tokens"),
                col("base_scores").alias("base_score"),
                least(col("steps") / STEPS_PER_DECADE, lit(0.0)).alias("score"),
            )
        )

    def _steps_by_shard(self, chunks: DataFrame) -> DataFrame:
        """Compute partial sums of quantized log probabilities per document, with one row per ``chunk`` and shard."""
        spark = self.folder.spark
        uri = (self.folder / "tries").uri
        broadcast = self._shared

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec, (unigrams, _, sharding) = IntCodec(), broadcast.value
            for chunk in _iter_rows(batches):
                doc_indices = np.repeat(
                    np.arange(len(chunk["lengths"])), chunk["lengths"]
                )
                blocks = _pack_shard_blocks(
                    [*_trigrams(chunk, unigrams.end_id, codec), doc_indices],
                    "documents",
                    sharding,
                    codec,
                )
                yield blocks.append_column(
                    "chunk", pa.repeat(chunk["chunk"], len(blocks))
                )

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec, (unigrams, smoothing, _) = IntCodec(), broadcast.value
            for (shard, trie_bytes), blocks in groupby(
                _iter_rows(batches), itemgetter("shard", "trie_bytes")
            ):
                trie = _load_trie(f"{uri}/{shard}.trie") if trie_bytes else None
                for chunk_ids, lengths, (*tokens, doc_indices) in _unpack_blocks(
                    blocks, "documents", codec
                ):
                    scores = score_tokens(Trigrams(*tokens), trie, unigrams, smoothing)
                    parts = (
                        np.split(column, np.cumsum(lengths)[:-1])
                        for column in (doc_indices, scores)
                    )
                    rows = [
                        _pack_document_sums(*block, codec)
                        for block in zip(chunk_ids, *parts, strict=True)
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

        blocks_schema = f"{_TRIGRAM_BLOCKS_SCHEMA}, documents binary, chunk long"
        blocks = chunks.select("chunk", "lengths", "tokens").mapInArrow(
            route_to_shards, blocks_schema
        )
        manifest = spark.read.parquet((self.folder / "manifest").path)
        # Multiple tasks can read the same shard, so Spark may split a partition skewed by a frequent trigram.
        by_shard = lookup(blocks, manifest, ["shard"], how="left").hint(
            "rebalance", "shard"
        )
        scores_schema = "chunk long, documents binary, least long, excess binary"
        return by_shard.sortWithinPartitions("shard").mapInArrow(
            score_blocks, scores_schema
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because they are large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _load_trie(uri: str) -> TrigramTrie:
    with open_file(uri) as file:
        return TrigramTrie(np.frombuffer(file.read_buffer(), WORD))


def _trigrams(chunk: dict, end_id: int, codec: IntCodec) -> Trigrams:
    """Return the trigram ending at each token of a chunk. The end token also pads the start of each text."""
    padded = np.append([end_id, end_id], codec.unpack(chunk["tokens"]))
    return Trigrams(
        padded[1:-1], padded[2:], np.where(padded[1:-1] == end_id, end_id, padded[:-2])
    )


def _training_trigrams(chunk: dict, end_id: int, codec: IntCodec) -> Trigrams:
    training_mask = np.repeat(chunk["training"], chunk["lengths"])
    return Trigrams(*(ids[training_mask] for ids in _trigrams(chunk, end_id, codec)))


def _merge_trigram_counts(columns: list[np.ndarray], id_limit: int) -> list[np.ndarray]:
    """Sort by trigram and sum the counts of duplicates. Takes and returns three id columns and a count column."""
    previous, nodes = numbered(columns[0])
    contexts, word, nodes = get_distinct_children(nodes, columns[1], id_limit)
    bigrams, earlier, nodes = get_distinct_children(nodes, columns[2], id_limit)
    return [
        previous[contexts][bigrams],
        word[bigrams],
        earlier,
        np.bincount(nodes, columns[3]).astype(np.int64),
    ]


def _pack_shard_blocks(
    columns: list[np.ndarray], payload_col: str, sharding: Sharding, codec: IntCodec
) -> pa.RecordBatch:
    """Compress three id columns and a fourth named ``payload_col`` into one row per shard, preserving input order."""
    sort_keys = np.sort(
        sharding.shard_of(Trigrams(*columns[:3])) << 32 | np.arange(len(columns[0]))
    )
    shard_ids = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    starts = run_starts(shard_ids)
    packed = [
        pa.array(map(codec.pack, np.split(column[order], starts)[1:]), pa.binary())
        for column in columns
    ]
    return pa.record_batch(
        [shard_ids[starts], *packed], ["shard", *Trigrams._fields, payload_col]
    )


def _unpack_blocks(
    blocks: Iterator[dict], payload_col: str, codec: IntCodec
) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Decompress blocks in bounded batches, yielding chunk ids, block lengths and the four concatenated columns."""
    while True:
        chunk_ids, parts, num_tokens = [], [], 0
        while num_tokens < _TOKENS_PER_BATCH and (block := next(blocks, None)):
            chunk_ids.append(block.get("chunk"))
            parts.append(
                [codec.unpack(block[name]) for name in (*Trigrams._fields, payload_col)]
            )
            num_tokens += len(parts[-1][0])
        if not parts:
            return
        lengths, parts = [len(part[0]) for part in parts], [
            np.concatenate(arrays) for arrays in zip(*parts, strict=True)
        ]
        yield chunk_ids, lengths, parts


def _pack_document_sums(
    chunk_id: int, doc_indices: np.ndarray, scores: np.ndarray, codec: IntCodec
) -> dict:
    starts = run_starts(doc_indices)
    deltas = np.diff(doc_indices[starts], prepend=0)
    sums = np.add.reduceat(scores, starts)
    min_sum = int(sums.min())
    return {
        "chunk": chunk_id,
        "documents": codec.pack(deltas),
        "least": min_sum,
        "excess": codec.pack(sums - min_sum),
    }


def _merge_document_sums(answers: pa.Table) -> pa.Table:
    codec, rows = IntCodec(), answers.to_pylist()
    doc_indices = np.concatenate(
        [lengths_to_offsets(codec.unpack(row["documents"]))[1:] for row in rows]
    )
    scores = np.concatenate(
        [codec.unpack(row["excess"]) + row["least"] for row in rows]
    )
    return pa.table(
        {
            "chunk": [rows[0]["chunk"]],
            "steps": [np.bincount(doc_indices, scores).astype(np.int64)],
        }
    )
