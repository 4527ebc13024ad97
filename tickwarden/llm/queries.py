"""Queries that run each corpus operator with production settings on the full tables of a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tickwarden.llm import mixing
from tickwarden.llm.columns import in_fold
from tickwarden.llm.embeddings import EmbeddingDedup
from tickwarden.llm.language import fit_languages
from tickwarden.llm.line_dedup import LineDedup
from tickwarden.llm.ngram_model import NgramModel
from tickwarden.llm.packing import split_into_pieces, pack
from tickwarden.llm.simhash import SimHash
from tickwarden.llm.token_store import TokenStore
from tickwarden.llm.tokenizing import Encoder, tokenize
from tickwarden.llm.toxicity import fit_toxicity
from tickwarden.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3

_VOCABULARY_FILE = "word_bpe_49k.json"
_END_ID = 1
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_word_encoder(vocabulary_dir: str | None = None) -> Encoder:
    """Load the encoder for training data from ``vocabulary_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        Path(vocabulary_dir or os.environ["TOKENIZER_DIR"]) / _VOCABULARY_FILE,
        _END_ID,
        by_word=True,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = split_into_pieces(
        tokenize(read_table(spark, data_dir, "documents"), load_word_encoder()),
        SEQUENCE_TOKENS,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    mixed = mixing.apply_mix(
        sizes,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a similarity of at least 0.8 to an earlier line, and report the removed line numbers."""
    return LineDedup().apply(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, and read back each one's position, length and CRC-32."""
    store = TokenStore(create_scratch_folder(spark, "token-store"))
    store.write(read_table(spark, data_dir, "documents"), load_word_encoder())
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log10 probabilities, training on six of seven folds."""
    held_out = in_fold(_HELD_OUT_FOLD, 7)
    model = NgramModel(create_scratch_folder(spark, "ngram-model"))
    scored = model.fit_and_score(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id of its connected component at Hamming distance <= 3."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93), its group and a representative flag."""
    return EmbeddingDedup().groups(read_table(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(_HELD_OUT_FOLD, 4)
    predictions = fit_languages(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained on the labels of three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(_HELD_OUT_FOLD, 4)
    scored = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
