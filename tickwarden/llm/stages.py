"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including any extra ones, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tickwarden.llm import mixing
from tickwarden.llm.columns import WORD_PATTERN
from tickwarden.llm.language import fit_languages
from tickwarden.llm.line_dedup import LineDedup
from tickwarden.llm.packing import split_into_pieces, pack
from tickwarden.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, load_word_encoder
from tickwarden.llm.simhash import SimHash
from tickwarden.llm.tokenizing import tokenize
from tickwarden.sources.scratch import materialize, create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Text in a script that no profile covers scores near 0, while even a few words of a known language score above this.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language profiles on the ``lang`` labels and drop texts that are null, have no letters or match no profile.

    Rows with a null ``lang`` are classified like any other. If no row has a language label, all rows are dropped.
    """
    return fit_languages(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, update ``n_chars``, and drop documents with no words left."""
    cleaned = LineDedup().apply(docs, report=None)
    return cleaned.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the minimum id in each SimHash group. Null and empty texts fall in the same group."""
    return SimHash().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting up to three identical rows per document.

    A null source is treated as a separate source.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.resample_rows(
        docs,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per piece with its ``ids`` and sequence position. Copies of a document are packed separately."""
    pieces = split_into_pieces(tokenize(docs, load_word_encoder()), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str
) -> DataFrame:
    """Run the named stages in order, writing each stage's output to Parquet and deleting its intermediate tables."""
    spark = docs.sparkSession
    for name, stage in stages:
        output_folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(
                stage(spark, docs, data_dir), into=output_folder, release_shuffles=True
            )
    return docs
