"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "given",
    "key",
    "document",
    "size",
    "score",
    "rank",
    "serial",
    "removed",
    "words",
    "ids",
    "a.b",
    "_lane",
)

Document = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate ``num_words`` random words with a long-tailed frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def generate_messy_documents(num_docs: int = 120) -> list[Document]:
    """Generate ``num_docs`` documents with unique IDs, a third with identical text, then append edge cases."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 40)
    texts = [
        duplicate_text if i % 3 == 0 else generate_text(rng, rng.randrange(1, 200))
        for i in range(num_docs)
    ]
    edge_cases = [
        None,
        "",
        " \t\n ",
        "One",
        "two Words",
        "ÉCOLE école x y 東京 😀",
        "a\r\nb\x0bc\x1cd\x00e",
        "12 34 !!",
    ]
    edge_cases += [
        "it's <|endoftext|> END <|ENDOFTEXT|>",
        "é ́a ΟΔΟΣ",
        "x" * 3000,
        generate_text(rng, 40_000),
    ]
    return [(5 * i - 20, text) for i, text in enumerate(texts + edge_cases)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *, clashing: bool = False
) -> DataFrame:
    """Build a three-partition DataFrame from rows in ``DOCUMENTS_SCHEMA`` order. Missing trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return (
        docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )
