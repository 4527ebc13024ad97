"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python code: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and handles IDs that are null or shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
