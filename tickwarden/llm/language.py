"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent n-grams (one to three characters) of a text or a language, with every non-letter
normalized to a space. Each document is assigned the language whose profile has the smallest out-of-place distance
to its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tickwarden.llm.arrays import SMALL_BATCH_CONF, split_by_bytes
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.sharing import share
from tickwarden.sources.scratch import materialize

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, using this many bits per code point.
_CODE_BITS = 21
_SPACE = ord(" ")
_TRAINING_SLICE_BYTES = 1 << 20
_CHARS_AT_ONCE = 1 << 20
_MAX_LANGUAGES = 1000


class _NgramCounter:
    """Character n-gram counter. Construction is expensive, so each task reuses one instance."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_space = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of ``text`` in ascending order, and their counts. N-grams never span words."""
        code_points = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), "<u4")
        partials = [
            self._count_run(code_points[i : i + _CHARS_AT_ONCE + 2])
            for i in range(0, len(code_points), _CHARS_AT_ONCE)
        ]
        if len(partials) == 1:
            return partials[0]
        ngrams, counts = map(np.concatenate, zip(*partials, strict=True))
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)

    def _count_run(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chars = self._letter_or_space[code_points].astype(np.int64)
        first = chars[:-2]
        second = chars[1:-1]
        third = chars[2:]
        bigrams = first << _CODE_BITS | second
        first_is_alpha = first != _SPACE
        second_is_alpha = second != _SPACE
        ngrams = [
            first[first_is_alpha],
            bigrams[first_is_alpha | second_is_alpha],
            (bigrams << _CODE_BITS | third)[second_is_alpha],
        ]
        return np.unique(np.concatenate(ngrams), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams per language, by descending frequency. Ties are broken by length, then code point."""

    profiles: Mapping[str, Sequence[int]]
    size: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, computed only from ``text``, replacing any columns with those names.

        The score is one minus the out-of-place distance normalized by its maximum. An n-gram missing from the
        language's profile contributes a distance of ``size``. Ties resolve to the first language in code point order.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no profiles.
        """
        input_row = struct(
            *[docs[f"`{name}`"] for name in docs.drop("lang_pred", "score").columns]
        )
        return docs.select(
            input_row.alias("given"), self._prediction(docs).alias("found")
        ).select("given.*", "found.*")

    def keep_identified(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows identified as a known language with a score of at least ``min_score``."""
        predictions = docs.select(
            struct("*").alias("given"), self._prediction(docs).alias("found")
        )
        is_identified = (col("found.lang_pred") != UNDETERMINED) & (
            col("found.score") >= min_score
        )
        return predictions.filter(is_identified).select("given.*")

    def _prediction(self, docs: DataFrame) -> Column:
        shared_model = share(docs.sparkSession, self)

        @arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _NgramCounter()
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            for texts in batches:
                yield pa.array(
                    [
                        shared_model.value._nearest(*counter.count(text.as_py()))
                        for text in texts
                    ],
                    result_type,
                )

        return predict(sanitized_text())

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary, and a rank matrix with one row per n-gram and one column per language.

        Missing ranks use a sentinel whose distance is always clipped to ``size``. The last row is for unknown n-grams.
        """
        vocabulary = np.unique(
            np.concatenate([*self.profiles.values(), [np.iinfo(np.int64).max]])
        )
        ranks = np.full(
            (len(vocabulary), len(self.profiles)),
            2 * self.size,
            np.min_scalar_type(2 * self.size),
        )
        for lang_index, ngrams in enumerate(self.profiles.values()):
            ranks[np.searchsorted(vocabulary, ngrams), lang_index] = np.arange(
                len(ngrams)
            )
        return vocabulary, ranks

    def _nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self.profiles:
            return UNDETERMINED, 0.0
        vocabulary, ranks = self._index
        doc_profile = ngrams[
            np.argsort(np.arange(len(counts)) - counts * len(counts))[: self.size]
        ]
        row_indices = np.searchsorted(vocabulary, doc_profile)
        lang_ranks = ranks[
            np.where(vocabulary[row_indices] == doc_profile, row_indices, -1)
        ]
        distances = np.minimum(
            np.abs(lang_ranks - np.arange(len(doc_profile))[:, None]), self.size
        ).sum(axis=0)
        best_index = int(distances.argmin())
        return list(self.profiles)[best_index], 1 - float(distances[best_index]) / (
            len(doc_profile) * self.size
        )


def fit_languages(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Fit language profiles on the full ``text`` of every row with a non-null ``lang``.

    Raises:
        ValueError: If there are over 1,000 languages. The limit bounds the size of the model sent to every task.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        for chunk in (
            batch[span]
            for batch in batches
            for span in split_by_bytes(batch["text"], _TRAINING_SLICE_BYTES)
        ):
            by_language = (
                pa.table(chunk)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for row in by_language.to_pylist():
                ngrams, counts = counter.count(" ".join(row["text_list"]))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(row["lang"], len(ngrams)),
                        "ngram": ngrams,
                        "n": counts,
                    }
                )

    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    counts = (
        labelled.mapInArrow(count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .sum("n")
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("sum(n)"), "ngram")
    )
    top_ngrams = counts.withColumn("rank", rank).filter(col("rank") <= size)
    ngrams_by_language = top_ngrams.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    )
    profiles = (
        materialize(ngrams_by_language, settings=SMALL_BATCH_CONF)
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError(f"lang has over {_MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)
