"""Job input feeds, supplied as either typed rows or keyed JSON records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickwarden.operators.ingest import filter_accepted, decode_averages, decode_records
from tickwarden.sources import schemas
from tickwarden.sources.logs import enforce_schema


@dataclass(frozen=True)
class Feed:
    """The schemas and decoder for one input type. Input missing a required column raises ``ValueError``.

    Attributes:
        typed: The schema that jobs operate on.
        keyed: The schema of the keyed records, if the feed supports that format.
        decode: Adds the typed columns and ``reason`` to keyed records.
    """

    typed: str
    keyed: str | None = None
    decode: Callable[[DataFrame], DataFrame] | None = None

    def holds_records(self, df: DataFrame) -> bool:
        """Return whether ``df`` is in the keyed record format."""
        return self.keyed is not None and "log_value" in df.columns

    def decoded(self, records: DataFrame) -> DataFrame:
        """Add the typed columns and ``reason`` to ``records``. Only rejected records keep their raw key and value."""
        only_if_rejected = {
            name: when(col("reason").isNotNull(), col(name))
            for name in ("log_key", "log_value")
        }
        return self.decode(enforce_schema(self.keyed, records)).withColumns(
            only_if_rejected
        )

    def typed_rows(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the typed schema, dropping records rejected during decoding."""
        return enforce_schema(
            self.typed,
            filter_accepted(self.decoded(df)) if self.holds_records(df) else df,
        )


RESPONSES = Feed(schemas.PROVIDER_PAYLOADS)
QUOTES = Feed(schemas.RAW_QUOTES, schemas.QUOTE_LOG, decode_records)
AVERAGES = Feed(schemas.AVERAGE_LOG, schemas.KEYED_RECORDS, decode_averages)
