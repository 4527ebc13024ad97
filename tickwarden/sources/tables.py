"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwarden.rules import Rules, rules_from_table
from tickwarden.sources import schemas


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema. ``seq`` is a row's position in its own log."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def raw_quotes(self) -> DataFrame:
        """Historical quotes, typed but not cleaned."""
        return self._read("raw_quotes", schemas.RAW_QUOTES)

    @cached_property
    def quote_log(self) -> DataFrame:
        """The raw log, with binary keys and values."""
        return self._read("quote_log", schemas.QUOTE_LOG)

    @cached_property
    def provider_payloads(self) -> DataFrame:
        """Ingested provider responses, one per poll. May contain duplicates."""
        return self._read("provider_payloads", schemas.PROVIDER_PAYLOADS)

    @cached_property
    def watchlist(self) -> DataFrame:
        """The symbols to monitor, with their entity, market and peer group."""
        return self._read("watchlist", schemas.WATCHLIST)

    @cached_property
    def rules(self) -> Rules:
        """The validated window rules."""
        return rules_from_table(self._read("window_rules", schemas.WINDOW_RULES))

    @cached_property
    def quote_store(self) -> DataFrame:
        """A snapshot of the latest accepted quote per key, from a previous run."""
        return self._read("quote_store", schemas.QUOTE_STORE)

    @cached_property
    def average_log(self) -> DataFrame:
        """The averages published by a previous run."""
        return self._read("average_log", schemas.AVERAGE_LOG)

    @cached_property
    def tolerance_changes(self) -> DataFrame:
        """Tolerance updates for individual series."""
        return self._read("tolerance_changes", schemas.TOLERANCE_CHANGES)

    @cached_property
    def alarm_subscriptions(self) -> DataFrame:
        """User-defined tolerances per series."""
        return self._read("alarm_subscriptions", schemas.ALARM_SUBSCRIPTIONS)

    @cached_property
    def quote_reviews(self) -> DataFrame:
        """Manual review labels indicating whether a quote's price was wrong."""
        return self._read("quote_reviews", schemas.QUOTE_REVIEWS)
