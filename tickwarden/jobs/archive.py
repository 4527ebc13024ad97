"""Date-partitioned quote archive that stores each entity update once, even with late or duplicate arrivals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tickwarden.functions.times import day_of_epoch
from tickwarden.operators.ticks import deduplicate_quotes, is_dated_quote
from tickwarden.sources.folders import Folder, empty_dataframe

_SCHEMA = "entityname string, lastupdatedate bigint, seq bigint, currentstockprice double, quote_day date"
_UPDATE_KEY = ["entityname", "lastupdatedate"]


@dataclass(frozen=True)
class QuoteArchive:
    """A Parquet table partitioned by ``quote_day``, the UTC date of ``lastupdatedate``."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read the full archive, or return an empty DataFrame if it does not exist yet."""
        spark = self.folder.spark
        return (
            spark.read.schema(_SCHEMA).parquet(self.folder.path)
            if self.folder.exists()
            else empty_dataframe(spark, _SCHEMA)
        )

    def load(self, quotes: DataFrame) -> None:
        """Append updates that are not yet archived. Load quotes in ``seq`` order to keep the first occurrence.

        Loads are idempotent, and only the affected date partitions are read or appended to.
        """
        dated_quotes = quotes.filter(is_dated_quote())
        quote_day = day_of_epoch("lastupdatedate")
        updates = deduplicate_quotes(dated_quotes)
        if self.folder.exists():
            # Safe to collect: dated quotes span at most 115,741 days, regardless of input size.
            affected_days = dated_quotes.agg(collect_set(quote_day)).first()[0]
            existing = self.read().filter(col("quote_day").isin(affected_days))
            updates = updates.join(
                existing.select(*_UPDATE_KEY), _UPDATE_KEY, "left_anti"
            )
        rebalanced = updates.withColumn("quote_day", quote_day).hint(
            "rebalance", "quote_day"
        )
        rebalanced.write.mode("append").partitionBy("quote_day").parquet(
            self.folder.path
        )
