"""Enrich entities with watchlist attributes. If an entity has several symbols, the first in sort order is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by


def _get_primary_listing(watchlist: DataFrame, attribute: str) -> DataFrame:
    primary_listings = watchlist.groupBy("entityname").agg(
        min_by(attribute, "symbol").alias(attribute)
    )
    return primary_listings.filter(col(attribute).isNotNull())


def with_market(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add each entity's ``market``, defaulting to "unknown"."""
    return df.join(
        _get_primary_listing(watchlist, "market"), "entityname", "left"
    ).fillna({"market": "unknown"})


def with_peer_group(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add each entity's ``peer_group``, dropping entities that have none."""
    return df.join(_get_primary_listing(watchlist, "peer_group"), "entityname")
