"""Restate stored window averages to include quotes that arrived after the grace period."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from tickwarden.operators.monitor import Monitor
from tickwarden.operators.windows import WINDOW_KEY, is_on_time
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable
from tickwarden.sources.scratch import materialize, scratch_scope

_SCHEMA = (
    "entityname string, windowtime int, window_start bigint, "
    "published_count bigint, published_avg double, restated_count bigint, restated_avg double"
)


def compute_window_versions(monitor: Monitor) -> DataFrame:
    """Compute each window's published (on-time quotes) and restated (all deduplicated quotes) count and average."""
    published_price = when(is_on_time(monitor.unit), col("currentstockprice"))
    return monitor.windowed.groupBy(*WINDOW_KEY).agg(
        count(published_price).alias("published_count"),
        avg(published_price).alias("published_avg"),
        count("*").alias("restated_count"),
        avg("currentstockprice").alias("restated_avg"),
    )


def filter_restated_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that have at least one late quote."""
    return windows.filter(col("restated_count") > col("published_count"))


@scratch_scope()
def restate_windows(monitor: Monitor, folder: Folder) -> KeyedTable:
    """Write the on-time windows, then upsert the restated ones, inserting windows that had only late quotes.

    Each step creates a separate table version, so the originally published values remain readable.
    """
    table = KeyedTable(folder, _SCHEMA, WINDOW_KEY)
    windows = materialize(compute_window_versions(replace(monitor)))
    as_published = {
        "restated_count": col("published_count"),
        "restated_avg": col("published_avg"),
    }
    table.replace(
        windows.filter(col("published_count") > 0).withColumns(as_published),
        table.next_version(),
    )
    table.upsert(filter_restated_windows(windows), table.next_version())
    return table
