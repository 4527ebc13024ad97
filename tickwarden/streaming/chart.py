"""Per-minute aggregates of each series, for dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from tickwarden.functions.times import MINUTE, floor_timestamp
from tickwarden.operators.alarms import filter_valid_averages
from tickwarden.operators.windows import SERIES_KEY
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import DailyTable
from tickwarden.streaming.job import AverageStreamJob, MicroBatch

_POINT_KEY = (*SERIES_KEY, "chart_minute")
_CHART_SCHEMA = (
    "entityname string, windowtime int, chart_minute timestamp, "
    "updates bigint, low_avg double, high_avg double, last_avg double, last_seq bigint"
)


class AverageChart(AverageStreamJob):
    """Maintains ``chart``: the count, min, max and latest value of the averages per series and arrival minute.

    Late data is never dropped.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.chart = DailyTable(
            folder / "chart", _CHART_SCHEMA, _POINT_KEY, "unix_seconds(chart_minute)"
        )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        by_minute = filter_valid_averages(rows).withColumn(
            "chart_minute", floor_timestamp("published_at", MINUTE)
        )
        updates = batch.share(
            by_minute.groupBy(*_POINT_KEY).agg(
                count("*").alias("updates"),
                F.min("stockpriceavg").alias("low_avg"),
                F.max("stockpriceavg").alias("high_avg"),
                max_by("stockpriceavg", "seq").alias("last_avg"),
                F.max("seq").alias("last_seq"),
            )
        )
        existing = batch.history_for(updates, self.chart).select(
            *_POINT_KEY, struct("*").alias("shown")
        )
        merged_cols = {
            "updates": col("updates") + coalesce("shown.updates", lit(0)),
            "low_avg": least("low_avg", "shown.low_avg"),
            "high_avg": greatest("high_avg", "shown.high_avg"),
        }
        batch.upsert(
            self.chart,
            batch.share(
                updates.join(existing, list(_POINT_KEY), "left").withColumns(
                    merged_cols
                )
            ),
        )
