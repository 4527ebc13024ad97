"""Streaming window averages for consumers that do not need an update per quote."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, unix_seconds

from tickwarden.functions.numbers import is_finite
from tickwarden.functions.times import MINUTE, floor_to
from tickwarden.operators.ingest import QUOTE_FIELDS
from tickwarden.operators.monitor import plan_quote_blocks
from tickwarden.operators.scan import as_of_join
from tickwarden.operators.windows import (
    SERIES_KEY,
    TOTAL_COLUMNS,
    WINDOW_KEY,
    Clock,
    with_average,
)
from tickwarden.rules import Rules
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import DailyTable, KeyedTable
from tickwarden.sources.logs import FolderLog
from tickwarden.streaming.job import MicroBatch, StreamJob
from tickwarden.streaming.stages import DedupStage, WindowStage

_CLOSED_WINDOWS_SCHEMA = (
    "entityname string, windowtime int, window_start bigint, "
    "closed_by_seq bigint, stockpricecounter bigint, stockpriceavg double"
)
_PUBLISHED_SCHEMA = "entityname string, windowtime int, published_through bigint"
_UPDATES_SCHEMA = "entityname string, currentstockprice double, lastupdatedate bigint"
_HOPPING_TOTALS_SCHEMA = "entityname string, window_start bigint, stockpricecounter bigint, stockpriceaccumulator double"


class TumblingAverager(StreamJob):
    """Maintains a table of tumbling window aggregates, upserting each affected window once per micro-batch."""

    def __init__(self, folder: Folder, rules: Rules) -> None:
        super().__init__(folder)
        self.rules = rules
        self.dedup = DedupStage(folder)
        self.windowing = WindowStage(folder)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        blocks = plan_quote_blocks(batch_df)
        deduped_df = self.dedup.keep(batch_df, blocks, batch)
        self.windowing.add_all(
            self.windowing.admit(deduped_df, self.rules, blocks, batch), batch
        )

    def averages(self) -> DataFrame:
        """Return the quote count and average price of each window, open or closed."""
        return with_average(self.windowing.windows.read()).select(
            *WINDOW_KEY, "stockpricecounter", "stockpriceavg"
        )


class WindowCloser(StreamJob):
    """Appends each window to ``closed_windows`` exactly once, when its grace period expires in per-entity stream time.

    The only state retained for closed windows is the latest window start per series, stored in ``published``.
    After a restart with a longer grace period, closed windows stay closed; with a shorter one, the entity's
    next quote closes any overdue windows.
    """

    def __init__(self, folder: Folder, rules: Rules) -> None:
        super().__init__(folder)
        self.rules = rules
        self.closed_windows = FolderLog(
            folder / "closed_windows", _CLOSED_WINDOWS_SCHEMA
        )
        self.published = KeyedTable(folder / "published", _PUBLISHED_SCHEMA, SERIES_KEY)
        self.dedup = DedupStage(folder)
        self.windowing = WindowStage(folder, Clock.ENTITY, reopening=False)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        blocks = plan_quote_blocks(batch_df, Clock.ENTITY)
        deduped_df = self.dedup.keep(batch_df, blocks, batch)
        admission = self.windowing.admit(deduped_df, self.rules, blocks, batch)
        expired_df = self.windowing.add_all(admission, batch).join(
            batch.state_for(deduped_df, self.published), [*SERIES_KEY], "left"
        )
        is_unpublished = col("window_start") > coalesce("published_through", lit(-1))
        closed_df = batch.share(with_average(expired_df.filter(is_unpublished)))
        batch.upsert(
            self.published,
            closed_df.groupBy(*SERIES_KEY).agg(
                F.max("window_start").alias("published_through")
            ),
        )

        # A window is closed by the first quote whose stream time reaches its deadline: an as-of join on negated time.
        # All deadlines are multiples of the step, so flooring stream time to the step does not change the result.
        step_seconds = MINUTE * max(
            math.gcd(
                *[
                    minutes
                    for rule in self.rules
                    for minutes in (rule.windowtime, rule.grace)
                ]
            ),
            1,
        )
        deadline = col("window_start") + (col("windowtime") + col("grace")) * MINUTE
        negated_stream_time = (-floor_to("stream_time", step_seconds)).alias(
            "countdown"
        )
        stream_times_df = admission.clocked.groupBy(
            "entityname", negated_stream_time
        ).agg(F.min("seq").alias("closed_by_seq"))
        reversed_blocks = blocks.reordered(deduped_df, "lastupdatedate").negated(
            "countdown"
        )
        closed_with_seq_df = as_of_join(
            closed_df.withColumn("countdown", -deadline),
            stream_times_df,
            reversed_blocks,
            ["entityname"],
        )
        batch.append(self.closed_windows, closed_with_seq_df)


class HoppingAverager(StreamJob):
    """Maintains hopping window averages, deduplicating quotes by entity, event time and price across micro-batches.

    Previously counted quotes and window totals are partitioned by day, so a batch reads only the days it affects.

    Args:
        width: Window duration in minutes.
        hop: Interval between consecutive window starts, in minutes.
        max_offset: Quotes with an event time more than this many seconds before or after their arrival are dropped.
    """

    def __init__(
        self, folder: Folder, width: int = 15, hop: int = 5, max_offset: int = 1800
    ) -> None:
        super().__init__(folder)
        folder.claim(f"{width} {hop}")
        self.width = width
        self.hop = hop
        self.max_offset = max_offset
        self.updates = DailyTable(
            folder / "updates", _UPDATES_SCHEMA, QUOTE_FIELDS, "lastupdatedate"
        )
        self.windows = DailyTable(
            folder / "windows",
            _HOPPING_TOTALS_SCHEMA,
            ("entityname", "window_start"),
            "window_start",
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        arrival_time = unix_seconds("received_at")
        event_time = col("lastupdatedate")
        is_within_max_offset = event_time.between(
            arrival_time - self.max_offset, arrival_time + self.max_offset
        )
        valid_df = batch_df.filter(
            col("entityname").isNotNull()
            & is_finite("currentstockprice")
            & is_within_max_offset
        )
        new_quotes_df = batch.share(
            valid_df.select(*QUOTE_FIELDS).subtract(
                batch.history_for(valid_df, self.updates)
            )
        )
        batch.upsert(self.updates, new_quotes_df)

        latest_start = floor_to(event_time, self.hop * MINUTE)
        window_starts = sequence(
            latest_start, latest_start - self.width * MINUTE, lit(-self.hop * MINUTE)
        )
        exploded_df = new_quotes_df.withColumn("window_start", explode(window_starts))
        increments_df = exploded_df.filter(
            event_time < col("window_start") + self.width * MINUTE
        ).select(
            *self.windows.key,
            lit(1).alias(TOTAL_COLUMNS[0]),
            col("currentstockprice").alias(TOTAL_COLUMNS[1]),
        )
        grouped_by_window = increments_df.unionByName(
            batch.history_for(increments_df, self.windows)
        ).groupBy(*self.windows.key)
        batch.upsert(
            self.windows,
            batch.share(
                grouped_by_window.agg(
                    *[F.sum(col_name).alias(col_name) for col_name in TOTAL_COLUMNS]
                )
            ),
        )

    def averages(self) -> DataFrame:
        """Return the current quote count and average price of each window."""
        return with_average(self.windows.read()).drop("stockpriceaccumulator")
