"""The monitor's stages as separate jobs, each writing a log that the next one consumes.

By default, that log contains typed rows and is stored in the job's folder. Given a keyed log, backed by a folder or
a topic, a job writes keyed JSON records there instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickwarden.operators.alarms import filter_alarms, plan_series_blocks
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.ingest import filter_invalid_quotes
from tickwarden.operators.monitor import plan_quote_blocks
from tickwarden.rules import Rules
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import FolderLog, Log
from tickwarden.streaming.job import (
    BEFORE_FIRST_BATCH,
    AverageStreamJob,
    MicroBatch,
    StreamJob,
)
from tickwarden.streaming.outputs import (
    append_averages,
    append_deduped_quotes,
    append_series,
)
from tickwarden.streaming.stages import DedupStage, DeviationStage, WindowStage


class QuoteDeduplicator(StreamJob):
    """Appends deduplicated quotes to ``kept_quotes`` and quarantines invalid ones.

    Args:
        latest_log: A second sink for the same quotes, such as a compacted topic that retains the latest per key.
    """

    def __init__(
        self,
        folder: Folder,
        kept_quotes: Log | None = None,
        latest_log: Log | None = None,
    ) -> None:
        super().__init__(folder)
        self.kept_quotes = kept_quotes or FolderLog(
            folder / "kept_quotes", schemas.KEPT_QUOTES
        )
        self.latest_log = latest_log
        self.rejects = FolderLog(folder / "rejected_quotes", schemas.REJECTED_QUOTES)
        self.dedup = DedupStage(folder)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        blocks = Blocks.plan(rows, "seq", ["record_key"])
        deduped = self.dedup.keep(rows, blocks, batch)
        for log in filter(None, (self.kept_quotes, self.latest_log)):
            append_deduped_quotes(batch, log, deduped, blocks)
        if not batch.was_decoded:
            batch.append(self.rejects, filter_invalid_quotes(rows))


class LatestQuoteKeeper(StreamJob):
    """Upserts the latest accepted quote per key into ``latest_quotes``."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.dedup = DedupStage(folder)
        self.latest_quotes = self.dedup.latest_quotes

    def restore(self, quote_store: DataFrame) -> None:
        """Initialize state from a snapshot that has no ``seq`` column. No-op if the job already has state."""
        if not self.latest_quotes.versions():
            self.latest_quotes.replace(
                quote_store.withColumn("seq", lit(None).cast("bigint")),
                BEFORE_FIRST_BATCH,
            )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.dedup.keep(rows, Blocks.plan(rows, "seq", ["record_key"]), batch)


class RunningAverager(StreamJob):
    """Appends the window's running average to ``averages`` for every on-time quote and every rule.

    The job deduplicates its input, so it can consume either raw quotes or the output of a ``QuoteDeduplicator``.
    """

    def __init__(
        self, folder: Folder, rules: Rules, averages: Log | None = None
    ) -> None:
        super().__init__(folder)
        self.rules = rules
        self.averages = averages or FolderLog(folder / "averages", schemas.AVERAGES)
        self.dedup = DedupStage(folder)
        self.windowing = WindowStage(folder)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        blocks = plan_quote_blocks(rows, window_sizes=len(self.rules))
        admission = self.windowing.admit(
            self.dedup.keep(rows, blocks, batch), self.rules, blocks, batch
        )
        averages, _ = self.windowing.average_each(admission, batch)
        append_averages(batch, self.averages, averages, blocks)


class DeviationAlarmer(AverageStreamJob):
    """Consumes published averages and appends those that deviate by at least their tolerance to ``alarms``."""

    def __init__(self, folder: Folder, rules: Rules, alarms: Log | None = None) -> None:
        super().__init__(folder)
        self.rules = rules
        self.alarms = alarms or FolderLog(folder / "alarms", schemas.ALARMS)
        self.deviation = DeviationStage(folder)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        blocks = plan_series_blocks(rows)
        alarms = filter_alarms(
            self.deviation.score_log(rows, batch, blocks), self.rules
        )
        append_series(batch, self.alarms, alarms, "deviation", blocks)
