"""The streaming monitor: provider responses to the raw log, and the raw log to averages and alarms."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwarden.jobs.publish import DEFAULT_SHARDS, build_raw_log_records
from tickwarden.operators.alarms import filter_alarms
from tickwarden.operators.feeds import RESPONSES
from tickwarden.operators.ingest import (
    extract_distinct_polls,
    filter_invalid_quotes,
    filter_rejected,
    plan_symbol_blocks,
    join_watchlist,
)
from tickwarden.operators.monitor import plan_quote_blocks
from tickwarden.operators.records import HISTORY
from tickwarden.operators.windows import Clock, TimeUnit
from tickwarden.rules import Rules
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import DailyTable
from tickwarden.sources.logs import FolderLog, Log
from tickwarden.streaming.job import BEFORE_FIRST_BATCH, MicroBatch, StreamJob
from tickwarden.streaming.outputs import (
    append_averages,
    append_deduped_quotes,
    append_series,
)
from tickwarden.streaming.stages import DedupStage, DeviationStage, WindowStage


class QuotePublisher(StreamJob):
    """Publishes a quote for each parseable response for a watchlist symbol, and quarantines all other responses.

    A response can be redelivered at any time, so ``seen`` stores every ``seq``, partitioned by fetch date.

    Args:
        quote_log: The raw log to write to. Defaults to a log in the job's folder.
    """

    feed = RESPONSES

    def __init__(
        self,
        folder: Folder,
        watchlist: DataFrame,
        quote_log: Log | None = None,
        shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(folder)
        self.watchlist = watchlist
        self.shards = shards
        self.quote_log = quote_log or FolderLog(folder / "quote_log", schemas.QUOTE_LOG)
        self.rejects = FolderLog(
            folder / "rejected_payloads", schemas.REJECTED_PAYLOADS
        )
        seen_schema = "seq bigint, fetched_at timestamp"
        self.seen = DailyTable(
            folder / "seen",
            seen_schema,
            ("seq", "fetched_at"),
            "unix_seconds(fetched_at)",
        )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        unseen = batch.share(
            extract_distinct_polls(rows).join(
                batch.history_for(rows, self.seen), "seq", "left_anti"
            )
        )
        polls = join_watchlist(unseen, self.watchlist, plan_symbol_blocks(rows))
        batch.upsert(self.seen, unseen)
        batch.append(self.quote_log, build_raw_log_records(polls, self.shards))
        batch.append(self.rejects, filter_rejected(polls))


class PriceMonitor(StreamJob):
    """Runs all stages in one query, from the raw log to deduplicated quotes, averages and alarms as keyed JSON.

    Each of the three outputs can be a topic or a folder, and defaults to a log in the job's folder. Records that
    cannot be decoded go to ``rejected_records`` in that folder, and invalid typed quotes to ``rejected_quotes``.
    """

    def __init__(
        self,
        folder: Folder,
        rules: Rules,
        clock: Clock = Clock.SHARD,
        unit: TimeUnit = TimeUnit.SECONDS,
        *,
        kept_quotes: Log | None = None,
        averages: Log | None = None,
        alarms: Log | None = None,
    ) -> None:
        super().__init__(folder)
        self.rules = rules
        self.kept_quotes = kept_quotes or FolderLog(
            folder / "kept_quotes", schemas.QUOTE_LOG
        )
        self.averages = averages or FolderLog(
            folder / "averages", schemas.SERIES_RECORDS
        )
        self.alarms = alarms or FolderLog(folder / "alarms", schemas.SERIES_RECORDS)
        self.rejected_quotes = FolderLog(
            folder / "rejected_quotes", schemas.REJECTED_QUOTES
        )
        self.dedup = DedupStage(folder)
        self.windowing = WindowStage(folder, clock, unit)
        self.deviation = DeviationStage(folder)
        self._history_begun = folder / "_history_begun"
        self._history_done = folder / "_history_done"

    def publish_history(self, quotes: DataFrame) -> Self:
        """Backfill averages and alarms from historical quotes in one batch job, before the stream starts.

        The stream resumes from the resulting state (latest quotes, clocks, windows and averages) without rereading
        the history. Once the backfill has completed, further calls are no-ops.
        """
        if not self._history_done.exists():
            if (self.folder / "checkpoint").exists():
                raise ValueError(
                    f"the monitor in {self.folder.path} is already live; history must come first"
                )
            self._history_begun.create()
            self._take(quotes, BEFORE_FIRST_BATCH, HISTORY)
            self._history_done.create()
        return self

    def start(self, log: Log, trigger_interval: str | None = None) -> StreamingQuery:
        if self._history_begun.exists() and not self._history_done.exists():
            raise ValueError(
                f"the history of {self.folder.path} is only partly published; publish it again first"
            )
        return super().start(log, trigger_interval)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        blocks = plan_quote_blocks(rows, self.windowing.clock, len(self.rules))
        if not batch.was_decoded:
            batch.append(self.rejected_quotes, filter_invalid_quotes(rows))
        deduped = self.dedup.keep(rows, blocks, batch)
        if batch.source != HISTORY:
            append_deduped_quotes(batch, self.kept_quotes, deduped, blocks)
        admission = self.windowing.admit(deduped, self.rules, blocks, batch)
        scored = self.deviation.score_quotes(self.windowing, admission, batch)
        append_averages(batch, self.averages, scored, blocks)
        append_series(
            batch, self.alarms, filter_alarms(scored, self.rules), "deviation", blocks
        )
