"""What all streaming jobs share: one checkpointed query whose micro-batches write exactly once.

Each micro-batch runs the batch operators, seeded from stored tables. A state store would hand all rows of a hot
key or shard to a single task, and a watermark would make results depend on where batches are cut.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators.feeds import AVERAGES, QUOTES
from tickwarden.operators.ingest import filter_accepted, filter_rejected
from tickwarden.operators.records import HISTORY, LIVE
from tickwarden.session import SubmitTask, side_by_side
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import DailyTable, KeyedTable
from tickwarden.sources.logs import FolderLog, Log, enforce_schema
from tickwarden.sources.replay import replay_as_log
from tickwarden.sources.scratch import materialize, scratch_scope
from tickwarden.sources.sizing import estimate_bytes

# The number under which a job stores what it is given before its stream begins.
BEFORE_FIRST_BATCH = -1

# State this many times larger than a micro-batch is worth narrowing down before it is shuffled.
_LARGE_STATE_RATIO = 4

# From this size on, a micro-batch is worth a job of its own to fill each cache.
_LARGE_BATCH_BYTES = 4 << 20


class MicroBatch:
    """The reads and writes of one micro-batch.

    Tables are read as they stood before the batch, and every write is named after the batch. So a batch that is
    retried after a crash computes the same rows and writes only what is still missing. The writes run side by
    side, and the batch is committed when all have ended.

    Attributes:
        source: Whether its rows are history or live.
        was_decoded: Whether they came as records, of which the unusable ones are already quarantined.
    """

    def __init__(
        self,
        number: int,
        source: str,
        input_bytes: int,
        start: SubmitTask,
        cleanup: ExitStack,
    ) -> None:
        self.number = number
        self.source = source
        self.was_decoded = False
        self._input_bytes = input_bytes
        self._start = start
        self._cleanup = cleanup

    def state(self, table: KeyedTable) -> DataFrame:
        """The table as the previous batch left it."""
        return table.read(before=self.number)

    def state_for(self, rows: DataFrame, table: KeyedTable) -> DataFrame:
        """At least the part of ``state`` whose first key column occurs in ``rows``.

        With far more keys than arrive in one batch, most of the table is then only scanned and never shuffled.
        """
        state, key = self.state(table), table.key[0]
        if estimate_bytes(state) <= _LARGE_STATE_RATIO * self._input_bytes:
            return state
        return state.join(materialize(rows.select(key).distinct()), key, "left_semi")

    def history_for(self, rows: DataFrame, table: DailyTable) -> DataFrame:
        """The rows that earlier batches stored under the keys of ``rows``. Only those rows' days are read."""
        keys = materialize(rows.select(*table.key).distinct())
        return table.read(self.number, table.days_of(keys)).join(
            keys, list(table.key), "left_semi"
        )

    def share(self, rows: DataFrame) -> DataFrame:
        """Cache rows that several writes need, until the batch ends.

        Writes that start beside an unfilled cache each run through all of it first, on any executor. So a large
        batch fills it beforehand.
        """
        self._cleanup.callback(rows.unpersist)
        rows.persist()
        if self._input_bytes >= _LARGE_BATCH_BYTES:
            rows.count()
        return rows

    def append(self, log: Log, rows: DataFrame) -> None:
        """Start adding ``rows`` to a log."""
        self._start(log.append, rows, self.number)

    def upsert(self, table: KeyedTable | DailyTable, rows: DataFrame) -> None:
        """Start merging ``rows`` into a table."""
        self._start(table.upsert, rows, self.number)

    def replace(self, table: KeyedTable, rows: DataFrame) -> None:
        """Start making ``rows`` the whole of a table."""
        self._start(table.replace, rows, self.number)


class StreamJob(ABC):
    """A job whose checkpoint, state and outputs live in one folder. Started again on that folder, it resumes.

    It follows a log of its ``feed``, typed or keyed. Records that it cannot read go to ``rejected_records`` with
    the reason, and a log that lacks a needed column stops it before anything is written.
    """

    feed = QUOTES

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @property
    def rejected_records(self) -> FolderLog:
        """The keyed records that could not be read."""
        return FolderLog(
            self.folder / "rejected_records", f"{self.feed.keyed}, reason string"
        )

    @abstractmethod
    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Start the writes for one micro-batch of typed rows."""

    def start(self, log: Log, every: str | None = None) -> StreamingQuery:
        """Follow a log, in micro-batches of bounded size.

        Args:
            every: The trigger interval, such as "10 seconds". Without it the job stops when it has caught up.
        """

        def run_batch(arrived: DataFrame, number: int) -> None:
            if (rows := log.rows_of(arrived)) is not None:
                self._take(rows, number)

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = log.stream().writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()

    def replay(
        self, table: DataFrame, parts: int = 2, order: Column | None = None
    ) -> Self:
        """Stream a stored table through a new job, stopping and resuming between ``parts`` ranges of ``seq``."""
        for log in replay_as_log(table, col("seq") if order is None else order, parts):
            self.start(log).awaitTermination()
        return self

    def _take(self, rows: DataFrame, number: int, source: str = LIVE) -> None:
        with _open_micro_batch(rows, number, source) as batch:
            if self.feed.holds_records(rows):
                records = batch.share(self.feed.decoded(rows))
                batch.append(self.rejected_records, filter_rejected(records))
                rows, batch.was_decoded = filter_accepted(records), True
            self.process(enforce_schema(self.feed.typed, rows), batch)


class AverageStreamJob(StreamJob):
    """A job that follows published averages. History that shares a micro-batch with live averages goes first."""

    feed = AVERAGES

    def _take(self, rows: DataFrame, number: int, source: str = LIVE) -> None:
        is_history = col("source").eqNullSafe(HISTORY)
        if "source" in rows.columns and not rows.filter(is_history).isEmpty():
            super()._take(rows.filter(is_history), 2 * number - 1, HISTORY)
            rows = rows.filter(~is_history)
        super()._take(rows, 2 * number, source)


@contextmanager
def _open_micro_batch(
    rows: DataFrame, number: int, source: str
) -> Iterator[MicroBatch]:
    with scratch_scope(), ExitStack() as cleanup, side_by_side(
        rows.sparkSession
    ) as start:
        yield MicroBatch(number, source, estimate_bytes(rows), start, cleanup)
