"""Streaming jobs must recover from a failure between batch write and commit, and process backlogs in order."""

from __future__ import annotations
from dataclasses import replace

import pytest
from tests.made_up import quotes
from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.streaming.job import StreamJob


def make_failing_before_commit(job_class):
    class FailingJob(job_class):
        def _take(self, df, batch_id):
            super()._take(df, batch_id)
            raise OSError("stopped before the commit")

    return FailingJob


def test_backlog_is_processed_in_order_without_splitting_segments(spark, folder):
    batches = []

    class RecordingJob(StreamJob):
        def process(self, df, batch):
            batches.append(sorted(row.seq for row in df.collect()))

    history_df = quotes(spark, "a:1@0 " * 36)
    log = FolderLog(folder / "a log", schemas.RAW_QUOTES)
    for segment in range(4):
        log.append(history_df.filter(f"seq div 9 = {segment}").repartition(3), segment)
    RecordingJob(folder / "job").start(
        replace(log, batch_bytes=5000)
    ).awaitTermination()
    assert batches == [
        list(range(start_seq, start_seq + 9)) for start_seq in range(0, 36, 9)
    ]
