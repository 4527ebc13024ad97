"""Check that a batch that may reopen windows looks up only the windows that can exist in the history."""

from __future__ import annotations

from tests.made_up import feed, quotes
from tickwarden import WindowRule
from tickwarden.streaming.chain import RunningAverager
from tickwarden.streaming.job import MicroBatch


def test_rule_change_skips_history_lookup_for_windows_newer_than_prior_batches(
    spark, folder, monkeypatch
):
    requested_window_starts = []
    original_history_for = MicroBatch.history_for

    def spy_history_for(batch, df, table):
        requested_window_starts.extend(row.window_start for row in df.collect())
        return original_history_for(batch, df, table)

    monkeypatch.setattr(MicroBatch, "history_for", spy_history_for)
    quotes_df = quotes(
        spark, "a:100@0 a:100@1200 a:200@1 a:300@1201 a:100@1500 a:100@90000"
    )
    feed(RunningAverager(folder, (WindowRule(5, 5, 0.0),)), quotes_df.filter("seq < 2"))
    long_grace_job = RunningAverager(folder, (WindowRule(5, 60, 0.0),))
    feed(long_grace_job, quotes_df.filter("seq >= 2"))
    assert sorted(requested_window_starts) == [0, 1200]
    averages = [
        row.stockpriceavg
        for row in long_grace_job.averages.read().orderBy("seq").collect()
    ]
    assert averages == [100, 100, 150, 200, 100, 100]
