"""Test that streaming results are independent of batch boundaries and that jobs recover from mid-batch failures."""

from __future__ import annotations

import json
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tests.comparing import assert_same_rows, run_sql, run_sql_as_tuples
from tests.made_up import feed, make_df, epoch_to_datetime, quotes
from tickwarden import WindowRule
from tickwarden.operators.ingest import decode_valid_quotes
from tickwarden.operators.records import decode_series_records
from tickwarden.plans import ingest, live, monitor
from tickwarden.plans.definitions import LOGGED_QUOTES_CTE, build_monitor_ctes
from tickwarden.session import clone_session
from tickwarden.sources import schemas
from tickwarden.sources.replay import replay_as_log
from tickwarden.sources.tables import Tables
from tickwarden.streaming.alerts import AlarmConfirmer, AlarmThrottle
from tickwarden.streaming.chain import (
    DeviationAlarmer,
    LatestQuoteKeeper,
    QuoteDeduplicator,
    RunningAverager,
)
from tickwarden.streaming.ewma import EwmaAlarmer
from tickwarden.streaming.feed_watch import HeavyKeyWatch, SilenceWatch
from tickwarden.streaming.monitor import PriceMonitor, QuotePublisher
from tickwarden.streaming.windows import HoppingAverager, TumblingAverager, WindowCloser

FIVE_MINUTE_RULES = (WindowRule(5, 5, 0.0),)


class UnreachableLog:
    """Stub sink that fails on every write."""

    is_keyed = True

    def append(self, df, segment):
        raise OSError("the output is unreachable")


def test_monitor_writes_exactly_once_after_mid_batch_failure(rough, folder):
    for step, log in enumerate(replay_as_log(rough.quote_log, col("seq"), parts=3)):
        if step == 1:
            with pytest.raises(StreamingQueryException, match="unreachable"):
                PriceMonitor(folder, rough.rules, alarms=UnreachableLog()).start(
                    log
                ).awaitTermination()
            assert (folder / "averages").numbered("segment") == [0, 1]
        job = PriceMonitor(folder, rough.rules)
        job.start(log).awaitTermination()

    def assert_matches_stage(actual_df, stage):
        statement = f"WITH {build_monitor_ctes(LOGGED_QUOTES_CTE)} SELECT {', '.join(actual_df.columns)} FROM {stage}"
        assert_same_rows(actual_df, run_sql(rough.folder, statement))

    assert_matches_stage(
        job.rejected_records.read(), "records WHERE reason IS NOT NULL"
    )
    assert_matches_stage(decode_valid_quotes(job.kept_quotes.read()), "kept")
    assert_matches_stage(
        job.dedup.latest_quotes.read(),
        "kept QUALIFY seq = max(seq) OVER (PARTITION BY record_key)",
    )
    assert_matches_stage(
        decode_series_records(job.averages.read(), "stockpriceavg").drop(
            "series_key", "log_value"
        ),
        "averages",
    )
    assert_matches_stage(
        decode_series_records(job.alarms.read(), "deviation").drop(
            "series_key", "log_value"
        ),
        "alarms",
    )


def test_dedup_average_and_alarm_jobs_chain_through_output_logs(rough, folder):
    dedup = QuoteDeduplicator(folder / "dedup")
    averager = RunningAverager(folder / "averager", rough.rules)
    alarmer = DeviationAlarmer(folder / "alarmer", rough.rules)
    for log in replay_as_log(rough.raw_quotes, col("seq"), parts=2):
        for job, source in [
            (dedup, log),
            (averager, dedup.kept_quotes),
            (alarmer, averager.averages),
        ]:
            job.start(source).awaitTermination()
    assert_same_rows(
        alarmer.alarms.read(), run_sql(rough.folder, monitor.PRICE_ALARMS_SQL)
    )
    assert dedup.rejects.read().select("reason").distinct().count() == 4


def test_window_is_evicted_after_all_shards_pass_it_and_restored_for_new_shard(
    spark, folder
):
    quotes_df = quotes(spark, "a:10@0 b:1@0#1 a:2@600 b:1@600#1 a:30@1#2")
    job = TumblingAverager(folder, FIVE_MINUTE_RULES)
    feed(job, quotes_df.filter("seq <= 2"))
    assert job.windowing.open_windows.read().filter("window_start = 0").count() == 2
    feed(job, quotes_df.filter("seq = 3"))
    assert job.windowing.open_windows.read().filter("window_start = 0").isEmpty()
    feed(job, quotes_df.filter("seq = 4"))
    assert_same_rows(
        job.averages().filter("entityname = 'a'"),
        [("a", 5, 0, 2, 20.0), ("a", 5, 600, 1, 2.0)],
    )


def test_idle_shard_does_not_block_eviction_and_restores_windows_across_days(
    spark, folder
):
    quotes_df = quotes(spark, "a:10@0#1 a:20@86400 a:1@200000 a:30@1#1 a:40@86401#1")
    job = TumblingAverager(folder, FIVE_MINUTE_RULES)
    for batch_filter in ("seq <= 1", "seq = 2"):
        feed(job, quotes_df.filter(batch_filter))
    assert job.windowing.open_windows.read().count() == 1
    for batch_filter in ("seq = 3", "seq = 4"):
        feed(job, quotes_df.filter(batch_filter))
    assert_same_rows(
        job.averages(),
        [("a", 5, 0, 2, 20.0), ("a", 5, 86400, 2, 30.0), ("a", 5, 199800, 1, 1.0)],
    )


def test_restart_with_longer_grace_period_reopens_windows_with_their_totals(
    spark, folder
):
    quotes_df = quotes(spark, "a:10@0 a:2@600 a:30@1")
    feed(TumblingAverager(folder, FIVE_MINUTE_RULES), quotes_df.filter("seq <= 1"))
    job = TumblingAverager(folder, (WindowRule(5, 60, 0.0),))
    feed(job, quotes_df.filter("seq = 2"))
    assert_same_rows(job.averages(), [("a", 5, 0, 2, 20.0), ("a", 5, 600, 1, 2.0)])


def test_upsert_reads_and_writes_only_affected_keys(spark, folder):
    class SpyUpserter(LatestQuoteKeeper):
        def process(self, df, batch):
            self.keys_read = batch.state_for(df, self.latest_quotes).count()
            super().process(df, batch)

    job = SpyUpserter(folder)
    job.restore(
        make_df(
            spark,
            schemas.QUOTE_STORE,
            [(f"k{n}", "old", float(n), n) for n in range(20_000)],
        )
    )
    feed(job, quotes(spark, "k7:1@7 k8:1@9 new:1@0"))
    assert job.keys_read == 2 and job.latest_quotes.read().count() == 20_001
    changes_df = spark.read.parquet(f"{job.latest_quotes.folder.path}/changes=0")
    assert_same_rows(changes_df, [("k8", "k8", 1.0, 9, 1), ("new", "new", 1.0, 0, 2)])


def test_publisher_deduplicates_responses_across_batches(rough, folder):
    job = QuotePublisher(folder, rough.watchlist)
    feed(job, rough.provider_payloads.filter("seq < 1500"))
    feed(job, rough.provider_payloads)
    published_df = decode_valid_quotes(job.quote_log.read()).drop(
        "shard", "received_at"
    )
    polls = run_sql_as_tuples(rough.folder, ingest.WATCHLIST_JOIN_SQL)
    assert_same_rows(
        published_df,
        [
            (seq, json.dumps(name), name, price, time)
            for seq, _, name, price, time in polls
        ],
    )
    rejects_df = job.rejects.read().select("seq", "symbol", "entityname", "reason")
    assert_same_rows(rejects_df, run_sql(rough.folder, ingest.PAYLOAD_REJECTS_SQL))


def test_hopping_windows_handle_out_of_order_quotes(rough, folder):
    job = HoppingAverager(folder).replay(rough.raw_quotes, order=F.hash("seq"))
    assert_same_rows(
        job.averages(), run_sql(rough.folder, live.STREAM_HOPPING_AVERAGE_SQL)
    )


def test_hopping_windows_accept_late_quotes_and_ignore_duplicates(spark, folder):
    quotes_df = quotes(spark, "a:10@100000 a:11@100001 b:20@1000 a:10@100000")
    job = HoppingAverager(folder)
    for seq in range(4):
        feed(job, quotes_df.filter(col("seq") == seq))
    expected = [("a", start, 2, 10.5) for start in (99300, 99600, 99900)] + [
        ("b", n * 300, 1, 20.0) for n in (1, 2, 3)
    ]
    assert_same_rows(job.averages(), expected)


def test_restart_with_longer_grace_period_does_not_republish_windows(spark, folder):
    quotes_df = quotes(spark, "a:10@0 a:2@600 a:30@1 a:5@9000")
    feed(WindowCloser(folder, FIVE_MINUTE_RULES), quotes_df.filter("seq <= 1"))
    job = WindowCloser(folder, (WindowRule(5, 60, 0.0),))
    feed(job, quotes_df.filter("seq > 1"))
    assert_same_rows(
        job.closed_windows.read(), [("a", 5, 0, 1, 1, 10.0), ("a", 5, 600, 3, 1, 2.0)]
    )
    assert_same_rows(job.windowing.open_windows.read(), [("a", 5, 9000, 1, 5.0)])
    assert not job.windowing.windows.folder.exists()


def test_restart_with_shorter_grace_period_publishes_expired_windows_on_next_quote(
    spark, folder
):
    quotes_df = quotes(spark, "a:10@0 a:2@600 b:7@0 b:8@600 a:5@9000 b:9@601")
    feed(WindowCloser(folder, (WindowRule(5, 60, 0.0),)), quotes_df.filter("seq <= 3"))
    job = WindowCloser(folder, FIVE_MINUTE_RULES)
    for seq in (4, 5):
        feed(job, quotes_df.filter(col("seq") == seq))
    expected = [
        ("a", 5, 0, 4, 1, 10.0),
        ("a", 5, 600, 4, 1, 2.0),
        ("b", 5, 0, 5, 1, 7.0),
    ]
    assert_same_rows(job.closed_windows.read(), expected)


def test_alarm_is_confirmed_once_when_confirming_alarms_arrive_late(spark, folder):
    def make_alarms(first_seq, *sizes_and_times):
        rows = [
            (first_seq + n, "a", size, 1.0, epoch_to_datetime(time))
            for n, (size, time) in enumerate(sizes_and_times)
        ]
        return make_df(spark, schemas.AVERAGE_LOG, rows)

    job = AlarmConfirmer(
        folder, tuple(WindowRule(size, size, 0.0) for size in (5, 10, 15))
    )
    feed(
        job,
        make_alarms(
            0, (5, 0), (10, 0), (15, 0), (5, 1000), (10, 940), (5, 1001), (5, 90_000)
        ),
    )
    assert job.confirmed.read().isEmpty()
    feed(job, make_alarms(10, (15, 1060)))
    feed(job, make_alarms(20, (15, 1000)))
    assert_same_rows(job.confirmed.read(), [(3, "a", epoch_to_datetime(1000), 0.0)])


def test_throttling_continuous_alarms_matches_sequential_reference(splitting, folder):
    times = [97 * seq - (4000 if seq % 7 == 3 else 0) for seq in range(400)]
    log = make_df(
        splitting,
        schemas.AVERAGE_LOG,
        [(seq, "a", 5, 1.0, epoch_to_datetime(time)) for seq, time in enumerate(times)],
    )
    sent_seqs = [1]
    for seq in range(2, len(times)):
        if times[seq] - times[sent_seqs[-1]] >= 900:
            sent_seqs.append(seq)
    notifications_df = (
        AlarmThrottle(folder, FIVE_MINUTE_RULES).replay(log).notifications.read()
    )
    assert_same_rows(
        notifications_df.select("seq", "held_back"),
        [(b, b - a - 1) for a, b in pairwise([0, *sent_seqs])],
    )


def test_throttle_and_ewma_preserve_state_across_arrow_batches(spark, rough_dir):
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    )
    assert_same_rows(
        live.stream_alarm_cooldown(session, rough_dir),
        run_sql(rough_dir, live.STREAM_ALARM_COOLDOWN_SQL),
    )
    assert_same_rows(
        live.stream_ewma_alarms(session, rough_dir),
        reference_ewma_alarms(rough_dir, half_life=300),
    )


def test_ongoing_silence_is_reported_and_closed_when_quotes_resume(spark, folder):
    quotes_df = quotes(spark, "a:1@0 b:1@1 c:1@0 b:1@601 a:1@700 c:1@600")
    job = SilenceWatch(folder)
    feed(job, quotes_df.filter("seq <= 3"))
    assert_same_rows(
        job.silences(),
        [("a", epoch_to_datetime(0), None), ("c", epoch_to_datetime(0), None)],
    )
    feed(job, quotes_df.filter("seq > 3"))
    assert_same_rows(
        job.silences(), [("a", epoch_to_datetime(0), epoch_to_datetime(700))]
    )


def reference_ewma_alarms(data_dir, half_life):
    query = """SELECT seq, entityname, currentstockprice, lastupdatedate FROM raw_quotes
                WHERE entityname IS NOT NULL AND isfinite(currentstockprice) AND currentstockprice > 0
                  AND lastupdatedate >= 0 ORDER BY seq"""
    state, alarms = {}, []
    for seq, name, price, time in run_sql_as_tuples(data_dir, query):
        baseline, last_time = state.setdefault(name, (price, time))
        if time > last_time:
            if abs(baseline - price) / baseline >= 0.01:
                alarms.append(
                    (seq, name, price, baseline, abs(baseline - price) / baseline)
                )
            decay = 2 ** ((last_time - time) / half_life)
            state[name] = decay * baseline + (1 - decay) * price, time
    assert len(alarms) > 20
    return alarms


def test_ewma_alarms_match_sequential_reference(spark, rough_dir):
    assert_same_rows(
        live.stream_ewma_alarms(spark, rough_dir),
        reference_ewma_alarms(rough_dir, half_life=300),
    )


def test_ewma_alarms_match_reference_when_entity_is_split_into_blocks(
    splitting, rough_dir, folder
):
    # Test blocks span minutes rather than many hours, so scale the default half-life down proportionally.
    job = EwmaAlarmer(folder, half_life=10).replay(
        Tables(splitting, rough_dir).raw_quotes
    )
    assert_same_rows(job.alarms.read(), reference_ewma_alarms(rough_dir, half_life=10))


def test_detects_heavy_hitters_when_key_cardinality_exceeds_state_capacity(
    spark, folder
):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 31 = 1 THEN 'heavy' WHEN id % 47 = 1 THEN 'light' END"
    )
    records_df = spark.range(60_000).select(
        col("id").alias("seq"),
        (col("id") % 2).cast("int").alias("shard"),
        coalesce(key, when(col("id") % 100 > 0, col("id").cast("string"))).alias(
            "record_key"
        ),
    )
    true_counts = Counter(
        (row.shard, row.record_key) for row in records_df.dropna().collect()
    )
    job = HeavyKeyWatch(folder).replay(records_df, parts=3)
    detected = job.heavy_keys().collect()
    assert {(row.shard, row.record_key) for row in detected} == {
        (0, "flood"),
        (1, "flood"),
        (0, "heavy"),
        (1, "heavy"),
    }
    for row in detected:
        assert row.shard_records == sum(
            count for (shard, _), count in true_counts.items() if shard == row.shard
        )
        assert (
            0
            <= true_counts[row.shard, row.record_key] - row.estimated_records
            <= row.shard_records / job.capacity
        )
    assert job.summaries.read().agg(F.max(F.size("keys"))).first()[0] <= job.capacity
