"""Check that streaming jobs consume each other's output, as typed rows or keyed records, from folders or topics."""

from __future__ import annotations

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import feed, make_df, epoch_to_datetime, quotes
from tickwarden import WindowRule, cli
from tickwarden.jobs.publish import publish_alarms, publish_averages, publish_quotes
from tickwarden.operators.feeds import AVERAGES, QUOTES
from tickwarden.operators.ingest import decode_valid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import decode_series_records, encode_quote_records
from tickwarden.operators.windows import Clock
from tickwarden.plans.monitor import PAYLOADS_TO_ALARMS_SQL
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import FolderLog, TopicLog, to_kafka
from tickwarden.streaming.alerts import AlarmConfirmer, AlarmThrottle, PriceBoard
from tickwarden.streaming.chain import DeviationAlarmer
from tickwarden.streaming.chart import AverageChart
from tickwarden.streaming.monitor import PriceMonitor

RULES = tuple(WindowRule(size, size, 0.3) for size in (5, 10, 15))
RULE_OPTIONS = [f"--rule={rule}" for rule in RULES]

# In all three window sizes the averages are 100, 150 and 300, so the deviations are 0.5 and 1.
HISTORY = "a:100@0 a:999@0 a:200@5 a:600@70"
ALARMS = [
    (seq, "a", size, deviation)
    for seq, deviation in [(2, 0.5), (3, 1.0)]
    for size in (5, 10, 15)
]


@dataclass(frozen=True)
class FakeTopic(TopicLog):
    """Fake single-partition Kafka topic that stores connector rows in the ``topic`` folder instead of a broker."""

    def _reader(self, reader):
        Folder(self.spark, self.topic).create()
        headers = "headers array<struct<key: string, value: binary>>"
        return reader.schema(
            f"key binary, value binary, {headers}, partition int, offset long, timestamp timestamp"
        )

    def read(self):
        return self.rows_of(self._reader(self.spark.read).parquet(self.topic))

    def stream(self):
        return self._reader(self.spark.readStream).parquet(self.topic)

    def append(self, df, segment):
        offset = (
            row_number()
            .over(Window.orderBy(monotonically_increasing_id()))
            .cast("long")
        )
        metadata_columns = {
            "partition": lit(0),
            "offset": offset,
            "timestamp": current_timestamp(),
        }
        to_kafka(df, segment).withColumns(metadata_columns).write.mode(
            "append"
        ).parquet(self.topic)


def run(folder, command, source, *options):
    arguments = [
        command,
        "--input",
        (folder / source).path,
        "--output",
        (folder / command).path,
        *options,
    ]
    cli.main(arguments, folder.spark)


def read_alarms(log, *extra_columns):
    return decode_series_records(log.read(), "deviation", *extra_columns).drop(
        "series_key", "log_value"
    )


@pytest.mark.parametrize("producer", ["stream-monitor", "stream-averages", "replay"])
def test_every_consumer_reads_averages_from_every_producer(spark, folder, producer):
    FolderLog(folder / "raw", schemas.QUOTE_LOG).append(
        encode_quote_records(quotes(spark, HISTORY)), 0
    )
    run(folder, producer, "raw", *RULE_OPTIONS)
    for consumer in (
        "stream-board",
        "stream-throttle",
        "stream-confirm",
        "stream-alarms",
    ):
        run(folder, consumer, f"{producer}/averages", *RULE_OPTIONS)
    run(folder, "stream-chart", f"{producer}/averages")

    board = PriceBoard(folder / "stream-board", RULES).board
    assert_same_rows(
        board.read(), [("a", 300.0, 300.0, 300.0, 3, 6, epoch_to_datetime(70))]
    )
    notifications = AlarmThrottle(folder / "stream-throttle", RULES).notifications
    assert_same_rows(
        notifications.read(),
        [(2, "a", size, epoch_to_datetime(5), 0.5, 0) for size in (5, 10, 15)],
    )
    confirmed = AlarmConfirmer(folder / "stream-confirm", RULES).confirmed
    assert_same_rows(
        confirmed.read(),
        [(2, "a", epoch_to_datetime(5), 0.5), (3, "a", epoch_to_datetime(70), 1.0)],
    )
    assert_same_rows(
        DeviationAlarmer(folder / "stream-alarms", RULES).alarms.read(), ALARMS
    )
    chart_df = (
        AverageChart(folder / "stream-chart")
        .chart.read()
        .filter("windowtime = 5")
        .drop("entityname", "windowtime")
    )
    assert_same_rows(
        chart_df,
        [
            (epoch_to_datetime(0), 2, 100.0, 150.0, 150.0, 2),
            (epoch_to_datetime(60), 1, 300.0, 300.0, 300.0, 3),
        ],
    )


def test_cli_stages_chain_through_keyed_logs(spark, folder):
    FolderLog(folder / "raw", schemas.QUOTE_LOG).append(
        encode_quote_records(quotes(spark, HISTORY)), 0
    )
    run(
        folder,
        "stream-dedup",
        "raw",
        f"--kept-quotes={folder.path}/kept",
        f"--latest={folder.path}/latest",
    )
    run(
        folder,
        "stream-averages",
        "kept",
        f"--averages={folder.path}/averages",
        *RULE_OPTIONS,
    )
    run(
        folder,
        "stream-alarms",
        "averages",
        f"--alarms={folder.path}/alarms",
        *RULE_OPTIONS,
    )
    assert_same_rows(
        read_alarms(FolderLog(folder / "alarms", schemas.SERIES_RECORDS)), ALARMS
    )
    latest_df = decode_valid_quotes(
        FolderLog(folder / "latest", schemas.QUOTE_LOG).read()
    )
    assert_same_rows(
        latest_df.select("seq", "currentstockprice"),
        [(0, 100.0), (2, 200.0), (3, 600.0)],
    )


def test_rejects_input_with_missing_columns(spark, folder):
    with pytest.raises(
        StreamingQueryException, match="lacks windowtime, stockpriceavg, published_at"
    ):
        feed(PriceBoard(folder, RULES), quotes(spark, HISTORY))
    assert not (folder / "board").exists()
    with pytest.raises(ValueError, match="lacks windowtime"):
        run(folder, "publish-alarms", "input", *RULE_OPTIONS)
    with pytest.raises(StreamingQueryException, match="lacks shard"):
        feed(
            PriceMonitor(folder / "monitor", RULES),
            encode_quote_records(quotes(spark, HISTORY)).drop("shard"),
        )


def test_invalid_averages_are_quarantined_with_reason(spark, folder):
    # The malformed records are synthetic.
    reasons_by_payload = {
        b'{"entityname":"a","windowtime":5,"stockpriceavg":"2.5"}': None,
        b'{"entityname":"a","windowtime":5,"stockpri': "malformed_json",
        b'{"windowtime":5,"stockpriceavg":1}': "missing_entity",
        b'{"entityname":"a","windowtime":"wide","stockpriceavg":1}': "bad_window",
        b'{"entityname":"a","windowtime":5,"deviation":1}': "bad_average",
    }
    job = AverageChart(folder)
    records = [
        (seq, b"k", payload, epoch_to_datetime(59))
        for seq, payload in enumerate(reasons_by_payload)
    ]
    feed(job, make_df(spark, schemas.KEYED_RECORDS, records))
    assert_same_rows(
        job.chart.read(), [("a", 5, epoch_to_datetime(0), 1, 2.5, 2.5, 2.5, 0)]
    )
    assert_same_rows(
        job.rejected_records.read().select("log_value", "reason"),
        list(reasons_by_payload.items())[1:],
    )


def test_streaming_monitor_and_consumers_resume_from_published_history(spark, folder):
    history_df, live_df = quotes(spark, "b:nan@0 b:1@900#1 a:100@0 a:200@5"), quotes(
        spark, "a:999@5 a:600@70 a:7@1#1"
    )
    topics = {
        name: FakeTopic(spark, "", f"{folder.path}/{name}")
        for name in ("averages", "alarms")
    }
    for _ in range(2):
        job = PriceMonitor(folder / "monitor", RULES[:1], **topics).publish_history(
            history_df
        )
    feed(job, encode_quote_records(live_df))
    expected = [("history", 3, "a", 5, 0.5), ("live", 1, "a", 5, 1.0)]
    assert_same_rows(read_alarms(job.alarms, "source"), expected)
    assert spark.read.parquet(job.alarms.topic).count() == 2
    assert_same_rows(
        job.rejected_quotes.read().select("seq", "reason"), [(0, "bad_price")]
    )

    consumer = DeviationAlarmer(
        folder / "follower", RULES, FolderLog(folder / "again", schemas.SERIES_RECORDS)
    )
    consumer.start(job.averages).awaitTermination()
    assert_same_rows(read_alarms(consumer.alarms, "source"), expected)


def test_history_must_be_fully_published_before_stream_starts(spark, folder):
    history_df = quotes(spark, HISTORY)
    with pytest.raises(ValueError, match="lacks shard"):
        PriceMonitor(folder / "halfway", RULES).publish_history(
            history_df.drop("shard")
        )
    with pytest.raises(ValueError, match="only partly"):
        feed(PriceMonitor(folder / "halfway", RULES), history_df)
    PriceMonitor(folder / "live", RULES).start(
        FolderLog(folder / "empty", schemas.QUOTE_LOG)
    ).awaitTermination()
    with pytest.raises(ValueError, match="already live"):
        PriceMonitor(folder / "live", RULES).publish_history(history_df)


def test_batch_jobs_publish_to_topics_idempotently(spark, rough, folder):
    raw, averages, alarms = (
        FakeTopic(spark, "", f"{folder.path}/{name}")
        for name in ("raw", "averages", "alarms")
    )
    for _ in range(2):
        publish_quotes(rough.provider_payloads, rough.watchlist, folder, log=raw)
        publish_averages(
            Monitor(QUOTES.typed_rows(raw.read()), rough.rules, Clock.ENTITY), averages
        )
        publish_alarms(AVERAGES.typed_rows(averages.read()), rough.rules, alarms)
    assert_same_rows(read_alarms(alarms), run_sql(rough.folder, PAYLOADS_TO_ALARMS_SQL))
    assert all(
        spark.read.parquet(log.topic).count() == log.read().count()
        for log in (raw, averages, alarms)
    )


def test_completed_replay_can_be_resumed(spark, folder):
    quotes(spark, "a:100@0 a:200@5").write.parquet(f"{folder.path}/first")
    quotes(spark, "a:999@5 a:300@9000").write.parquet(f"{folder.path}/second")
    run(folder, "replay", "first", RULE_OPTIONS[0])
    run(folder, "resume", "second", RULE_OPTIONS[0], f"--after={folder.path}/replay")
    assert_same_rows(
        FolderLog(folder / "resume/alarms", schemas.ALARMS).read(), [(1, "a", 5, 1.0)]
    )
