"""Tests that the batch jobs write all of their outputs and are idempotent."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, unix_seconds

from tests.comparing import assert_same_rows, run_sql, run_sql_as_tuples
from tests.made_up import make_df, epoch_to_datetime, quotes
from tickwarden import WindowRule
from tickwarden.jobs.archive import QuoteArchive
from tickwarden.jobs.history import RunOutput, backfill, replay_history, resume_history
from tickwarden.jobs.publish import publish_alarms, publish_averages, publish_quotes
from tickwarden.jobs.restatement import restate_windows
from tickwarden.jobs.tolerance_history import ToleranceHistory
from tickwarden.jobs.upkeep import reshard_quotes, trim_averages
from tickwarden.operators.ingest import QUOTE_FIELDS, filter_valid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.plans import ingest, monitor
from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.tables import Tables

FIVE_MINUTE_RULES = (WindowRule(5, 5, 0.0),)


def seqs_in_file_order(folder):
    return [
        seq
        for (seq,) in run_sql_as_tuples(
            folder.path, f"SELECT seq FROM '{folder.path}/segment=*/*.parquet'"
        )
    ]


def test_published_quotes_are_keyed_json_records(spark, rough_dir):
    result_df = ingest.quote_publish(spark, rough_dir)
    for row in result_df.collect():
        assert row.log_key == json.dumps(row.entityname)
        assert json.loads(row.log_value) == {name: row[name] for name in QUOTE_FIELDS}
    expected = run_sql(rough_dir, ingest.WATCHLIST_JOIN_SQL).drop_columns("symbol")
    assert_same_rows(result_df.drop("log_key", "log_value"), expected)


def test_republishing_appends_only_new_responses_in_order(spark, rough, folder):
    publish_quotes(
        rough.provider_payloads.filter("seq < 1000"), rough.watchlist, folder
    )
    log = publish_quotes(rough.provider_payloads, rough.watchlist, folder)
    assert seqs_in_file_order(log.folder) == sorted(
        row[0] for row in run_sql_as_tuples(rough.folder, ingest.WATCHLIST_JOIN_SQL)
    )
    assert (
        log.read()
        .groupBy("log_key")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
        .isEmpty()
    )

    rejected_df = spark.read.parquet((folder / "rejected_payloads").path).select(
        "seq", "payload"
    )
    expected_sql = f"SELECT DISTINCT seq, payload FROM provider_payloads JOIN ({ingest.PAYLOAD_REJECTS_SQL}) USING (seq)"
    assert_same_rows(rejected_df, run_sql(rough.folder, expected_sql))


@pytest.mark.parametrize(
    ("query", "measure", "statement"),
    [
        (monitor.averages_sink, "stockpriceavg", monitor.AVERAGE_RECORD_SQL),
        (monitor.alarms_sink, "deviation", monitor.TOLERANCE_FILTER_SQL),
    ],
    ids=["averages", "alarms"],
)
def test_published_series_are_keyed_json_records(
    spark, rough_dir, query, measure, statement
):
    result_df = query(spark, rough_dir)
    for row in result_df.collect():
        value = "Infinity" if row[measure] == math.inf else row[measure]
        assert (
            row.series_key
            == f"{json.dumps(row.entityname, ensure_ascii=False)}{row.windowtime}"
        )
        assert json.loads(row.log_value) == {
            "entityname": row.entityname,
            "windowtime": row.windowtime,
            measure: value,
        }
    assert_same_rows(
        result_df.drop("series_key", "log_value"), run_sql(rough_dir, statement)
    )


def test_series_are_published_once_and_in_order(rough, folder):
    price_monitor = Monitor(rough.raw_quotes, rough.rules)
    log = FolderLog(folder, schemas.SERIES_RECORDS)
    for _ in range(2):
        publish_averages(price_monitor, log)
    assert seqs_in_file_order(folder) == sorted(
        row.seq for row in price_monitor.averages.collect()
    )


def test_publish_alarms_rejects_log_written_with_different_tolerance(rough, folder):
    log = publish_alarms(
        rough.average_log, FIVE_MINUTE_RULES, FolderLog(folder, schemas.SERIES_RECORDS)
    )
    with pytest.raises(ValueError, match="other settings"):
        publish_alarms(rough.average_log, (WindowRule(5, 5, 0.9),), log)


def test_hot_key_splitting_cleans_up_scratch_tables(splitting, rough_dir, folder):
    tables = Tables(splitting, rough_dir)
    scratch_path = Path(
        create_scratch_folder(splitting, "probe").path.removeprefix("file:")
    )
    paths_before = set(scratch_path.parent.iterdir())
    price_monitor = Monitor(tables.raw_quotes, tables.rules)
    output = replay_history(price_monitor, folder)
    assert set(scratch_path.parent.iterdir()) == paths_before
    assert_same_rows(output.alarms.read(), price_monitor.alarms)


def test_replay_is_idempotent_and_accounts_for_every_quote(rough, folder):
    for _ in range(2):
        output = replay_history(Monitor(rough.raw_quotes, rough.rules), folder)
    assert_same_rows(
        output.alarms.read(), run_sql(rough.folder, monitor.PRICE_ALARMS_SQL)
    )
    expected_averages = run_sql(rough.folder, monitor.RUNNING_WINDOW_AVERAGE_SQL)
    assert_same_rows(
        output.averages.read().drop("deviation", "published_at"), expected_averages
    )
    reasons = [row.reason for row in output.rejected_quotes.read().collect()]
    assert set(reasons) == {"missing_key", "missing_entity", "bad_price", "bad_time"}
    assert (
        len(reasons)
        == rough.raw_quotes.count() - filter_valid_quotes(rough.raw_quotes).count()
    )


def test_replay_rejects_output_folder_written_with_different_rules(spark, folder):
    quotes_df = quotes(spark, "a:100@0 a:200@1")
    replay_history(Monitor(quotes_df, FIVE_MINUTE_RULES), folder)
    with pytest.raises(ValueError, match="other settings"):
        replay_history(Monitor(quotes_df, (WindowRule(5, 5, 0.9),)), folder)


def test_resumed_run_persists_state_for_next_run(spark, folder):
    stored_quotes_df = make_df(
        spark, schemas.QUOTE_STORE, [("a", "a", 1.0, 10), ("idle", "idle", None, 3)]
    )
    baselines_df = make_df(
        spark,
        schemas.BASELINES,
        [("a", 5, 50.0, 8), ("a", 5, math.nan, 9), ("idle", 5, 4.0, 7)],
    )
    first_run = resume_history(
        quotes(spark, "a:70@10 a:100@20"),
        FIVE_MINUTE_RULES,
        stored_quotes_df,
        baselines_df,
        folder / "first",
    )
    assert_same_rows(first_run.alarms.read(), [(1, "a", 5, 1.0)])
    assert_same_rows(
        first_run.last_quotes.read(), [("a", "a", 100.0, 20), ("idle", "idle", None, 3)]
    )

    next_batch_df = quotes(spark, "a:1@20 a:125@900 idle:9@3 idle:6@901")
    second_run = resume_history(
        next_batch_df,
        FIVE_MINUTE_RULES,
        first_run.last_quotes.read(),
        first_run.baselines.read(),
        folder / "second",
    )
    assert_same_rows(second_run.alarms.read(), [(1, "a", 5, 0.25), (3, "idle", 5, 0.5)])


def test_backfill_can_be_retried_after_stage_failure(spark, rough, folder, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RunOutput, "store_results", lambda *_: 1 / 0)
        backfill(rough.provider_payloads, rough.watchlist, rough.rules, folder)
    output = backfill(rough.provider_payloads, rough.watchlist, rough.rules, folder)
    assert_same_rows(
        output.alarms.read(), run_sql(rough.folder, monitor.PAYLOADS_TO_ALARMS_SQL)
    )
    for stage in ("rejected_payloads", "quote_log", "kept_quotes"):
        seqs = seqs_in_file_order(folder / stage)
        assert 0 < len(seqs) == len(set(seqs))


def test_archive_loads_late_quotes_without_rewriting_other_partitions(spark, folder):
    def list_files(day="*"):
        return set(Path(folder.path).glob(f"quote_day={day}/*.parquet"))

    quotes_df = quotes(spark, "a:1@5 a:2@86400 a:3@5 a:4@6 a:5@172800")
    archive = QuoteArchive(folder)
    archive.load(quotes_df.filter("seq < 2"))
    unaffected_files = list_files("1970-01-02")
    archive.load(quotes_df.filter("seq >= 2"))
    files_before_rerun = list_files()
    archive.load(quotes_df.filter("seq >= 2"))
    assert (
        list_files("1970-01-02") == unaffected_files
        and list_files() == files_before_rerun
    )
    assert_same_rows(
        archive.read().select("seq", "currentstockprice"),
        [(0, 1.0), (1, 2.0), (3, 4.0), (4, 5.0)],
    )


def test_restatement_upserts_windows_idempotently(spark, folder):
    price_monitor = Monitor(
        quotes(spark, "a:10@0 a:20@900 a:30@1 b:40@2"), FIVE_MINUTE_RULES
    )
    for _ in range(2):
        table = restate_windows(price_monitor, folder)
        expected = [
            ("a", 5, 0, 1, 10.0, 2, 20.0),
            ("a", 5, 900, 1, 20.0, 1, 20.0),
            ("b", 5, 0, 0, None, 1, 40.0),
        ]
        assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.read(before=1),
        [("a", 5, 0, 1, 10.0, 1, 10.0), ("a", 5, 900, 1, 20.0, 1, 20.0)],
    )


def test_backdated_change_splits_validity_period_and_activates_previous_noop_change(
    spark, folder
):
    def make_changes(*rows):
        return make_df(
            spark,
            schemas.TOLERANCE_CHANGES,
            [
                (change_id, "a", 5, value, epoch_to_datetime(ts))
                for change_id, value, ts in rows
            ],
        )

    def read_periods():
        return history.periods().select(
            unix_seconds("valid_from"), unix_seconds("valid_to"), "change_id"
        )

    history = ToleranceHistory(folder)
    history.load(make_changes((1, 0.1, 10), (2, 0.1, 30)))
    assert_same_rows(read_periods(), [(10, None, 1)])
    for _ in range(2):
        history.load(make_changes((3, math.nan, 20)))
        assert_same_rows(read_periods(), [(10, 20, 1), (20, 30, 3), (30, None, 2)])


def test_trimming_retains_recent_rows_and_their_baselines(spark, folder):
    old = epoch_to_datetime(99)
    recent = epoch_to_datetime(100)
    series = [
        (1.0, old),
        (2.0, old),
        (math.nan, old),
        (3.0, recent),
        (1.0, old),
        (0.0, old),
        (None, recent),
    ]
    rows = [(seq, "a", 5, *average) for seq, average in enumerate(series)]
    rows += [(7, "a", 30, -1.0, old), (8, None, 5, 1.0, old), (9, None, 5, 1.0, recent)]
    for _ in range(2):
        trimmed_df = trim_averages(
            make_df(spark, schemas.AVERAGE_LOG, rows), folder / "once", recent
        ).read()
        assert_same_rows(trimmed_df, [rows[seq] for seq in (1, 3, 5, 6, 7, 9)])
    assert_same_rows(
        trim_averages(trimmed_df, folder / "twice", recent).read(), trimmed_df
    )


def test_resharding_colocates_connected_components_and_balances_shards(spark, folder):
    groups = {
        "hot": [("hot", "hot")] * 90,
        "chain": [
            ("k1", "x"),
            ("k2", "x"),
            ("k2", "y"),
            ("k3", "y"),
            ("k3", None),
            (None, "x"),
        ],
        "same spelling": [("x", "k1")] * 8,
        **{f"plain {n}": [(f"key {n}", f"name {n}")] * (n % 9 + 1) for n in range(30)},
        **{f"nameless {n}": [(None, None)] for n in range(60)},
    }
    members = [(group, *pair) for group, pairs in groups.items() for pair in pairs]
    rows = [
        (seq, 0, key, name, 1.0, 0, epoch_to_datetime(0))
        for seq, (_, key, name) in enumerate(members)
    ]
    quotes_df = make_df(spark, schemas.RAW_QUOTES, rows)
    for _ in range(2):
        resharded_df = reshard_quotes(quotes_df, folder, shards=8).read()
    assert_same_rows(resharded_df.drop("shard"), quotes_df.drop("shard"))
    assert seqs_in_file_order(folder) == list(range(len(rows)))

    shard_loads = defaultdict(Counter)
    for row in resharded_df.collect():
        shard_loads[row.shard][members[row.seq][0]] += 1
    assert (
        sum(map(len, shard_loads.values())) == len(groups)
        and set(shard_loads) <= set(range(8))
        and shard_loads[0] == {"hot": 90}
    )
    assert all(
        load.total() - min(load.values()) <= len(rows) / 8
        for load in shard_loads.values()
    )
