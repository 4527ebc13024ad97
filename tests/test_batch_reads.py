"""Tests that each micro-batch step reads only the rows it needs when the input is skewed by a hot entity."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparing import assert_same_rows, run_sql_as_pandas
from tests.test_task_sizes import generate_skewed_quotes
from tickwarden.operators.alarms import get_latest_averages
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import decode_series_records
from tickwarden.rules import DEFAULT_RULES
from tickwarden.sources.folders import Folder
from tickwarden.streaming.monitor import PriceMonitor


@pytest.fixture(scope="module")
def published(splitting, tmp_path_factory):
    """Return a backfilled monitor, plus the cached input row count and optimized plan of each output's write."""
    cached_row_counts = {}
    plans = {}
    original_publish = Folder.publish

    def publish_and_record(folder, name, df):
        cleanup = original_publish(folder, name, df)
        output_name = folder.path.rpartition("/")[2]
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        cached_relations = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "InMemoryRelation"
        ]
        cached_row_counts[output_name] = sum(
            int(str(relation.computeStats().rowCount().get()))
            for relation in cached_relations
        )
        plans[output_name] = plan.toString()
        return cleanup

    job = PriceMonitor(
        Folder(splitting, str(tmp_path_factory.mktemp("published"))), DEFAULT_RULES
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_record)
        patch.setattr("tickwarden.streaming.job._LARGE_BATCH_BYTES", 0)
        job.publish_history(generate_skewed_quotes(splitting).where("seq % 5 < 2"))
    return job, cached_row_counts, plans


def test_publishing_reads_averages_once(published):
    job, cached_row_counts, _ = published
    assert cached_row_counts["averages"] == job.averages.read().count()


def test_baselines_read_one_row_per_window(published):
    job, cached_row_counts, _ = published
    assert cached_row_counts["baselines"] == job.windowing.windows.read().count()


def test_hot_and_non_hot_quote_scans_use_partition_pruning(published):
    _, _, plans = published
    assert set(
        re.findall(r"PartitionFilters: \[[^\]]*?(NOT )?_hot#\d+\]", plans["averages"])
    ) == {"", "NOT "}


def test_alarms_are_ordered_within_each_key(published):
    alarms_dir = published[0].alarms.folder.path
    alarms = run_sql_as_pandas(
        alarms_dir,
        f"SELECT decode(log_key) AS log_key, seq FROM '{alarms_dir}/segment=*/*.parquet'",
    )
    assert set(alarms.log_key.str.startswith('"busy"')) == {True, False}
    assert alarms.groupby("log_key").seq.is_monotonic_increasing.all()


def with_nulls_and_duplicates(quotes_df):
    null_intervals = {
        "record_key": 7,
        "entityname": 11,
        "currentstockprice": 13,
        "lastupdatedate": 17,
    }
    with_nulls_df = quotes_df.withColumns(
        {
            name: when(col("seq") % interval > 0, col(name))
            for name, interval in null_intervals.items()
        }
    )
    return with_nulls_df.union(with_nulls_df.where("seq % 3 = 0"))


# Synthetic data quality issues and edge cases for a quote history with a hot entity.
EDGE_CASE_HISTORIES = {
    "nulls, copies and times that go back": lambda quotes_df: with_nulls_and_duplicates(
        quotes_df.withColumn("lastupdatedate", expr("seq + 400 * ((seq + 1) % 2)"))
    ),
    "only the hot entity": lambda quotes_df: quotes_df.where("entityname = 'busy'"),
    "no valid quote": lambda quotes_df: quotes_df.withColumn(
        "lastupdatedate", -col("seq") - 1
    ),
}


@pytest.mark.parametrize("kind", EDGE_CASE_HISTORIES)
def test_backfill_matches_batch_replay_on_edge_cases(spark, splitting, folder, kind):
    unsplit_df, split_df = (
        EDGE_CASE_HISTORIES[kind](
            generate_skewed_quotes(session, 1500).where("seq % 5 < 2")
        )
        for session in (spark, splitting)
    )
    job = PriceMonitor(Folder(splitting, folder.path), DEFAULT_RULES).publish_history(
        split_df
    )
    expected = Monitor(unsplit_df)
    averages_df = decode_series_records(job.averages.read(), "stockpriceavg").drop(
        "series_key", "log_value"
    )
    alarms_df = decode_series_records(job.alarms.read(), "deviation").drop(
        "series_key", "log_value"
    )
    assert_same_rows(
        averages_df, expected.averages.select(*averages_df.columns).collect()
    )
    assert_same_rows(alarms_df, expected.alarms.collect())
    assert_same_rows(
        job.deviation.baselines.read(), get_latest_averages(expected.averages).collect()
    )
