"""Test that task size stays bounded as the input grows, regardless of the session's shuffle partition count."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, spark_partition_id

from tests.comparing import assert_same_rows, run_sql, run_sql_as_tuples
from tests.made_up import make_df
from tickwarden.jobs.history import replay_history, resume_history
from tickwarden.jobs.publish import publish_averages
from tickwarden.operators.blocks import MIN_BLOCK_ROWS_SETTING, Blocks
from tickwarden.operators.dedup import latest_quotes
from tickwarden.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.windows import Clock, TimeUnit
from tickwarden.plans.catalog import QUERIES, get_sql_statement
from tickwarden.rules import DEFAULT_RULES
from tickwarden.session import clone_session
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.tables import Tables
from tickwarden.streaming.monitor import PriceMonitor

TASK_ROWS = 600


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with two shuffle partitions and a target task size of a few hundred rows."""
    session = spark.newSession()
    session.conf.set("spark.tickwarden.taskRows", str(TASK_ROWS))
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "1")
    return session


def generate_skewed_quotes(session, num_rows=6000):
    """Generate one synthetic quote per second, with 20% of the rows belonging to a single hot entity."""
    name_expr = "if(id % 5 = 0, 'busy', string(id % 400))"
    value_exprs = (
        "100D + id % 7 AS currentstockprice",
        "id AS lastupdatedate",
        "timestamp_seconds(id) AS received_at",
    )
    key_exprs = (
        "id AS seq",
        "int(id % 3) AS shard",
        f"{name_expr} AS record_key",
        f"{name_expr} AS entityname",
    )
    return session.range(num_rows).selectExpr(*key_exprs, *value_exprs)


def max_partition_rows(df):
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_splits_key_exceeding_task_size_regardless_of_row_share(small_tasks):
    assert Blocks.plan(
        generate_skewed_quotes(small_tasks), "seq", ["entityname"]
    ).splits("entityname")


def test_single_clock_scoring_bounds_task_size(spark, small_tasks):
    expected_df, scored_df = (
        Monitor(
            generate_skewed_quotes(session),
            clock=Clock.SINGLE,
            unit=TimeUnit.MILLISECONDS,
        ).scored
        for session in (spark, small_tasks)
    )
    assert max_partition_rows(scored_df) <= 4 * TASK_ROWS
    assert_same_rows(scored_df, expected_df)


@pytest.fixture(scope="module")
def steady_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("steady")
    generate_skewed_quotes(spark).write.parquet(str(folder / "raw_quotes.parquet"))
    rules_df = make_df(
        spark, schemas.WINDOW_RULES, [(size, size, 0.00123) for size in (5, 10, 15)]
    )
    rules_df.write.parquet(str(folder / "window_rules.parquet"))
    return str(folder)


def test_migration_partitions_both_sides_by_row_count(small_tasks, steady_dir, capsys):
    changes_df = QUERIES["migration_alarm_changes"](small_tasks, steady_dir)
    changes_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(entityname#\d+, _block#\d+, (\d+)\)",
        capsys.readouterr().out,
    )
    assert partition_counts == [str(3 * 6000 // TASK_ROWS)] * 2
    assert_same_rows(
        changes_df, run_sql(steady_dir, get_sql_statement("migration_alarm_changes"))
    )


def max_file_rows(log):
    return (
        log.read().groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    )


def test_replay_bounds_task_size(spark, small_tasks, folder):
    output = replay_history(
        Monitor(generate_skewed_quotes(small_tasks)), folder, leave_state=False
    )
    assert max_file_rows(output.averages) <= 4 * TASK_ROWS
    assert_same_rows(
        output.alarms.read(), Monitor(generate_skewed_quotes(spark)).alarms
    )


def test_resume_bounds_task_size(spark, small_tasks, folder):
    def run_resume(session, subdir):
        last_quotes = make_df(
            session, schemas.QUOTE_STORE, [("busy", "busy", 100.0, 0)]
        )
        baselines = make_df(
            session, schemas.BASELINES, [("busy", 5, 90.0, 0), ("1", 10, 80.0, 1)]
        )
        return resume_history(
            generate_skewed_quotes(session),
            DEFAULT_RULES,
            last_quotes,
            baselines,
            folder / subdir,
        )

    output = run_resume(small_tasks, "small")
    assert max_file_rows(output.averages) <= 4 * TASK_ROWS
    assert_same_rows(output.alarms.read(), run_resume(spark, "plain").alarms.read())


def test_publish_averages_writes_ordered_zstd_files_of_bounded_size(
    small_tasks, folder
):
    log = publish_averages(
        Monitor(generate_skewed_quotes(small_tasks)),
        FolderLog(folder, schemas.SERIES_RECORDS),
    )
    files = f"'{folder.path}/segment=*/*.parquet'"
    assert max_file_rows(log) <= 2 * TASK_ROWS
    assert run_sql_as_tuples(folder.path, f"SELECT seq FROM {files}") == [
        (seq,) for seq in range(6000) for _ in DEFAULT_RULES
    ]
    assert run_sql_as_tuples(
        folder.path, f"SELECT DISTINCT compression FROM parquet_metadata({files})"
    ) == [("ZSTD",)]


def test_publish_history_reorders_only_hot_entities(spark, small_tasks, folder):
    job = PriceMonitor(Folder(small_tasks, folder.path), DEFAULT_RULES).publish_history(
        generate_skewed_quotes(small_tasks)
    )
    files = f"'{job.averages.folder.path}/segment=*/*.parquet'"
    records = run_sql(
        folder.path, f"SELECT decode(log_key) AS log_key, seq, filename FROM {files}"
    ).to_pandas()
    is_hot = records.log_key.str.startswith('"busy"')
    assert records.groupby("log_key").seq.is_monotonic_increasing.all()
    assert records[~is_hot].groupby("log_key").filename.nunique().max() == 1
    assert is_hot.any() and set(records.filename[is_hot]).isdisjoint(
        records.filename[~is_hot]
    )
    value = from_json(
        col("log_value").cast("string"),
        "entityname string, windowtime int, stockpriceavg double",
    )
    published_df = (
        job.averages.read().select("seq", value.alias("value")).select("seq", "value.*")
    )
    assert_same_rows(
        published_df,
        Monitor(generate_skewed_quotes(spark)).averages.select(*published_df.columns),
    )


def test_ohlc_bars_bound_task_size(small_tasks, steady_dir):
    bars_df = QUERIES["ohlc_bars"](small_tasks, steady_dir)
    assert max_partition_rows(bars_df) <= 2 * TASK_ROWS
    assert_same_rows(bars_df, run_sql(steady_dir, get_sql_statement("ohlc_bars")))


@pytest.mark.parametrize("name", ["average_record", "running_window_average"])
def test_running_averages_bound_task_size(small_tasks, steady_dir, name):
    averages_df = QUERIES[name](small_tasks, steady_dir)
    assert max_partition_rows(averages_df) <= 4 * TASK_ROWS
    assert_same_rows(averages_df, run_sql(steady_dir, get_sql_statement(name)))


@pytest.fixture(scope="module")
def no_broadcasts(small_tasks):
    """Clone ``small_tasks`` with broadcasts disabled, as if hot keys' cross-block state were too large to broadcast."""
    return clone_session(
        small_tasks,
        {
            MAX_BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def test_replay_bounds_task_size_without_broadcasts(spark, no_broadcasts, folder):
    output = replay_history(
        Monitor(generate_skewed_quotes(no_broadcasts)), folder, leave_state=False
    )
    assert max_file_rows(output.averages) <= 4 * TASK_ROWS
    assert_same_rows(
        output.alarms.read(), Monitor(generate_skewed_quotes(spark)).alarms
    )


def test_migration_partitions_alarm_join_by_row_count(small_tasks, steady_dir, capsys):
    QUERIES["migration_alarm_changes"](small_tasks, steady_dir).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(seq#\w+, entityname#\d+, windowtime#\d+, (\d+)\)",
        capsys.readouterr().out,
    )
    assert partition_counts == [str(3 * 6000 // TASK_ROWS)] * 2


def test_resume_bounds_task_size_without_broadcasts(spark, no_broadcasts, folder):
    def make_state(session):
        last_quotes = make_df(
            session, schemas.QUOTE_STORE, [("busy", "busy", 100.0, 0)]
        )
        return last_quotes, make_df(
            session, schemas.BASELINES, [("busy", 5, 90.0, 0), ("1", 10, 80.0, 1)]
        )

    output = resume_history(
        generate_skewed_quotes(no_broadcasts),
        DEFAULT_RULES,
        *make_state(no_broadcasts),
        folder,
    )
    last_quotes, baselines = make_state(spark)
    expected = Monitor(
        generate_skewed_quotes(spark), last_quotes=last_quotes, baselines=baselines
    )
    assert max_file_rows(output.averages) <= 4 * TASK_ROWS
    assert_same_rows(output.alarms.read(), expected.alarms)


def test_average_records_bound_task_size_without_broadcasts(no_broadcasts, steady_dir):
    averages_df = QUERIES["average_record"](no_broadcasts, steady_dir)
    assert max_partition_rows(averages_df) <= 4 * TASK_ROWS
    assert_same_rows(
        averages_df, run_sql(steady_dir, get_sql_statement("average_record"))
    )


def test_running_averages_bound_task_size_without_auto_broadcast(
    small_tasks, steady_dir
):
    session = clone_session(small_tasks, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    averages_df = QUERIES["running_window_average"](session, steady_dir)
    assert max_partition_rows(averages_df) <= 4 * TASK_ROWS
    assert_same_rows(
        averages_df, run_sql(steady_dir, get_sql_statement("running_window_average"))
    )


@pytest.fixture(scope="module")
def many_rules_dir(spark, tmp_path_factory):
    """Write data with eight window sizes, so the hot entity's 500 quotes fit one task but its 4,000 averages do not."""
    folder = tmp_path_factory.mktemp("many_rules")
    generate_skewed_quotes(spark, 2500).write.parquet(
        str(folder / "raw_quotes.parquet")
    )
    rules_df = make_df(
        spark, schemas.WINDOW_RULES, [(size, size, 0.00123) for size in range(1, 9)]
    )
    rules_df.write.parquet(str(folder / "window_rules.parquet"))
    return str(folder)


def test_resume_splits_entity_whose_averages_exceed_task_size(
    spark, small_tasks, many_rules_dir, folder
):
    def run_resume(session, subdir):
        tables = Tables(session, many_rules_dir)
        last_quotes = make_df(
            session, schemas.QUOTE_STORE, [("busy", "busy", 100.0, 0)]
        )
        baselines = make_df(
            session, schemas.BASELINES, [("busy", 5, 90.0, 0), ("1", 8, 80.0, 1)]
        )
        return resume_history(
            tables.raw_quotes, tables.rules, last_quotes, baselines, folder / subdir
        )

    output = run_resume(small_tasks, "small")
    assert max_file_rows(output.averages) <= 4 * TASK_ROWS
    assert_same_rows(output.alarms.read(), run_resume(spark, "plain").alarms.read())


def test_latest_quotes_uses_hash_aggregate_instead_of_full_sort(spark, capsys):
    rows = [
        (1, "a", "old", 1.0, 10),
        (4, "a", None, 2.0, 5),
        (2, "b", "old", 3.0, 7),
        (3, "b", "old", None, 8),
    ]
    schema = "seq bigint, record_key string, entityname string, currentstockprice double, lastupdatedate bigint"
    latest_df = latest_quotes(make_df(spark, schema, rows))
    latest_df.explain()
    assert re.findall(r"\w+Aggregate", capsys.readouterr().out)[-1] == "HashAggregate"
    assert sorted(map(tuple, latest_df.collect())) == [
        ("a", None, 2.0, 5, 4),
        ("b", "old", None, 8, 3),
    ]


def test_average_records_bound_task_size_with_many_rules(small_tasks, many_rules_dir):
    averages_df = QUERIES["average_record"](small_tasks, many_rules_dir)
    assert max_partition_rows(averages_df) <= 4 * TASK_ROWS
    assert_same_rows(
        averages_df, run_sql(many_rules_dir, get_sql_statement("average_record"))
    )


def test_running_averages_bound_task_size_with_many_rules_without_broadcasts(
    no_broadcasts, many_rules_dir
):
    averages_df = QUERIES["running_window_average"](no_broadcasts, many_rules_dir)
    assert max_partition_rows(averages_df) <= 4 * TASK_ROWS
    assert_same_rows(
        averages_df,
        run_sql(many_rules_dir, get_sql_statement("running_window_average")),
    )
