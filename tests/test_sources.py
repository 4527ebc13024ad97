"""Tests for logs, keyed tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparing import assert_same_rows
from tests.made_up import make_df, epoch_to_datetime
from tickwarden.session import clone_session
from tickwarden.sources import schemas
from tickwarden.sources.keyed_table import DailyTable, KeyedTable
from tickwarden.sources.logs import FolderLog, from_kafka, open_log, to_kafka
from tickwarden.sources.replay import split_into_loads, replay_as_log
from tickwarden.sources.scratch import (
    IterationStore,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tickwarden.sources.sizing import create_sized_session

SCHEMA = "seq bigint, name string"


def test_log_appends_are_idempotent_by_segment_and_key(spark, folder):
    log = FolderLog(folder, SCHEMA)
    assert log.read().isEmpty()
    log.append(make_df(spark, SCHEMA, [(1, "a")]), segment=0)
    log.append(make_df(spark, SCHEMA, [(1, "a")]), segment=0)
    log.append_missing(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]), ["seq"])
    assert_same_rows(log.read(), [(1, "a"), (2, "b")])
    assert_same_rows(spark.read.parquet(folder.path), [(1, "a", 0), (2, "b", 1)])


def test_failed_write_exposes_no_partial_data(spark, folder):
    log = FolderLog(folder, SCHEMA)
    df = make_df(spark, SCHEMA, [(1, "a"), (2, "b")]).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        log.append(
            df.withColumn(
                "name", when(col("seq") == 2, raise_error("disk full")).otherwise("x")
            ),
            0,
        )
    assert log.read().isEmpty()
    log.append(df, 0)
    assert_same_rows(log.read(), df)


def test_keyed_table_reads_are_consistent_across_changes_and_snapshots(spark, folder):
    table = KeyedTable(folder, SCHEMA, ("seq",), max_changes=2)
    expected = {}
    previous_states = []
    for version, rows in enumerate(
        [[(1, "a"), (2, "b")], [(1, "c")], [(1, None), (3, "d")], [(2, "e")], []]
    ):
        previous_states.append(list(expected.items()))
        expected.update(rows)
        table.upsert(make_df(spark, SCHEMA, rows), version)
        table.upsert(make_df(spark, SCHEMA, [(9, "too late")]), version)
        assert_same_rows(table.read(), list(expected.items()))
    assert folder.numbered("snapshot") == [0, 3]
    for version, rows in enumerate(previous_states):
        assert_same_rows(table.read(before=version), rows)


def test_keyed_table_prunes_only_its_own_old_versions(spark, folder):
    df = make_df(spark, SCHEMA, [(1, "a")])
    KeyedTable(folder, SCHEMA, ("seq",)).replace(df, 0)
    table = KeyedTable(folder, SCHEMA, ("seq",), max_changes=1, kept_snapshots=1)
    for version in range(7):
        table.upsert(df, version)
    assert table.versions() == [0, 4, 5, 6]
    assert_same_rows(table.read(before=6), df)


def test_daily_table_reads_and_compacts_only_affected_partitions(spark, folder):
    def list_partition_files(day):
        return set(Path(folder.path).glob(f"day={day}/*/*.parquet"))

    table = DailyTable(folder, SCHEMA, ("seq",), seconds="seq", max_changes=2)
    table.upsert(
        make_df(spark, SCHEMA, [(5, "old"), (86400, "first"), (2**63 - 1, "absurd")]), 0
    )
    old_files = list_partition_files(0)
    for version in range(1, 5):
        for _ in range(2):
            table.upsert(make_df(spark, SCHEMA, [(86401, f"v{version}")]), version)
    assert list_partition_files(0) == old_files and (folder / "day=1").numbered(
        "snapshot"
    ) == [0, 3]
    assert_same_rows(
        table.read(),
        [(5, "old"), (86400, "first"), (86401, "v4"), (2**63 - 1, "absurd")],
    )
    assert_same_rows(
        table.read(before=3, days=[1, 2]), [(86400, "first"), (86401, "v2")]
    )


def test_iteration_store_retains_only_latest_table(spark):
    iteration_store = IterationStore(spark)
    first_df = iteration_store.store(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert iteration_store.store(first_df.filter("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)


def test_config_overrides_do_not_leak_into_caller_session(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "999"})
    original_conf = session.conf.getAll
    assert (
        create_sized_session(session.range(5)).conf.get("spark.sql.shuffle.partitions")
        != "999"
    )
    assert materialize(session.range(5).distinct(), release_shuffles=True).count() == 5
    assert (
        session.conf.getAll == original_conf
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_replayed_loads_are_contiguous_and_complete(spark):
    rows = [(seq**3, str(seq)) for seq in range(-30, 30)]
    df = make_df(spark, SCHEMA, rows[::-1])
    loads = [
        sorted(map(tuple, load.collect()))
        for load in split_into_loads(df, col("seq"), 3)
    ]
    assert loads == [rows[:20], rows[20:40], rows[40:]]
    log_snapshots = [
        sorted(map(tuple, log.read().collect()))
        for log in replay_as_log(df, col("seq"), 3)
    ]
    assert log_snapshots == [rows[:20], rows[:40], rows]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_folder = create_scratch_folder(session, "lasting")
    with scratch_scope():
        assert create_scratch_folder(session, "brief").exists()
    assert list(tmp_path.iterdir()) == [Path(unscoped_folder.path)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_topic_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    # The broker names are placeholders; no connection is made.
    topic = open_log(
        spark,
        "kafka://one:9092,two:9092/quotes?maxOffsetsPerTrigger=500",
        schemas.QUOTE_LOG,
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "500",
    }
    header_options = {"includeHeaders": "true"}
    assert topic.source_options == {
        **common_options,
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        **header_options,
    }
    assert topic.sink_options == {
        **common_options,
        "topic": "quotes",
        "kafka.acks": "all",
    }
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_log(spark, "kafka://one:9092", schemas.QUOTE_LOG)
    with pytest.raises(ValueError, match="typed rows need a folder"):
        open_log(spark, "kafka://one:9092/quotes", schemas.RAW_QUOTES)


def test_kafka_round_trip_preserves_record_order(spark):
    partition_offsets = [(0, 1), (1, 0), (0, 0), (0, 2**40)]
    rows = [
        (bytes([partition]), b"%d" % offset, partition, offset, epoch_to_datetime(0))
        for partition, offset in partition_offsets
    ]
    kafka_df = make_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        rows,
    )
    log_df = from_kafka(
        kafka_df.withColumn(
            "headers", lit(None).cast("array<struct<key: string, value: binary>>")
        )
    )
    log_df = log_df.drop("source")
    assert log_df.dtypes == make_df(spark, schemas.QUOTE_LOG, []).dtypes
    assert log_df.select("seq").distinct().count() == len(partition_offsets)
    sink_rows = to_kafka(log_df, segment=3).collect()
    assert [int(row.value) for row in sink_rows if row.key == b"\0"] == [0, 1, 2**40]
    assert all(dict(row.headers)["segment"] == b"3" for row in sink_rows)
