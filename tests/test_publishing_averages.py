"""Check that historical averages are computed only once and are still published in order."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows, run_sql_as_tuples
from tests.test_batch_reads import EDGE_CASE_HISTORIES
from tests.test_task_sizes import max_file_rows, generate_skewed_quotes
from tickwarden.jobs.publish import publish_averages, publish_series
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import decode_series_records
from tickwarden.session import clone_session
from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.sizing import TASK_ROWS_SETTING

HISTORIES = {
    **EDGE_CASE_HISTORIES,
    "no hot entity": lambda quotes: quotes.filter("entityname != 'busy'"),
    "no quote": lambda quotes: quotes.filter("seq < 0"),
    "missing and huge positions": lambda quotes: quotes.withColumn(
        "seq", when(col("seq") % 7 > 0, col("seq") + 2**60)
    ),
}


def test_publish_avoids_range_partitioning_and_scans_hot_quotes_separately(
    splitting, folder, monkeypatch, capsys
):
    monkeypatch.setattr(FolderLog, "append", lambda log, df, segment: df.explain())
    publish_averages(
        Monitor(generate_skewed_quotes(splitting).filter("seq % 5 < 2")),
        FolderLog(folder, schemas.SERIES_RECORDS),
    )
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan
    assert re.findall(r"PartitionFilters: \[[^\]]*?(NOT )?_hot#\d+\]", plan) == [
        "NOT ",
        "",
    ]


@pytest.mark.parametrize("kind", HISTORIES)
def test_edge_case_histories_are_published_completely_and_in_order(
    spark, splitting, folder, kind
):
    unsplit_df, split_df = (
        HISTORIES[kind](generate_skewed_quotes(s, 1500).filter("seq % 5 < 2"))
        for s in (spark, splitting)
    )
    log = publish_averages(Monitor(split_df), FolderLog(folder, schemas.SERIES_RECORDS))
    averages = decode_series_records(log.read(), "stockpriceavg").drop(
        "series_key", "log_value"
    )
    expected = Monitor(unsplit_df).averages.select(*averages.columns).collect()
    assert_same_rows(averages, expected)
    seqs_in_file_order = run_sql_as_tuples(
        folder.path, f"SELECT seq FROM '{folder.path}/segment=*/*.parquet'"
    )
    assert seqs_in_file_order == sorted((row.seq,) for row in expected)


def test_task_size_stays_bounded_with_too_few_partition_boundaries(spark, folder):
    averages = Monitor(
        generate_skewed_quotes(clone_session(spark, {TASK_ROWS_SETTING: "300"}), 1000)
    ).averages
    log = publish_series(
        averages,
        "stockpriceavg",
        FolderLog(folder, schemas.SERIES_RECORDS),
        "",
        3000,
        [500.0],
    )
    assert max_file_rows(log) <= 600
