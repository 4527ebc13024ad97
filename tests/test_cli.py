"""Tests for the command-line interface and its configuration options."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_arrow_table
from tickwarden import WindowRule, cli
from tickwarden.operators.records import decode_series_records
from tickwarden.plans import monitor
from tickwarden.plans.catalog import QUERIES
from tickwarden.sources import schemas

MESSY_DATA_RULE_ARGS = [
    "--rule",
    "5:0.00213",
    "--rule",
    "10:0.00271:0",
    "--rule",
    "15:0.00337:20",
]


def test_grace_period_defaults_to_window_size():
    assert WindowRule.parse("10:0.02") == WindowRule(10, 10, 0.02)
    assert WindowRule.parse("10:0:3") == WindowRule(10, 3, 0.0)


@pytest.mark.parametrize(
    "rule", [None, "5", "5:", "5:low", "5:nan", "0:0.1", "5:0.1:-1", "2000:0.1"]
)
def test_rejects_missing_or_invalid_rule_before_spark_starts(rule, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "replay",
                "--input",
                "quotes",
                "--output",
                "out",
                *([] if rule is None else ["--rule", rule]),
            ]
        )


@pytest.mark.parametrize(
    "rows", [[], [(5, 5, None)], [(5, 5, math.nan)], [(5, 5, 0.1), (5, 0, 0.2)]]
)
def test_rejects_invalid_rules_table_before_writing_output(
    spark, rough_dir, tmp_path, folder, rows
):
    pq.write_table(
        make_arrow_table(schemas.WINDOW_RULES, rows), tmp_path / "rules.parquet"
    )
    path_args = ["--input", f"{rough_dir}/raw_quotes.parquet", "--output", folder.path]
    with pytest.raises(ValueError, match="rule|tolerance"):
        cli.main(
            ["replay", *path_args, "--rules-table", str(tmp_path / "rules.parquet")],
            spark,
        )
    assert not folder.exists()


def test_replay_reads_arguments_from_config_file(spark, rough_dir, tmp_path, folder):
    config_path = tmp_path / "replay.conf"
    config_path.write_text(
        f"# nightly replay\n--input {rough_dir}/raw_quotes.parquet\n\n{' '.join(MESSY_DATA_RULE_ARGS)}\n"
    )
    cli.main(["replay", f"@{config_path}", "--output", folder.path], spark)
    alarms_df = spark.read.parquet((folder / "alarms").path).drop("segment")
    assert_same_rows(alarms_df, run_sql(rough_dir, monitor.PRICE_ALARMS_SQL))


def test_stream_monitor_consumes_published_quote_log(spark, rough_dir, folder):
    input_args = [
        "--input",
        f"{rough_dir}/provider_payloads.parquet",
        "--watchlist",
        f"{rough_dir}/watchlist.parquet",
    ]
    cli.main(["publish", *input_args, "--output", folder.path], spark)
    path_args = [
        "--input",
        f"{folder.path}/quote_log",
        "--output",
        f"{folder.path}/job",
        "--alarms",
        f"{folder.path}/out",
    ]
    cli.main(
        ["stream-monitor", *path_args, *MESSY_DATA_RULE_ARGS, "--clock", "entity"],
        spark,
    )
    alarms_df = decode_series_records(
        spark.read.parquet(f"{folder.path}/out"), "deviation"
    )
    assert_same_rows(
        alarms_df.drop("series_key", "log_value"),
        run_sql(rough_dir, monitor.PAYLOADS_TO_ALARMS_SQL),
    )


def test_named_query_writes_results_to_parquet(spark, rough_dir, folder):
    cli.main(
        ["query", "tolerance_filter", "--input", rough_dir, "--output", folder.path],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(folder.path),
        run_sql(rough_dir, monitor.TOLERANCE_FILTER_SQL),
    )


def test_docs_list_every_named_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
