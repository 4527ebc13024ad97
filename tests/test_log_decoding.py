"""Tests that the logs between streaming stages are decoded in a single pass by the tasks that read them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.made_up import make_df, quotes
from tests.test_task_sizes import generate_skewed_quotes
from tickwarden.functions import json_text
from tickwarden.operators.ingest import (
    QUOTE_FIELDS,
    decode_records,
    decode_valid_quotes,
)
from tickwarden.operators.records import (
    encode_deduped_quote_records,
    encode_quote_records,
)


def test_deduped_quotes_are_decoded_without_general_parser(spark, monkeypatch):
    monkeypatch.setattr(json_text, "parse_object", lambda *_: lit(None))
    deduped_df = quotes(spark, "a:100@0 b:0.25@5").withColumn("isduplicate", lit(False))
    log_df = encode_deduped_quote_records(deduped_df).select(
        "seq", "log_key", "log_value"
    )
    assert_same_rows(
        decode_valid_quotes(log_df).select(*QUOTE_FIELDS),
        deduped_df.select(*QUOTE_FIELDS).collect(),
    )


def test_edge_case_deduped_records_match_general_parser(spark, monkeypatch):
    # The malformed records are synthetic.
    names = ['"a"', '""', '"$1 é"', r'"a\"b"', "5", "null"]
    prices = [
        "1.50",
        "-0",
        "-0.0",
        "01",
        "1e2",
        "NaN",
        '"2"',
        "null",
        "9" * 18,
        "0." + "3" * 24,
    ]
    suffixes = [
        "false}",
        "true}",
        " false }\n",
        "null}",
        "False}",
        "falsey}",
        "false",
        "false,}",
        "false}x",
        "}",
    ]
    suffixes += ['false,"isduplicate":true}', 'false,"entityname":"b"}']
    values = [
        f'{{"entityname":{name},"currentstockprice":{price},"lastupdatedate":{time},"isduplicate":{suffix}'.encode()
        for name in names
        for price in prices
        for time in ("7", "7.90", "-0", "-1", "null")
        for suffix in suffixes
    ]
    rows = [
        (seq, b"k" if seq % 7 else None, value)
        for seq, value in enumerate([*values, None, b""])
    ]
    log_df = make_df(
        spark, "seq bigint, log_key binary, log_value binary", rows + rows[:30]
    )
    decoded_df = decode_records(log_df)

    def parse_with_general_parser(text, names, verbatim, flags=()):
        return json_text.parse_object(
            text, ", ".join(f"{name}: string" for name in names), verbatim
        )

    monkeypatch.setattr(
        "tickwarden.operators.ingest.parse_record", parse_with_general_parser
    )
    assert_same_rows(decoded_df, decode_records(log_df))


@pytest.mark.parametrize("one_file", [True, False])
def test_decoding_shuffles_only_when_log_has_fewer_files_than_cores(
    spark, folder, capsys, one_file
):
    num_cores = spark.sparkContext.defaultParallelism
    num_files = 1 if one_file else num_cores
    records_df = encode_quote_records(generate_skewed_quotes(spark)).select(
        "seq", "log_key", "log_value"
    )
    records_df.repartition(num_files).write.parquet(folder.path, compression="none")
    decoded_df = decode_valid_quotes(spark.read.parquet(folder.path))
    decoded_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == (num_files < num_cores)
    assert decoded_df.select(spark_partition_id()).distinct().count() == num_cores
