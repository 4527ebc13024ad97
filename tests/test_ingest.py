"""Tests for JSON decoding and encoding. The malformed records and responses are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, isnull

from tests.comparing import assert_same_rows, run_sql_as_tuples
from tests.made_up import LONG_MAX, make_df, epoch_to_datetime
from tickwarden.analytics.provider import profile_fields
from tickwarden.functions.json_text import (
    ascii_json_string,
    json_string,
    parse_object,
    parse_record,
)
from tickwarden.operators.ingest import (
    QUOTE_FIELDS,
    decode_records,
    decode_valid_quotes,
    extract_quotes,
    filter_valid_quotes,
)
from tickwarden.plans.ingest import record_encode
from tickwarden.sources import schemas


def make_record(name='"a"', price="1.5", time="7", extra=""):
    return f'{{"entityname": {name},\n "currentstockprice": {price}, "lastupdatedate": {time}{extra}}}'.encode()


OVERSIZED_FIELDS = [
    f'"big": {"9" * 1500}',
    f'"{"n" * 60_000}": 1',
    f'"deep": {"[" * 1200}"]"{"]" * 1200}, "after": [1]',
]

# Pairs of (record value, expected quote or rejection reason).
RECORDS = [
    (make_record(), ("a", 1.5, 7)),
    (b"  " + make_record() + b"\n", ("a", 1.5, 7)),
    (make_record(price='"12.5"', time='"7.9"'), ("a", 12.5, 7)),
    (make_record(price="-1e2", time="1.7491104185e9"), ("a", -100.0, 1749110418)),
    (make_record(price="0", time="0"), ("a", 0.0, 0)),
    (make_record(time=LONG_MAX), ("a", 1.5, LONG_MAX)),
    (make_record(name='" A\\u00df "'), (" Aß ", 1.5, 7)),
    (make_record(name="42"), ("42", 1.5, 7)),
    (make_record(name='""'), ("", 1.5, 7)),
    (
        make_record(extra=', "origin": {"lastupdatedate": 9, "x": NaN}, "_seal": []'),
        ("a", 1.5, 7),
    ),
    (make_record(extra=', "lastupdatedate": 8'), ("a", 1.5, 8)),
    (make_record(time="1749110418.99999999"), ("a", 1.5, 1749110418)),
    (make_record(time="7." + "9" * 40), ("a", 1.5, 7)),
    *[(make_record(name=name), (name, 1.5, 7)) for name in ("1.50", "1e2", "-0.10E+3")],
    (
        make_record(name=json.dumps('say "entityname": 1.50')),
        ('say "entityname": 1.50', 1.5, 7),
    ),
    (make_record(price="1." + "0" * 1500), ("a", 1.0, 7)),
    *[(make_record(extra=f", {field}"), ("a", 1.5, 7)) for field in OVERSIZED_FIELDS],
    *[
        (make_record(extra=f", {field}")[:-2] + b",}", "malformed_json")
        for field in OVERSIZED_FIELDS
    ],
    (make_record(time="07.5"), "malformed_json"),
    (make_record(extra=', "open": ' + "[" * 1200), "malformed_json"),
    (None, "malformed_json"),
    (b"", "malformed_json"),
    (b"null", "malformed_json"),
    (make_record()[:-1], "malformed_json"),
    (make_record() + b" x", "malformed_json"),
    (make_record() + b"] x", "malformed_json"),
    (make_record() + b"," + make_record(), "malformed_json"),
    (b"[" + make_record() + b"]", "malformed_json"),
    (make_record().replace(b'"', b"'"), "malformed_json"),
    (make_record().replace(b'"a"', b'"\xff"'), "malformed_json"),
    (b"{}", "missing_entity"),
    (make_record(name="null", price="null"), "missing_entity"),
    (make_record().replace(b"entityname", b"EntityName"), "missing_entity"),
    *[
        (make_record(price=price, time="-1"), "bad_price")
        for price in ("NaN", "-Infinity", '"Infinity"', "1e999", "true")
    ],
    *[
        (make_record(price=price), "bad_price")
        for price in ("null", '""', '"1d"', '"0x1p3"', "[1]", '{"raw": 1}')
    ],
    *[
        (make_record(time=time), "bad_time")
        for time in ("null", "-1", "-0.5", '"soon"', "NaN", "1e30", LONG_MAX + 1)
    ],
]

RESPONSES = [
    (
        '{"price": {"regularMarketPrice": "2", "regularMarketTime": 7.5}, "other": [NaN]}',
        (2.0, 7),
    ),
    ('{"price": {"regularMarketPrice": 2, "regularMarketTime": 7}', "malformed_json"),
    ("<html>busy</html>", "malformed_json"),
    ('{"price": 5}', "bad_price"),
    ('{"price": [{"regularMarketPrice": 2, "regularMarketTime": 7}]}', "bad_price"),
    (
        json.dumps({"price": '{"regularMarketPrice": 2, "regularMarketTime": 7}'}),
        "bad_price",
    ),
    ('{"price": {"regularMarketPrice": 2}, "regularMarketTime": 7}', "bad_time"),
]


def test_records_are_decoded_or_rejected_with_first_error(spark):
    rows = [
        (seq, 0, b"k", value, epoch_to_datetime(0))
        for seq, (value, _) in enumerate(RECORDS)
    ]
    decoded = (
        decode_records(make_df(spark, schemas.QUOTE_LOG, rows)).orderBy("seq").collect()
    )
    assert [
        (row.log_value, row.reason or tuple(row[name] for name in QUOTE_FIELDS))
        for row in decoded
    ] == RECORDS


def test_missing_key_is_checked_after_json_syntax_and_before_fields(spark):
    log_df = make_df(
        spark,
        schemas.QUOTE_LOG,
        [
            (0, 0, None, b"{", epoch_to_datetime(0)),
            (1, 0, None, b"{}", epoch_to_datetime(0)),
        ],
    )
    assert_same_rows(
        decode_records(log_df).select("seq", "reason"),
        [(0, "malformed_json"), (1, "missing_key")],
    )


def test_responses_are_parsed_or_rejected_with_first_error(spark):
    rows = [
        (seq, "S", text, epoch_to_datetime(0))
        for seq, (text, _) in enumerate(RESPONSES)
    ]
    extracted = (
        extract_quotes(make_df(spark, schemas.PROVIDER_PAYLOADS, rows))
        .orderBy("seq")
        .collect()
    )
    assert [
        (row.payload, row.reason or (row.currentstockprice, row.lastupdatedate))
        for row in extracted
    ] == RESPONSES


def test_names_are_quoted_as_json_strings(spark):
    names = [
        "plain",
        "",
        "[x]",
        'a "b" \\c',
        "ß 🌱",
        "\\u00DF",
        "tab\t\n\x1f\x7f/",
        "é" * 50_000,
    ]
    df = make_df(spark, "name string", [(name,) for name in names])
    for name, unicode_json, ascii_json in df.select(
        "name", json_string("name"), ascii_json_string("name")
    ).collect():
        assert ascii_json == json.dumps(name)
        assert unicode_json == json.dumps(name, ensure_ascii=False).replace(
            "\\u001f", "\\u001F"
        )


def test_quote_encoding_round_trips(spark, rough):
    columns = ["seq", "shard", "record_key", *QUOTE_FIELDS]
    log_df = record_encode(spark, rough.folder).withColumn(
        "log_value", col("log_value").cast("binary")
    )
    assert_same_rows(
        decode_valid_quotes(log_df).select(*columns),
        filter_valid_quotes(rough.raw_quotes).select(*columns),
    )


JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

EDGE_CASE_RESPONSES = [
    '{"a": 1, "a": "x", "b": {"c": NaN, "c": true, "d": -Infinity, "e": {"deep": 1}}, "": {"": null}}',
    '{"b": {"c": 1}, "b": [{"c": 1}], "s": "{\\"not\\": 1}", "t": "true", "n": "null", "N": "NaN", "q\\"": ""}',
    '{"x.y": 1, "x": {"y": 2}, "\\u00e9": false, "_seal": 1e999}',
    json.dumps({"long": 'a "quoted" \\ line\n' * 20_000}),
    '{"k 25" : -0.050e+12, "k 26": "a\\": 27", "\\u0032": [10, "x", {"y": 3}]}',
    *[
        f'{{"a": {value}, "b": "c"}}'
        for value in ("012", "1.5.5", "1.", '"\\q"', '"\t"', '"\\u12"', '"x" 5')
    ],
    '{"a": 1} trailing',
    '"a"',
]


@pytest.mark.parametrize("source", ["small_dir", "rough_dir"])
def test_field_profile_matches_python_json_parser(spark, request, source):
    rows = run_sql_as_tuples(
        request.getfixturevalue(source), "SELECT * FROM provider_payloads"
    )
    rows += [
        (10**15 + seq, None, text, epoch_to_datetime(0))
        for seq, text in enumerate(EDGE_CASE_RESPONSES)
    ]
    seqs_by_field = defaultdict(set)
    for seq, _, text, fetched_at in rows:
        try:
            top_level_fields = list(json.loads(text).items())
        except (TypeError, ValueError, AttributeError):
            continue
        nested_fields = [
            (f"{parent}.{name}", v)
            for parent, obj in top_level_fields
            if type(obj) is dict
            for name, v in obj.items()
        ]
        for path, value in top_level_fields + nested_fields:
            seqs_by_field[
                epoch_to_datetime(fetched_at.timestamp()).date(),
                path,
                JSON_TYPES.get(type(value), "number"),
            ].add(seq)
    expected = [(*field, len(seqs), min(seqs)) for field, seqs in seqs_by_field.items()]
    assert_same_rows(
        profile_fields(make_df(spark, schemas.PROVIDER_PAYLOADS, rows)), expected
    )


def test_parse_record_matches_general_parser_and_uses_fast_path_for_simple_records(
    spark,
):
    names = [
        '"a"',
        '""',
        '"$1 \u00e9\u2028"',
        r'"a\"b"',
        r'"\u0041"',
        '"a\tb"',
        "5",
        "null",
    ]
    prices = [
        "1.50",
        "0",
        "-0",
        "-0.0",
        "-3",
        "01",
        "1.",
        ".5",
        "1e2",
        "NaN",
        '"2"',
        "9" * 30,
    ]
    texts = [
        make_record(name, price, time).decode()
        for name in names
        for price in prices
        for time in ("7", "7.90", "-0")
    ]
    simple = texts[0]
    texts += [
        None,
        "",
        '""',
        f" {simple}\r\n",
        f"{simple}x",
        simple * 2,
        simple[:-1],
        f"\x0b{simple}",
        f"{simple}\u2028",
    ]
    schema_ddl = ", ".join(f"{name}: string" for name in QUOTE_FIELDS)
    verbatim_fields = ["entityname", "lastupdatedate"]
    df = make_df(spark, "seq bigint, text string", list(enumerate(texts)))

    def select_parsed_fields(parsed_col):
        price = (
            col("json.currentstockprice")
            .try_cast("double")
            .cast("string")
            .alias("price")
        )
        columns = (
            isnull("json").alias("malformed"),
            "json.entityname",
            price,
            "json.lastupdatedate",
        )
        return df.withColumn("json", parsed_col).select("seq", *columns)

    fast_path_col = parse_record(col("text"), QUOTE_FIELDS, verbatim_fields)
    assert_same_rows(
        select_parsed_fields(fast_path_col),
        select_parsed_fields(parse_object(col("text"), schema_ddl, verbatim_fields)),
    )
    # The general parser would normalise this price to 1.5.
    assert (
        df.filter("seq = 0").select(fast_path_col["currentstockprice"]).first()[0]
        == "1.50"
    )
