"""Synthetic test data. All names, prices and malformed records are fictional."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources import schemas
from tickwarden.sources.logs import FolderLog
from tickwarden.streaming.job import StreamJob

START = int(datetime(2025, 6, 9, 22, 30, tzinfo=UTC).timestamp())
LONG_MAX = 2**63 - 1

HOT_ENTITY = "hot"
ENTITY_NAMES = [
    HOT_ENTITY,
    "Hot",
    "hot ",
    'say "b"\\c',
    "großhandel",
    "🌱 fund",
    "",
    "calm",
    "zed",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -8.0, 6400.0]


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def parse_quote_rows(text: str) -> list[tuple]:
    """Parse ``entity:price@time[#shard]`` tokens, such as ``a:100@300``, into raw quote rows in arrival order."""
    rows = []
    for seq, token in enumerate(text.split()):
        name, price, event_time, shard = [
            *token.replace("@", ":").replace("#", ":").split(":"),
            "0",
        ][:4]
        rows.append(
            (
                seq,
                int(shard),
                name,
                name,
                float(price),
                int(event_time),
                epoch_to_datetime(min(int(event_time), 2**32)),
            )
        )
    return rows


def quotes(spark: SparkSession, text: str) -> DataFrame:
    """Return the output of ``parse_quote_rows`` as a DataFrame."""
    return make_df(spark, schemas.RAW_QUOTES, parse_quote_rows(text))


def feed(job: StreamJob, df: DataFrame) -> FolderLog:
    """Append rows to the job's input log and run the job from its checkpoint until all available input is processed."""
    log = FolderLog(
        job.folder / "input", ", ".join(" ".join(column) for column in df.dtypes)
    )
    log.append(df, len(log.folder.numbered("segment")))
    job.start(log).awaitTermination()
    return log


def _generate_quotes(rng: random.Random, count: int) -> list[tuple]:
    """Generate three hours of quotes spanning midnight, with about 40% from one entity.

    Prices are multiples of 1/64, so their sums are exact in any order.
    """
    market_drift, last_event_times, rows = 0, {}, []
    entity_drift = dict.fromkeys(ENTITY_NAMES, 0)
    for index in range(count):
        name = HOT_ENTITY if rng.random() < 0.33 else rng.choice(ENTITY_NAMES)
        now = START + index * 3 * 3600 // count
        market_drift += rng.randint(-1, 1)
        entity_drift[name] += rng.randint(-3, 3)
        price = (
            64
            + (market_drift * (ENTITY_NAMES.index(name) % 3 * 2) + entity_drift[name])
            / 64
        )
        if rng.random() < 0.04:
            price = rng.choice([*_EDGE_CASE_NUMBERS, price + 2, price - 2])
        event_time = rng.choices(
            [
                now,
                last_event_times.get(name, now),
                now - rng.randrange(2400),
                now + 400,
            ],
            [160, 30, 12, 1],
        )[0]
        if name == HOT_ENTITY and 0.4 < index / count < 0.55:
            event_time = last_event_times[name]
        last_event_times[name] = event_time
        key = json.dumps(name)
        shard = ENTITY_NAMES.index(name) % 2
        if rng.random() < 0.03:
            key = rng.choice([None, name, json.dumps(HOT_ENTITY)])
        if rng.random() < 0.02:
            event_time = rng.choice([None, -1, 0])
        if index > 0.8 * count and rng.random() < 0.05:
            shard, event_time = 7, now - 2 * 3600
        received_at = epoch_to_datetime(now + rng.choice([0, 0, 0, 0.5, -2, -700]))
        rows.append(
            (
                3 * index - 100,
                shard,
                key,
                None if rng.random() < 0.01 else name,
                price,
                event_time,
                received_at,
            )
        )
    end_time = epoch_to_datetime(START + 4 * 3600)
    return [
        (-LONG_MAX - 1, -1, "first", "calm", 64.0, 5, epoch_to_datetime(-0.5)),
        *rows,
        (LONG_MAX - 2, 0, "last", HOT_ENTITY, 65.0, LONG_MAX - 1, end_time),
        (LONG_MAX - 1, 0, "last", HOT_ENTITY, 66.0, LONG_MAX, end_time),
        (LONG_MAX, 0, "last", "zed", 67.0, 0, end_time),
    ]


def _corrupt_json(rng: random.Random, text: str) -> str | None:
    return rng.choice(
        [
            None,
            "",
            text[:-3],
            text + "}",
            f"[{text}]",
            "null",
            "<html>busy</html>",
            "{}",
        ]
    )


def _randomize_number_format(rng: random.Random, number: float | None) -> object:
    return rng.choices(
        [number, str(number), {"raw": number}, "n/a", True], [60, 4, 1, 1, 1]
    )[0]


def _generate_log_records(rng: random.Random) -> list[tuple]:
    rows = []
    for seq, shard, key, name, price, event_time, received_at in _generate_quotes(
        rng, 900
    ):
        fields = {
            "entityname": name,
            "currentstockprice": _randomize_number_format(rng, price),
            "lastupdatedate": _randomize_number_format(rng, event_time),
        }
        text = json.dumps(
            fields, indent=rng.choice([None, 4]), ensure_ascii=rng.random() < 0.5
        )
        text = _corrupt_json(rng, text) if rng.random() < 0.04 else text
        value = (
            b"\xff" + text.encode()
            if text and rng.random() < 0.01
            else text and text.encode()
        )
        rows.append(
            (seq, shard, None if key is None else key.encode(), value, received_at)
        )
    return rows


def _generate_payloads(rng: random.Random) -> list[tuple]:
    rows = []
    for index, (seq, _, _, name, price, event_time, received_at) in enumerate(
        _generate_quotes(rng, 900)
    ):
        quote = {
            "regularMarketPrice": _randomize_number_format(rng, price),
            "regularMarketTime": _randomize_number_format(rng, event_time),
        }
        text = json.dumps(
            {
                "price": quote if rng.random() < 0.98 else [quote],
                "note": rng.choice([1, "1", None, {}]),
            }
        )
        should_corrupt = (
            rng.random() < 0.05 or 300 < index < 470 or (name == "zed" and index > 400)
        )
        symbol = None if name is None else f"S{ENTITY_NAMES.index(name)}"
        rows.append(
            (
                seq,
                symbol,
                _corrupt_json(rng, text) if should_corrupt else text,
                received_at,
            )
        )
    return rows + rng.sample(rows, 40) + [rows[50]] * 300


def _generate_averages(rng: random.Random, count: int) -> list[tuple]:
    """Generate averages on a 20-second grid, so many share a timestamp or are exactly one or two minutes apart."""
    rows, price_by_series = [], {}
    for index in range(count):
        series_key = (
            HOT_ENTITY if rng.random() < 0.33 else rng.choice([*ENTITY_NAMES, None]),
            rng.choice([5, 5, 5, 10, 10, 15, 15, 30]),
        )
        price_by_series[series_key] = (
            price_by_series.get(series_key, 64.0)
            + rng.choice([0, 0, 1, -1, 2, -2, 9, -9, 16, -16]) / 64
        )
        average = (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.03
            else price_by_series[series_key]
        )
        row = (
            2 * index - 7,
            *series_key,
            average,
            epoch_to_datetime(START + index * 900 // count * 20),
        )
        if rows and rng.random() < 0.03:
            row = (row[0], *rng.choice(rows)[1:])
        if index > count / 2 and rng.random() < 0.4:
            row = (
                row[0],
                HOT_ENTITY,
                5,
                rng.choice([64.0, 65.0]),
                epoch_to_datetime(START + 600),
            )
        rows.append(row)
    return rows


def write_messy_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table as Parquet, with rows in random order."""
    rng = random.Random(seed)

    def generate_tolerance_setting() -> tuple:
        tolerance = rng.choice(
            [None, math.nan, math.inf, 0.0, -1.0, 1 / 64, 0.001, 0.001, 0.003]
        )
        return (
            rng.choice([HOT_ENTITY] * 4 + ENTITY_NAMES + ["nobody"]),
            rng.choice([5, 5, 10, 15, 30]),
            tolerance,
        )

    raw_quotes = _generate_quotes(rng, 2400)
    changes = [
        (
            change_id,
            *generate_tolerance_setting(),
            epoch_to_datetime(START + 600 * rng.randrange(25)),
        )
        for change_id in range(300)
    ]
    watchlist_rows = [
        (f"S{n}", name, [None, "east", "east"][n % 3], "peers")
        for n, name in enumerate(ENTITY_NAMES)
        if n != 2
    ]
    tables = {
        "raw_quotes": raw_quotes,
        "quote_log": _generate_log_records(rng),
        "provider_payloads": _generate_payloads(rng),
        "watchlist": [
            *watchlist_rows,
            ("A", "calm", "west", None),
            ("T", HOT_ENTITY, "west", "others"),
            ("U", "unheard", None, None),
        ],
        "window_rules": [(5, 5, 0.00213), (10, 0, 0.00271), (15, 20, 0.00337)],
        "quote_store": [
            (json.dumps(HOT_ENTITY), HOT_ENTITY, None, START),
            ("first", None, 1.0, 5),
            ("retired", "gone", 2.0, 9),
        ],
        "average_log": _generate_averages(rng, 2400),
        "tolerance_changes": changes + changes[:30],
        "alarm_subscriptions": [
            (subscription_id, subscription_id % 7, *generate_tolerance_setting())
            for subscription_id in range(150)
        ],
        "quote_reviews": [
            (row[0], rng.choice([None, row[4] == 6400.0])) for row in raw_quotes[::3]
        ],
    }
    for name, rows in tables.items():
        table = make_arrow_table(
            getattr(schemas, name.upper()), rng.sample(rows, len(rows))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
