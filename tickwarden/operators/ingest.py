"""Parse and validate quotes from provider responses, raw log bytes and stored rows.

Invalid input never fails a job. Each reader adds ``reason``, which names the first check a row failed and is null
for a valid quote; ``filter_accepted`` and ``filter_rejected`` then split the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, struct, when

from tickwarden.functions.evaluation import evaluate_once
from tickwarden.functions.json_text import ascii_json_string, parse_object, parse_record
from tickwarden.functions.numbers import is_finite, parse_epoch, parse_number
from tickwarden.functions.times import event_time
from tickwarden.operators.blocks import Blocks
from tickwarden.sources.sizing import repartition_for_parsing

QUOTE_FIELDS = ("entityname", "currentstockprice", "lastupdatedate")

# JSON fields read from a provider response, a raw log record and a published average. They are parsed as
# strings because numbers can also arrive quoted.
_RESPONSE_FIELDS = (
    "price: struct<regularMarketPrice: string, regularMarketTime: string>"
)
_RECORD_FIELDS = QUOTE_FIELDS
_AVERAGE_FIELDS = ("entityname", "windowtime", "stockpriceavg")

# Fields that a deduplicated quote record has in addition to those of a raw record.
_DEDUP_FLAGS = ("isduplicate",)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return df.filter(col("reason").isNotNull())


def _quote_checks() -> dict[str, Column]:
    """Return the quote validation checks in evaluation order, keyed by rejection reason."""
    return {
        "missing_key": col("record_key").isNotNull(),
        "missing_entity": col("entityname").isNotNull(),
        **_value_checks(),
    }


def _value_checks() -> dict[str, Column]:
    return {
        "bad_price": col("currentstockprice").isNotNull()
        & is_finite("currentstockprice"),
        "bad_time": col("lastupdatedate").isNotNull() & (col("lastupdatedate") >= 0),
    }


def _first_failure_reason(checks: dict[str, Column]) -> Column:
    return coalesce(*[when(~is_valid, reason) for reason, is_valid in checks.items()])


def is_valid_quote() -> Column:
    """Check that a typed quote has a key, an entity, a finite price and a non-negative timestamp."""
    has_key, has_entity, has_valid_price, has_valid_time = _quote_checks().values()
    return has_key & has_entity & has_valid_price & has_valid_time


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the valid typed quotes, using predicates that are pushed down to the file scan."""
    return quotes.filter(is_valid_quote())


def filter_invalid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the invalid typed quotes, each with its rejection ``reason``."""
    return quotes.filter(~is_valid_quote()).withColumn(
        "reason", _first_failure_reason(_quote_checks())
    )


def _with_parsed_values(df: DataFrame, price: Column, time: Column) -> DataFrame:
    values = struct(
        parse_number(price).alias("currentstockprice"),
        parse_epoch(time).alias("lastupdatedate"),
    )
    return df.withColumn("_values", evaluate_once(values)).select(
        *df.columns, "_values.*"
    )


def _with_parsed_json(
    log: DataFrame, fields: tuple[str, ...], flags: tuple[str, ...] = ()
) -> DataFrame:
    text = col("log_value").cast("string")
    parsed = parse_record(
        text, fields, verbatim=["entityname", "lastupdatedate"], flags=flags
    )
    return repartition_for_parsing(log).withColumn(
        "_json", evaluate_once(when(is_valid_utf8(text), parsed))
    )


def decode_averages(log: DataFrame) -> DataFrame:
    """Add the series key, ``stockpriceavg``, ``published_at`` and ``reason`` to the records of an averages log."""
    typed_columns = {
        "entityname": col("_json.entityname"),
        "windowtime": col("_json.windowtime").try_cast("int"),
        "stockpriceavg": parse_number(col("_json.stockpriceavg")),
        "published_at": col("received_at"),
    }
    checks = {
        "malformed_json": col("_json").isNotNull(),
        "missing_entity": col("entityname").isNotNull(),
        "bad_window": col("windowtime").isNotNull(),
        "bad_average": col("stockpriceavg").isNotNull() & is_finite("stockpriceavg"),
        "missing_position": col("seq").isNotNull() & col("received_at").isNotNull(),
    }
    decoded = _with_parsed_json(log, _AVERAGE_FIELDS).withColumns(typed_columns)
    return decoded.withColumn("reason", _first_failure_reason(checks)).drop("_json")


def decode_records(log: DataFrame) -> DataFrame:
    """Add ``record_key``, the typed quote fields and ``reason`` to raw log records."""
    parsed = _with_parsed_json(log, _RECORD_FIELDS, _DEDUP_FLAGS)
    keyed = parsed.withColumns(
        {
            "record_key": col("log_key").cast("string"),
            "entityname": col("_json.entityname"),
        }
    )
    typed = _with_parsed_values(
        keyed, col("_json.currentstockprice"), col("_json.lastupdatedate")
    )
    checks = {"malformed_json": col("_json").isNotNull(), **_quote_checks()}
    return typed.withColumn("reason", _first_failure_reason(checks)).drop("_json")


def decode_valid_quotes(log: DataFrame) -> DataFrame:
    """Decode a raw log and return its valid quotes."""
    return filter_accepted(decode_records(log)).drop("log_key", "log_value")


def extract_quotes(payloads: DataFrame) -> DataFrame:
    """Add the parsed price, timestamp and ``reason`` to provider responses."""
    json_struct = parse_object(
        col("payload"), _RESPONSE_FIELDS, verbatim=["regularMarketTime"]
    )
    parsed = repartition_for_parsing(payloads).withColumn(
        "_json", evaluate_once(json_struct)
    )
    typed = _with_parsed_values(
        parsed,
        col("_json.price.regularMarketPrice"),
        col("_json.price.regularMarketTime"),
    )
    checks = {"malformed_json": col("_json").isNotNull(), **_value_checks()}
    return typed.withColumn("reason", _first_failure_reason(checks)).drop("_json")


def extract_distinct_polls(payloads: DataFrame) -> DataFrame:
    """Apply ``extract_quotes`` and deduplicate the responses by ``seq``.

    Responses are parsed first and only rejected ones keep their payload, which reduces the shuffle size.
    """
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return (
        extract_quotes(payloads)
        .withColumn("payload", rejected_payload)
        .dropDuplicates(["seq"])
    )


def plan_symbol_blocks(payloads: DataFrame) -> Blocks:
    """Build a block plan for the symbols polled often enough to need salting."""
    return Blocks.plan(payloads, "seq", ["symbol"])


def join_watchlist(polls: DataFrame, watchlist: DataFrame, blocks: Blocks) -> DataFrame:
    """Inner join polls to the watchlist on ``symbol``, adding ``entityname`` and ``record_key``.

    The watchlist grows with the data, so there is no broadcast hint.
    """
    symbol_lookup = watchlist.select(
        "symbol", "entityname", ascii_json_string("entityname").alias("record_key")
    )
    return blocks.lookup(polls, symbol_lookup, ["symbol"])


def extract_watched_polls(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the parsed, deduplicated polls for symbols on the watchlist."""
    return join_watchlist(
        extract_distinct_polls(payloads), watchlist, plan_symbol_blocks(payloads)
    )


def with_event_time(quotes: DataFrame) -> DataFrame:
    """Add ``event_time``, the provider's quote time as a timestamp."""
    return quotes.withColumn("event_time", event_time(col("lastupdatedate")))
