"""Provider availability and data quality metrics. All metrics count duplicate responses only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    min_by,
    struct,
    transform,
    when,
)

from tickwarden.functions.json_text import json_shape, parse_typed_members
from tickwarden.functions.times import day_of_timestamp
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.ingest import extract_quotes
from tickwarden.operators.scan import previous, scan
from tickwarden.sources.sizing import repartition_for_parsing


def _get_poll_outcomes(payloads: DataFrame) -> DataFrame:
    polls = extract_quotes(payloads.filter(col("symbol").isNotNull()))
    return polls.select(
        "seq", "symbol", "fetched_at", col("reason").isNull().alias("ok")
    ).distinct()


def compute_watchlist_coverage(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Reconcile the watchlist with received payloads, marking each symbol as unwatched, silent, failing or served."""
    poll_stats = (
        _get_poll_outcomes(payloads)
        .groupBy("symbol")
        .agg(
            count("*").alias("payloads"),
            count_if("ok").alias("readable"),
            F.max(when(col("ok"), col("fetched_at"))).alias("last_readable_at"),
        )
    )
    status = (
        when(col("entityname").isNull(), "unwatched")
        .when(col("payloads") == 0, "silent")
        .when(2 * col("readable") < col("payloads"), "failing")
        .otherwise("served")
    )
    symbols = watchlist.select("symbol", "entityname").join(
        poll_stats, "symbol", "full"
    )
    return symbols.fillna(0, ["payloads", "readable"]).withColumn("status", status)


def detect_outages(payloads: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive invalid responses per symbol, and when each recovered.

    Polls are grouped by their last preceding success, so a group holds a run of failures and the success that ends it.
    """
    is_success = col("ok")
    fetched_at = col("fetched_at")
    failed_seq = when(~is_success, col("seq"))
    blocks = Blocks.plan(payloads, "seq", ["symbol"])
    polls = blocks.settle(_get_poll_outcomes(payloads), "symbol")
    return (
        scan(
            polls,
            blocks,
            ["symbol"],
            {"last_success": previous(when(is_success, col("seq")))},
        )
        .groupBy("symbol", "last_success")
        .agg(
            F.min(failed_seq).alias("first_seq"),
            F.max(failed_seq).alias("last_seq"),
            count(failed_seq).alias("failures"),
            min_by(fetched_at, failed_seq).alias("started_at"),
            F.max(when(is_success, fetched_at)).alias("recovered_at"),
        )
        .filter(col("failures") >= min_failures)
        .drop("last_success")
    )


def _field_struct(path: Column, member: Column) -> Column:
    return struct(path.alias("field_path"), member["json_type"].alias("json_type"))


def _flatten_fields(member: Column) -> Column:
    """Flatten a top-level JSON member and its direct children into an array of dotted paths and types."""
    nested = transform(
        member["nested"],
        lambda child: _field_struct(
            concat_ws(".", member["name"], child["name"]), child
        ),
    )
    return concat(
        array(_field_struct(member["name"], member)), coalesce(nested, array())
    )


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count responses by day, field path (up to two levels deep) and JSON type.

    Responses vary in their values but share few shapes, so they are aggregated by shape and only the shapes are parsed.
    """
    day = day_of_timestamp("fetched_at").alias("fetched_day")
    shape = json_shape(col("payload")).alias("shape")
    fields = array_distinct(
        flatten(transform(parse_typed_members(col("shape")), _flatten_fields))
    )
    return (
        repartition_for_parsing(payloads)
        .select("seq", day, shape)
        .distinct()
        .groupBy("fetched_day", "shape")
        .agg(count("*").alias("payloads"), F.min("seq").alias("first_seq"))
        .select("*", inline(fields))
        .groupBy("fetched_day", "field_path", "json_type")
        .agg(F.sum("payloads").alias("payloads"), F.min("first_seq").alias("first_seq"))
    )
