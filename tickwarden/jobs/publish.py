"""Batch jobs that publish keyed JSON records: quotes to the raw log, and averages or alarms to their output logs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tickwarden.operators.alarms import filter_alarms, score_log
from tickwarden.operators.ingest import (
    filter_accepted,
    extract_quotes,
    filter_rejected,
    plan_symbol_blocks,
    join_watchlist,
    extract_watched_polls,
)
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import encode_quote_records, encode_series_records
from tickwarden.rules import Rules
from tickwarden.session import side_by_side
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import FolderLog, Log
from tickwarden.sources.scratch import materialize, scratch_scope
from tickwarden.sources.sizing import get_rows_per_task, estimate_task_count

DEFAULT_SHARDS = 8

# Dropping duplicate and late quotes shrinks ranges unevenly, so plan tasks at half their target size.
_CUT_HEADROOM = 2


def build_raw_log_records(polls: DataFrame, shards: int) -> DataFrame:
    """Encode the accepted polls of watched symbols as raw log records, sharded by key hash."""
    metadata_columns = {
        "shard": pmod(F.hash("record_key"), shards),
        "received_at": col("fetched_at"),
    }
    # Sort before encoding to shuffle narrow rows. Range partitioning on seq stays balanced despite key skew.
    return encode_quote_records(filter_accepted(polls).orderBy("seq")).withColumns(
        metadata_columns
    )


def _payload_quarantine(output: Folder) -> FolderLog:
    return FolderLog(output / "rejected_payloads", schemas.REJECTED_PAYLOADS)


@scratch_scope()
def publish_quotes(
    payloads: DataFrame,
    watchlist: DataFrame,
    output: Folder,
    shards: int = DEFAULT_SHARDS,
    log: Log | None = None,
) -> Log:
    """Publish quotes for watched symbols to the raw ``log`` (default: the ``quote_log`` folder) and return it.

    Payloads without a quote are written to ``rejected_payloads`` with a rejection reason.
    """
    log = log or FolderLog(output / "quote_log", schemas.QUOTE_LOG)
    polls = materialize(extract_watched_polls(payloads, watchlist))
    with side_by_side(output.spark) as submit:
        submit(
            _payload_quarantine(output).append_missing, filter_rejected(polls), ["seq"]
        )
        log.append_missing(build_raw_log_records(polls, shards), ["seq"])
    return log


def quarantine_payloads(
    payloads: DataFrame, watchlist: DataFrame, output: Folder
) -> FolderLog:
    """Write only the ``rejected_payloads`` output of ``publish_quotes``, without shuffling valid payloads."""
    log = _payload_quarantine(output)
    rejected = filter_rejected(extract_quotes(payloads)).dropDuplicates(["seq"])
    log.append_missing(
        join_watchlist(rejected, watchlist, plan_symbol_blocks(payloads)), ["seq"]
    )
    return log


def _sort_by_seq(
    df: DataFrame, expected_rows: int, split_points: Sequence[float]
) -> DataFrame:
    """Sort globally by ``seq``. With too few ``split_points``, Spark recomputes ``df`` to sample range bounds."""
    spark = df.sparkSession
    num_ranges = len(split_points) + 1
    num_tasks = estimate_task_count(spark, expected_rows)
    if (
        not split_points
        or num_ranges * get_rows_per_task(spark) < _CUT_HEADROOM * expected_rows
    ):
        return (
            df.repartitionByRange(num_tasks, "seq").sortWithinPartitions("seq")
            if num_tasks
            else df.orderBy("seq")
        )
    num_tasks = min(
        _CUT_HEADROOM * (num_tasks or spark.sparkContext.defaultParallelism), num_ranges
    )
    bounds = [
        split_points[task * num_ranges // num_tasks - 1] for task in range(1, num_tasks)
    ]
    bucketed = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="seq", outputCol="_task"
    ).transform(df)
    return (
        bucketed.repartitionById(num_tasks, col("_task").cast("int"))
        .drop("_task")
        .sortWithinPartitions("seq")
    )


def publish_series(
    df: DataFrame,
    measure: str,
    log: Log,
    settings: str,
    expected_rows: int = 0,
    split_points: Sequence[float] = (),
) -> Log:
    """Write averages or alarms for all window sizes to one keyed ``log`` in ``seq`` order.

    See ``encode_series_records`` for the record format.

    Args:
        settings: The settings that produced the rows. Reruns only append missing rows, so a folder written with
            different settings is rejected.
        expected_rows: Estimated row count, used to size partitions so they sort without spilling.
        split_points: Ascending ``seq`` values that split the rows into roughly equal ranges, if known. Only valid
            when ``seq`` has no nulls.
    """
    if isinstance(log, FolderLog):
        log.folder.claim(f"{measure} {settings}")
    log.append_missing(
        encode_series_records(_sort_by_seq(df, expected_rows, split_points), measure),
        ["seq", "log_key"],
    )
    return log


@scratch_scope()
def publish_averages(monitor: Monitor, log: Log) -> Log:
    """Publish the running averages of stored quotes."""
    monitor = replace(monitor)
    expected_rows = monitor.blocks.total * len(monitor.rules)
    return publish_series(
        monitor.averages,
        "stockpriceavg",
        log,
        monitor.settings,
        expected_rows,
        monitor.blocks.cuts,
    )


@scratch_scope()
def publish_alarms(average_log: DataFrame, rules: Rules, log: Log) -> Log:
    """Publish the alarms derived from a stored averages log."""
    return publish_series(
        filter_alarms(score_log(average_log), rules),
        "deviation",
        log,
        " ".join(map(str, rules)),
    )
