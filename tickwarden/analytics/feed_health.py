"""Data quality reports on the quote feed, showing which records the monitor drops and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tickwarden.functions.times import MINUTE, day_of_timestamp
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.ingest import is_valid_quote, filter_valid_quotes
from tickwarden.operators.joins import lookup
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.scan import greatest, latest, previous, scan
from tickwarden.operators.windows import assign_windows, is_on_time
from tickwarden.rules import Rules
from tickwarden.sources.scratch import materialize

CANDIDATE_GRACES = (0, 1, 5, 10, 15, 30, 60)


def build_quality_report(quotes: DataFrame) -> DataFrame:
    """Count quotes by data quality outcome, per entity and arrival date.

    ``invalid``, ``repeats`` and ``kept`` sum to ``records``. A duplicate is ``revised`` if its price changed, and
    a retained quote is ``out_of_order`` if its entity already had a quote with a later event time.
    """
    event_time = col("lastupdatedate")
    price = col("currentstockprice")
    is_duplicate = col("repeat")
    blocks = Blocks.plan(quotes, "seq", ["record_key", "entityname"])
    lag_cols = {"prev_time": previous(event_time), "prev_price": previous(price)}
    flagged_df = scan(
        filter_valid_quotes(quotes), blocks, ["record_key"], lag_cols
    ).select(
        "seq",
        "entityname",
        "received_at",
        event_time,
        event_time.eqNullSafe(col("prev_time")).alias("repeat"),
        (price != col("prev_price")).alias("repriced"),
    )
    running_max_time = {"reached": greatest(when(~is_duplicate, event_time))}
    valid_df = scan(
        blocks.settle(flagged_df, "entityname"),
        blocks,
        ["entityname"],
        running_max_time,
    )
    invalid_df = quotes.filter(~is_valid_quote()).select("entityname", "received_at")
    return (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy("entityname", day_of_timestamp("received_at").alias("received_day"))
        .agg(
            count("*").alias("records"),
            count_if(is_duplicate.isNull()).alias("invalid"),
            count_if(is_duplicate).alias("repeats"),
            count_if(~is_duplicate).alias("kept"),
            count_if(is_duplicate & col("repriced")).alias("revised"),
            count_if(~is_duplicate & (event_time < col("reached"))).alias(
                "out_of_order"
            ),
        )
    )


def count_late_quotes_by_grace(
    quotes: DataFrame, rules: Rules, grace_periods: Sequence[int] = CANDIDATE_GRACES
) -> DataFrame:
    """Count the deduplicated quotes each grace period would drop as late, by per-shard and per-entity stream time."""
    monitor = Monitor(quotes)
    shard_time_df = monitor.blocks.settle(
        monitor.clocked.drop("shard", "currentstockprice"), "entityname"
    )
    stream_time_df = scan(
        shard_time_df,
        monitor.blocks,
        ["entityname"],
        {"entity_time": greatest("lastupdatedate")},
    )
    # An all-null row affects no counts but ensures every combination appears even if no quotes were retained.
    placeholder_df = quotes.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("bigint").alias("seq")
    )
    windowed_df = assign_windows(
        stream_time_df.unionByName(placeholder_df, allowMissingColumns=True), rules
    )

    late_counts = [
        struct(
            lit(clock).alias("clock"),
            lit(grace).alias("grace"),
            count_if(
                col(time_col) - col("window_start")
                >= (col("windowtime") + grace) * MINUTE
            ).alias("late"),
        )
        for clock, time_col in {"shard": "stream_time", "entity": "entity_time"}.items()
        for grace in grace_periods
    ]
    return (
        windowed_df.groupBy("entityname", "windowtime")
        .agg(count("seq").alias("kept"), array(*late_counts).alias("outcomes"))
        .select("windowtime", "kept", inline("outcomes"))
        .groupBy("windowtime", "clock", "grace")
        .agg(
            F.sum("kept").alias("kept"),
            F.sum("late").alias("late"),
            count_if(col("late") > 0).alias("entities"),
        )
    )


def attribute_late_quotes(quotes: DataFrame, rules: Rules) -> DataFrame:
    """Attribute each late quote to ``holder``, the entity that advanced the shard to its current stream time."""
    monitor = Monitor(quotes)
    deduped_df = monitor.blocks.settle(
        monitor.kept.select("seq", "shard", "entityname", "lastupdatedate"), "shard"
    )
    ordering_key = struct(
        "lastupdatedate", bitwise_not("seq").alias("earliness"), "entityname"
    )
    stream_time_df = scan(
        deduped_df, monitor.blocks, ["shard"], {"clock": greatest(ordering_key)}
    ).withColumns(
        {"stream_time": col("clock.lastupdatedate"), "holder": col("clock.entityname")}
    )
    is_holder = col("entityname") == col("holder")
    return (
        assign_windows(stream_time_df, rules)
        .filter(~is_on_time())
        .groupBy("shard", "windowtime", "holder", "entityname")
        .count()
        .groupBy("shard", "windowtime", "holder")
        .agg(
            F.sum(when(is_holder, col("count")).otherwise(0)).alias("own_dropped"),
            F.sum(when(~is_holder, col("count")).otherwise(0)).alias("others_dropped"),
            count_if(~is_holder).alias("victims"),
        )
    )


def find_stale_runs(quotes: DataFrame, min_polls: int = 10) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive polls in which a key's event time did not change."""
    blocks = Blocks.plan(quotes, "seq", ["record_key"])
    clustered_df = blocks.cluster(filter_valid_quotes(quotes), "record_key")
    poll_cols = ["seq", "currentstockprice", "received_at"]
    lag_cols = {
        f"prev_{name}": previous(name) for name in ("lastupdatedate", *poll_cols)
    }
    duplicates_df = scan(clustered_df, blocks, ["record_key"], lag_cols).filter(
        "lastupdatedate = prev_lastupdatedate"
    )

    # Only duplicates remain, so recover each run's original quote from the lag columns of its first duplicate.
    is_run_start = ~col("prev_repeat").eqNullSafe(col("prev_seq"))
    lagged_df = scan(
        blocks.settle(duplicates_df, "record_key"),
        blocks,
        ["record_key"],
        {"prev_repeat": previous("seq")},
    )
    current_poll = struct(*poll_cols)
    prev_poll = struct(*[col(f"prev_{name}").alias(name) for name in poll_cols])
    polls = when(is_run_start, array(prev_poll, current_poll)).otherwise(
        array(current_poll)
    )
    return (
        scan(
            lagged_df,
            blocks,
            ["record_key"],
            {"first_seq": latest(when(is_run_start, col("prev_seq")))},
        )
        .select("record_key", "first_seq", "lastupdatedate", inline(polls))
        .groupBy("record_key", "first_seq")
        .agg(
            F.max("seq").alias("last_seq"),
            F.max("lastupdatedate").alias("lastupdatedate"),
            count("*").alias("polls"),
            count_distinct("currentstockprice").alias("prices"),
            F.min("received_at").alias("frozen_from"),
            F.max("received_at").alias("frozen_until"),
        )
        .filter(col("polls") >= min_polls)
    )


def find_key_conflicts(quotes: DataFrame) -> DataFrame:
    """Find key-entity pairs that are not one-to-one. Quotes are deduplicated by key but averaged by entity."""
    pairs_df = materialize(
        quotes.dropna(subset=["record_key", "entityname"])
        .groupBy("record_key", "entityname")
        .agg(count("*").alias("records"), F.min("seq").alias("first_seq"))
    )
    name_counts_df = materialize(
        pairs_df.groupBy("record_key").agg(count("*").alias("names_of_key"))
    )
    key_counts_df = materialize(
        pairs_df.groupBy("entityname").agg(count("*").alias("keys_of_name"))
    )
    return (
        lookup(
            lookup(pairs_df, name_counts_df, ["record_key"], spread="entityname"),
            key_counts_df,
            ["entityname"],
            spread="record_key",
        )
        .filter((col("names_of_key") > 1) | (col("keys_of_name") > 1))
        .select(*pairs_df.columns, "names_of_key", "keys_of_name")
    )


def compute_shard_skew(quotes: DataFrame) -> DataFrame:
    """Measure the daily skew of keyed quotes across shards and identify each shard's hottest key.

    ``load`` is a shard's record count divided by the day's mean per shard. If ``top_key_records`` alone exceeds
    that mean, no key-based partitioning can balance the shards.
    """
    shard_stats_df = materialize(
        quotes.filter(col("record_key").isNotNull())
        .groupBy(
            day_of_timestamp("received_at").alias("received_day"), "shard", "record_key"
        )
        .count()
        .groupBy("received_day", "shard")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("keys"),
            min_by("record_key", struct(-col("count"), "record_key")).alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    means_df = shard_stats_df.groupBy("received_day").agg(avg("records").alias("mean"))
    return (
        shard_stats_df.join(means_df, "received_day")
        .withColumn("load", col("records") / col("mean"))
        .drop("mean")
    )
