"""Tests that hot keys are split into balanced blocks and block-based operators match a sequential pass."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tests.comparing import assert_same_rows
from tests.made_up import make_df, epoch_to_datetime
from tickwarden import DEFAULT_RULES
from tickwarden.analytics.alarm_reports import episodes
from tickwarden.analytics.signals import finished_window_alarms
from tickwarden.operators.blocks import (
    BLOCK_COL,
    NUM_SALT_BUCKETS,
    MIN_BLOCK_ROWS_SETTING,
    Blocks,
)
from tickwarden.operators.components import connected_components
from tickwarden.operators.fold import Recurrence, fold, in_lanes
from tickwarden.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup,
)
from tickwarden.operators.nearby import with_trailing_moments
from tickwarden.operators.ranges import with_prefix_sums
from tickwarden.operators.scan import (
    as_of_join,
    greatest,
    latest,
    least,
    previous,
    scan,
    total,
    with_recent_values,
)
from tickwarden.operators.ticks import plan_tick_blocks
from tickwarden.session import clone_session
from tickwarden.sources import schemas

SCHEMA = "key string, seq bigint, value bigint"
SEEDS = {"hot": 1000, "k1": -5, "absent": 3}


@pytest.fixture(scope="module")
def history():
    """Return rows where about half share one key and seq gaps grow rapidly, so equal-width ranges would be skewed."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [f"k{index}" for index in range(20)]
    return [
        (rng.choice(keys), n**6, None if 300 < n < 600 else rng.randrange(-99, 99))
        for n in range(800)
    ]


@pytest.fixture(params=["whole", "split"])
def table_and_blocks(request, splitting, history):
    df = make_df(splitting, SCHEMA, history)
    return df, (
        Blocks.plan(df, "seq", ["key"]) if request.param == "split" else Blocks("seq")
    )


def max_block_rows(assigned_df):
    return assigned_df.groupBy("key", BLOCK_COL).count().agg(F.max("count")).first()[0]


def test_only_hot_keys_are_split_and_block_size_is_bounded(splitting, history):
    df = make_df(splitting, SCHEMA, history)
    assigned_df = Blocks.plan(df, "seq", ["key"]).assign(df, "key")
    assert assigned_df.filter("key <> 'hot'").select(BLOCK_COL).distinct().count() == 1
    assert max_block_rows(assigned_df) <= len(history) / 8


def test_large_table_is_split_with_default_settings(spark):
    df = spark.range(900_000).select(
        col("id").alias("seq"), expr("if(id % 3 = 0, -1, id % 999)").alias("key")
    )
    assert max_block_rows(Blocks.plan(df, "seq", ["key"]).assign(df, "key")) < 60_000


def test_more_shuffle_partitions_produce_smaller_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "1")
    df = session.range(600_000).select(
        col("id").alias("seq"), expr("if(id % 3 = 0, -1, id % 999)").alias("key")
    )
    block_plan = Blocks.plan(df, "seq", ["key"])
    assert len(block_plan.hot["key"]) == 1 and len(block_plan.cuts) <= 400
    assert max_block_rows(block_plan.assign(df, "key")) < 600_000 / 200


def test_small_tables_and_keys_that_aggregate_to_few_rows_are_not_split(
    spark, splitting, history
):
    assert not Blocks.plan(make_df(spark, SCHEMA, history), "seq", ["key"]).splits(
        "key"
    )
    assert not Blocks.plan(
        make_df(splitting, SCHEMA, history), "seq", ["key"], grain=10**17
    ).splits("key")


def test_rows_with_same_seq_are_spread_across_salt_buckets(splitting):
    rows = [("hot", 5 if n % 2 else n, n // 2 % NUM_SALT_BUCKETS) for n in range(800)]
    df = make_df(splitting, SCHEMA, rows)
    assert (
        max_block_rows(Blocks.plan(df, "seq", ["key"]).assign(df, "key", lane="value"))
        <= 110
    )


def test_seeded_scan_matches_sequential_pass(table_and_blocks, history):
    df, block_plan = table_and_blocks
    values_by_key = {key: [value] for key, value in SEEDS.items()}
    expected = []
    for key, seq, value in history:
        prev_values = values_by_key.get(key, [])
        values = values_by_key[key] = (
            prev_values if value is None else [*prev_values, value]
        )
        running_aggs = (
            (values[-1], max(values), min(values), sum(values))
            if values
            else (None,) * 4
        )
        expected.append(
            (key, seq, value, prev_values[-1] if prev_values else None, *running_aggs)
        )
    columns = {
        function.__name__: function("value")
        for function in (previous, latest, greatest, least, total)
    }
    seeds_df = make_df(df.sparkSession, "key string, value bigint", list(SEEDS.items()))
    assert_same_rows(scan(df, block_plan, ["key"], columns, seeds=seeds_df), expected)


def test_recent_values_span_multiple_small_blocks(splitting, history):
    rows = history[:40]
    df = make_df(splitting, SCHEMA, rows)
    expected = [
        (*row, [seq for key, seq, _ in rows[:n][::-1] if key == row[0]][:7])
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        with_recent_values(df, Blocks.plan(df, "seq", ["key"]), "key", {"seq": 7}),
        expected,
    )


def test_as_of_join_matches_latest_row_at_or_before_probe(splitting):
    timeline = [("hot", seq, 100 + seq) for seq in range(3, 40, 7)] + [("cold", 10, -1)]
    probes = [
        ("hot", seq, n) for n, seq in enumerate([*range(45), *[10] * 60, *[11] * 60])
    ] + [("cold", 9, -1)]
    probe_df = make_df(splitting, "key string, seq bigint, probe bigint", probes)
    expected = [
        (
            key,
            seq,
            n,
            max(
                (
                    value
                    for right_key, right_seq, value in timeline
                    if right_key == key and right_seq <= seq
                ),
                default=None,
            ),
        )
        for key, seq, n in probes
    ]
    block_plan = Blocks.plan(probe_df, "seq", ["key"])
    assert_same_rows(
        as_of_join(probe_df, make_df(splitting, SCHEMA, timeline), block_plan, ["key"]),
        expected,
    )


def test_fold_is_exact_when_state_depends_on_full_history(table_and_blocks, history):
    df, block_plan = table_and_blocks

    def update_digest(state, seq):
        return ((state[0] * 31 + seq) % 1_000_003,)

    states = {key: (value,) for key, value in SEEDS.items()}
    expected = []
    for key, seq, value in history:
        states[key] = update_digest(states.get(key, (0,)), seq)
        expected.append((key, seq, value, *states[key]))
    seeds_df = make_df(
        df.sparkSession, "key string, digest bigint", list(SEEDS.items())
    )
    rows_processed = df.sparkSession.sparkContext.accumulator(0)

    def compute_digests(firsts, starts, seqs):
        rows_processed.add(len(seqs))
        return in_lanes(update_digest, firsts, starts, seqs)

    recurrence = Recurrence(compute_digests, ["seq"], "digest bigint", initial=(0,))
    assert_same_rows(
        fold(df, block_plan, ["key"], recurrence, seeds=seeds_df), expected
    )
    assert rows_processed.value <= len(history) + 4 * sum(
        key == "hot" for key, _, _ in history
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "1000"])
def test_broadcast_and_salted_lookups_match_regular_join(spark, history, how, limit):
    session = clone_session(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    df = make_df(session, SCHEMA, history)
    lookup_df = make_df(session, "key string, extra bigint", list(SEEDS.items()))
    assert fits_broadcast(lookup_df) == (limit != "-1") and not fits_broadcast(df)
    assert_same_rows(
        lookup(df, lookup_df, ["key"], spread="seq", how=how),
        df.join(lookup_df, "key", how),
    )


def test_prefix_sums_follow_global_order_across_ranges(spark, history):
    sorted_rows = sorted(history)
    expected = [
        (*row, n, sum(value or 0 for _, _, value in sorted_rows[:n]))
        for n, row in enumerate(sorted_rows)
    ]
    actual_df = with_prefix_sums(
        make_df(spark, SCHEMA, history),
        struct("key", "seq"),
        rank=lit(1),
        sum=col("value"),
    )
    assert_same_rows(actual_df, expected)
    assert not re.search(
        r"scalar-subquery#\d+ \[\] AS",
        str(actual_df._jdf.queryExecution().optimizedPlan().toString()),
    )


def test_salted_lookup_matches_regular_join(table_and_blocks, history):
    df, block_plan = table_and_blocks
    lookup_df = make_df(
        df.sparkSession, "key string, extra bigint", list(SEEDS.items())
    )
    expected = [(*row, SEEDS[row[0]]) for row in history if row[0] in SEEDS]
    assert_same_rows(block_plan.lookup(df, lookup_df, ["key"]), expected)


def test_trailing_moments_span_time_buckets_and_batches_and_ignore_expired_outlier(
    spark,
):
    session = spark.newSession()
    rng = random.Random(4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ticks = [
        (name, event_time, 100 + rng.random())
        for name in "ab"
        for event_time in rng.sample(range(600), 500)
    ]
    ticks[0] = (*ticks[0][:2], 1e30)
    expected = []
    for name, event_time, price in ticks:
        window_prices = np.array(
            [
                value
                for other_name, other_time, value in ticks
                if other_name == name and event_time - 20 < other_time <= event_time
            ]
        )
        expected.append(
            (
                name,
                event_time,
                price,
                len(window_prices),
                window_prices.mean(),
                window_prices.var() * len(window_prices),
            )
        )
    df = make_df(
        session,
        "entityname string, lastupdatedate bigint, currentstockprice double",
        ticks,
    )
    assert_same_rows(with_trailing_moments(df, {"recent": 20}), expected)


def test_coarse_grained_reports_match_when_multi_year_history_is_split(
    spark, splitting
):
    rng = random.Random(5)
    event_times = list(
        accumulate(rng.choice([1, 600, 900, 901, 10**6]) for _ in range(200))
    )
    quotes = [
        (
            seq,
            0,
            "k",
            "hot",
            float(rng.randint(1, 3)),
            event_time,
            epoch_to_datetime(event_time),
        )
        for seq, event_time in enumerate(event_times)
    ]
    averages = [
        (seq, name, 5, price, received_at)
        for seq, _, _, name, price, _, received_at in quotes
    ]
    assert plan_tick_blocks(
        make_df(splitting, schemas.RAW_QUOTES, quotes), grain=900
    ).splits("entityname")
    reports = [
        (finished_window_alarms, schemas.RAW_QUOTES, quotes),
        (episodes, schemas.AVERAGE_LOG, averages),
    ]
    for report, schema, rows in reports:
        split_df, unsplit_df = (
            report(make_df(session, schema, rows), DEFAULT_RULES)
            for session in (splitting, spark)
        )
        assert_same_rows(split_df, unsplit_df)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 101), (200, 200)]
    expected = [(node, 0) for node in chain] + [(node, 100) for node in (100, 101, 102)]
    assert_same_rows(
        connected_components(make_df(spark, "one int, other int", edges)), expected
    )
