"""Tests for the monitor's rules, using quote histories small enough to verify by hand."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.made_up import LONG_MAX, quotes
from tickwarden import DEFAULT_RULES, WindowRule
from tickwarden.operators.alarms import is_alarm
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import encode_series_records
from tickwarden.operators.windows import Clock, TimeUnit

FIVE_MINUTE_RULES = (WindowRule(5, 5, 0.0),)

# Each case is (quotes, monitor options, expected averages by seq, expected alarms by seq).
CASES = {
    "a first quote raises nothing": ("a:100@0", {}, {0: 100}, {}),
    "a repeated time is dropped whatever its price": (
        "a:100@7 a:200@7",
        {},
        {0: 100},
        {},
    ),
    "a time that comes back is kept": (
        "a:100@0 a:200@10 a:300@0",
        {},
        {0: 100, 1: 150, 2: 200},
        {1: 0.5, 2: 1 / 3},
    ),
    "repeats go by key": ("a:100@0 b:50@0 a:200@0", {}, {0: 100, 1: 50}, {}),
    "an invalid quote hides no repeat": ("a:100@0 a:nan@5 a:200@0", {}, {0: 100}, {}),
    "the baseline crosses windows": (
        "a:100@299 a:200@300",
        {},
        {0: 100, 1: 200},
        {1: 1},
    ),
    "a wider window holds both": (
        "a:100@299 a:200@300",
        {"rules": DEFAULT_RULES[1:2]},
        {0: 100, 1: 150},
        {1: 0.5},
    ),
    "milliseconds": (
        "a:100@299 a:200@300",
        {"unit": TimeUnit.MILLISECONDS},
        {0: 100, 1: 150},
        {1: 0.5},
    ),
    "the tolerance itself alarms": (
        "a:100@0 a:200@1 a:150@2",
        {"rules": (WindowRule(5, 5, 0.5),)},
        {0: 100, 1: 150, 2: 150},
        {1: 0.5},
    ),
    "no change alarms at zero tolerance": (
        "a:100@0 a:100@1",
        {},
        {0: 100, 1: 100},
        {1: 0},
    ),
    "the last second of grace, then closed": (
        "a:100@0 a:200@599 a:300@10 a:400@600 a:500@20",
        {},
        {0: 100, 1: 200, 2: 200, 3: 400},
        {1: 1, 2: 0, 3: 1},
    ),
    "another entity closes the window": (
        "a:100@0 b:50@600 a:200@10",
        {},
        {0: 100, 1: 50},
        {},
    ),
    "but not by entity clocks": (
        "a:100@0 b:5@600 a:200@9",
        {"clock": Clock.ENTITY},
        {0: 100, 1: 5, 2: 150},
        {2: 0.5},
    ),
    "nor from another shard": (
        "a:100@0 b:50@600#1 a:200@10",
        {},
        {0: 100, 1: 50, 2: 150},
        {2: 0.5},
    ),
    "unless there is a single clock": (
        "a:100@0 b:50@600#1 a:200@10",
        {"clock": Clock.SINGLE},
        {0: 100, 1: 50},
        {},
    ),
    "a zero baseline": ("a:0@0 a:0@1 a:30@2", {}, {0: 0, 1: 0, 2: 10}, {2: math.inf}),
    "a negative baseline": ("a:-100@0 a:-200@1", {}, {0: -100, 1: -150}, {}),
    "the greatest time": (
        f"a:1@{LONG_MAX - 1} a:3@{LONG_MAX} a:9@0",
        {},
        {0: 1, 1: 2},
        {1: 1},
    ),
    "no rules": ("a:100@0 a:200@1", {"rules": ()}, {}, {}),
}


@pytest.mark.parametrize(
    ("history", "options", "averages", "alarms"), CASES.values(), ids=CASES
)
def test_averages_and_alarms(spark, history, options, averages, alarms):
    monitor = Monitor(quotes(spark, history), **{"rules": FIVE_MINUTE_RULES, **options})
    rows = monitor.scored.withColumn("alarm", is_alarm(monitor.rules)).collect()
    assert {row.seq: row.stockpriceavg for row in rows} == averages
    assert {row.seq: row.deviation for row in rows if row.alarm} == alarms


@pytest.mark.parametrize("unit", TimeUnit)
def test_emits_records_for_all_window_sizes(spark, unit):
    monitor = Monitor(
        quotes(spark, "acme:100@1749110418 acme:900@1749110418 acme:200@1749110423"),
        unit=unit,
    )

    def collect_records(df, measure):
        return sorted(
            (row.log_key.decode(), row.log_value.decode())
            for row in encode_series_records(df, measure).collect()
        )

    def build_expected_records(measure, values):
        return sorted(
            (
                f'"acme"{size}',
                f'{{"entityname":"acme","windowtime":{size},"{measure}":{value}}}',
            )
            for size in (5, 10, 15)
            for value in values
        )

    assert collect_records(monitor.averages, "stockpriceavg") == build_expected_records(
        "stockpriceavg", [100.0, 150.0]
    )
    assert collect_records(monitor.alarms, "deviation") == build_expected_records(
        "deviation", [0.5]
    )


def reference_alarms(history, rules):
    last_time = {}
    stream_time = {}
    windows = {}
    baselines = {}
    alarms = []
    for seq, (name, price, time, shard) in enumerate(history):
        if last_time.get(name) == time:
            continue
        last_time[name], stream_time[shard] = time, max(stream_time.get(shard, 0), time)
        for rule in rules:
            window_index = time // (60 * rule.windowtime)
            if ((window_index + 1) * rule.windowtime + rule.grace) * 60 <= stream_time[
                shard
            ]:
                continue
            prices = windows[name, rule, window_index] = [
                *windows.get((name, rule, window_index), []),
                price,
            ]
            prev_mean = baselines.get((name, rule))
            mean = sum(prices) / len(prices)
            baselines[name, rule] = mean
            if prev_mean is not None and (prev_mean or mean):
                deviation = abs(prev_mean - mean) / prev_mean if prev_mean else math.inf
                if deviation >= rule.tolerance:
                    alarms.append((seq, name, rule.windowtime, deviation))
    return alarms


QUOTE_STRATEGY = st.tuples(
    st.sampled_from("aab"),
    st.integers(-2, 5),
    st.sampled_from(range(0, 400, 30)),
    st.integers(0, 1),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(history=st.lists(QUOTE_STRATEGY, min_size=40, max_size=80))
def test_alarms_with_hot_key_splitting_match_sequential_reference(splitting, history):
    rules = (WindowRule(1, 2, 0.2), WindowRule(2, 3, 0.0))
    quotes_spec = " ".join(
        f"{name}:{price}@{time}#{shard}" for name, price, time, shard in history
    )
    assert_same_rows(
        Monitor(quotes(splitting, quotes_spec), rules).alarms,
        reference_alarms(history, rules),
    )
