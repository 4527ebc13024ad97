"""Report tests with hand-computed results for ties, boundaries and nulls. All names and prices are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, epoch_to_datetime, parse_quote_rows
from tickwarden.plans import alarms, feeds, live, monitor, peers, prices
from tickwarden.sources import schemas

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
VALID_PAYLOAD = '{"price": {"regularMarketPrice": "1", "regularMarketTime": 0}}'


def averages(spec):
    """Parse average log rows from tokens like ``a:100@300#10``: entity, average, time and window size (default 5)."""
    return [
        (seq, name, size or 5, average, timestamp)
        for seq, size, _, name, average, _, timestamp in parse_quote_rows(spec)
    ]


def make_poll_responses(**outcomes):
    """Build responses from one character per poll of each symbol (``r`` means readable). Each row appears twice."""
    responses = [
        (symbol, VALID_PAYLOAD if code == "r" else None)
        for symbol, codes in outcomes.items()
        for code in codes
    ]
    return 2 * [
        (seq, *response, epoch_to_datetime(seq))
        for seq, response in enumerate(responses)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables with one rule: 5-minute window, 5-minute grace period and 0.25 tolerance."""

    def run_report(query, **tables):
        for name, rows in {"window_rules": [(5, 5, 0.25)], **tables}.items():
            pq.write_table(
                make_arrow_table(getattr(schemas, name.upper()), rows[::-1]),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_report


def test_positions_ignore_initial_fall_repeated_rise_and_zero_averages(report):
    log = averages(
        "a:200@0 a:100@0 a:125@0 a:250@0 a:0@0 a:400@0 a:nan@0 a:250@0 a:100@0 a:200@0"
    )
    expected = [("a", 5, 2, 125.0, 7, 250.0, 1.0), ("a", 5, 9, 200.0, None, None, None)]
    assert_same_rows(report(alarms.alarm_positions, average_log=log), expected)


def test_follow_through_horizon_excludes_alarm_time_and_includes_fifteen_minute_bound(
    report,
):
    log = averages(
        "a:100@0 a:128@0 a:110@900 a:100@900 a:120@901 b:100@0 b:50@5 b:51@5 c:100@0 c:50@0 c:60@1"
    )
    result_df = report(alarms.alarm_follow_through, average_log=log).select(
        "seq", "direction", "later_avg", "outcome"
    )
    assert_same_rows(
        result_df,
        [
            (1, "up", 100.0, "undone"),
            (6, "down", None, "unknown"),
            (9, "down", 60.0, "held"),
        ],
    )


def test_calibration_requires_twenty_deviations_and_counts_ties_at_threshold(report):
    log = averages(
        "a:1@0 " * 98
        + "a:2@0 a:4@0 a:16@0 "
        + "b:1@0#30 " * 21
        + "c:0@0 "
        + "c:1@0 " * 20
    )
    expected = [("a", 5, 100, 1.0, 3, 3), ("b", 30, 20, 0.0, 20, None)]
    assert_same_rows(report(alarms.tolerance_calibration, average_log=log), expected)


def test_tolerance_sweep_is_inclusive_and_never_alarms_on_negative_deviations(report):
    log = averages("a:100@0 a:101@0 b:-1@0 b:-2@0 c:0@0 c:0@0 c:1@0")
    result_df = report(alarms.tolerance_sweep, average_log=log).filter(
        "tolerance_bp IN (0, 100, 200)"
    )
    assert_same_rows(result_df, [(5, 0, 3, 2, 2), (5, 100, 3, 2, 2), (5, 200, 3, 1, 1)])


def test_latest_tolerance_change_applies_from_its_effective_time(report):
    changes = [
        (1, "a", 5, 9.0, epoch_to_datetime(10)),
        (2, "a", 5, 0.0, epoch_to_datetime(10)),
        (3, "a", 5, math.nan, epoch_to_datetime(20)),
    ]
    log = averages("a:1@0 a:1@9 a:1@10 a:1@20 a:2@21")
    result_df = report(
        alarms.changing_tolerance_alarms,
        average_log=log,
        tolerance_changes=changes + changes,
    )
    assert_same_rows(
        result_df, [(2, "a", 5, 0.0, 0.0, 2), (4, "a", 5, 1.0, 0.25, None)]
    )


def test_subscription_tolerance_falls_back_to_rule_or_null(report):
    subscriptions = [
        (1, 7, "a", 5, 1.0),
        (2, 7, "a", 5, math.nan),
        (3, 7, "a", 30, None),
        (4, 8, "nobody", 5, -1.0),
    ]
    log = averages("a:4@0 a:5@0 a:10@0")
    result_df = report(
        alarms.subscription_alarm_counts,
        average_log=log,
        alarm_subscriptions=subscriptions,
    )
    expected = [
        (1, 7, 1.0, 1, 2, 2),
        (2, 7, 0.25, 2, 1, 2),
        (3, 7, None, 0, None, None),
        (4, 8, -1.0, 0, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_episode_continues_across_gap_of_exactly_fifteen_minutes(report):
    result_df = report(
        alarms.alarm_episodes,
        average_log=averages("a:0@0 a:1@900 a:2@0 a:4@0 a:8@1801"),
    )
    expected = [
        ("a", epoch_to_datetime(0), epoch_to_datetime(900), 3, 1, math.inf),
        ("a", epoch_to_datetime(1801), epoch_to_datetime(1801), 1, 1, 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_rollup_uses_min_symbol_and_breaks_ties_by_name(report):
    watchlist = [
        ("A", "b", None, None),
        ("B", "b", "east", None),
        ("C", "c", "east", None),
    ]
    log = averages("b:1@0 b:2@0 B:1@0 B:2@0 c:1@0 c:2@86400")
    result_df = report(alarms.alarm_rollup, average_log=log, watchlist=watchlist)
    expected = [
        (None, None, None, 3, 3, "B", 1),
        ("unknown", None, None, 2, 2, "B", 1),
        ("east", None, None, 1, 1, "c", 1),
        (None, SECOND_DAY, None, 1, 1, "c", 1),
        ("east", SECOND_DAY, None, 1, 1, "c", 1),
    ]
    assert_same_rows(
        result_df.filter("windowtime IS NULL AND NOT alarm_day <=> DATE '1970-01-01'"),
        expected,
    )


def test_alarm_storm_requires_three_entities_and_half_of_active_entities(report):
    spec = "a:1@0 a:2@0 b:1@0 b:2@0 c:2@0 c:1@299 d:1@0 e:1@0 f:1@0 g:nan@0"
    spec += " a:4@300 b:4@300 c:4@300 d:1@300 e:1@300 f:1@300 g:1@300 a:9@600 b:9@600"
    result_df = report(
        alarms.market_alarm_storms, average_log=averages(spec), watchlist=[]
    )
    assert_same_rows(result_df, [("unknown", epoch_to_datetime(0), 6, 3, 1)])


def test_redelivered_average_causes_spurious_alarm_and_masks_next_alarm(report):
    result_df = report(
        alarms.redelivery_alarms,
        average_log=averages("a:100@0 a:200@1 a:100@0 a:100@2"),
    )
    assert_same_rows(
        result_df, [(2, "a", 5, "spurious", 0.5), (3, "a", 5, "masked", 0.5)]
    )


def test_migration_counts_retained_lost_and_new_alarms(report):
    # In a single long window, the averages are 100, 120 and 160 for "a", and 10, 55 and 70 for "b".
    history = parse_quote_rows("a:100@0 b:10@0 a:140@300 b:100@300 a:240@600 b:100@600")
    result_df = report(monitor.migration_alarm_changes, raw_quotes=history)
    assert_same_rows(result_df, [("a", 5, 1, 0, 1), ("b", 5, 1, 1, 0)])


def test_late_drops_are_attributed_to_first_entity_to_reach_clock_time(report):
    history = parse_quote_rows(
        "a:1@599 c:1@0 a:1@600 b:1@600 a:1@299 c:1@1 c:1@1 c:1@2 c:1@300 d:1@0#1 d:nan@5"
    )
    assert_same_rows(
        report(feeds.late_drop_causes, raw_quotes=history), [(0, 5, "a", 1, 2, 1)]
    )


def test_quote_is_late_when_grace_period_ends_exactly_at_clock_time(report):
    result_df = report(
        feeds.grace_sweep, raw_quotes=parse_quote_rows("a:1@600 a:1@600 b:1@0 a:1@300")
    )
    late_counts = {
        ("shard", 0): 2,
        ("shard", 5): 1,
        ("shard", 10): 0,
        ("entity", 0): 1,
        ("entity", 5): 0,
        ("entity", 10): 0,
    }
    assert_same_rows(
        result_df.filter("grace IN (0, 5, 10)"),
        [(5, *setting, 3, n, n) for setting, n in late_counts.items()],
    )


def test_quality_report_compares_across_midnight_and_groups_null_names(report):
    history = parse_quote_rows("a:1@50 a:nan@60") + [
        (2, 0, "a", "a", 2.0, 50, epoch_to_datetime(86400)),
        (3, 0, "a", "a", 2.0, 50, epoch_to_datetime(86400)),
        (4, 0, "a", "a", 2.0, 49, epoch_to_datetime(86400)),
        (5, 0, "a", None, 2.0, 70, epoch_to_datetime(86399)),
    ]
    expected = [("a", FIRST_DAY, 2, 1, 0, 1, 0, 0), ("a", SECOND_DAY, 3, 0, 2, 1, 1, 1)]
    expected.append((None, FIRST_DAY, 1, 1, 0, 0, 0, 0))
    assert_same_rows(report(feeds.feed_quality_report, raw_quotes=history), expected)


def test_frozen_run_requires_ten_polls_and_ignores_invalid_quotes(report):
    history = parse_quote_rows(
        "a:1@7 " * 5 + "a:nan@8 " + "a:2@7 " * 5 + "a:1@8 " + "a:1@7 " * 9
    )
    expected = [("a", 0, 10, 7, 10, 2, epoch_to_datetime(7), epoch_to_datetime(7))]
    assert_same_rows(report(feeds.frozen_quote_runs, raw_quotes=history), expected)


def test_conflicts_require_key_and_name_but_not_price(report):
    pairs = [
        ("k", "a"),
        ("k", "a"),
        ("k", "A"),
        ('"k"', "A"),
        ("b", "b"),
        ("b", None),
        (None, "b"),
    ]
    history = [
        (seq, 0, *pair, None, None, epoch_to_datetime(0))
        for seq, pair in enumerate(pairs)
    ]
    expected = [
        ("k", "a", 2, 0, 2, 1),
        ("k", "A", 1, 2, 2, 2),
        ('"k"', "A", 1, 3, 1, 2),
    ]
    assert_same_rows(report(feeds.key_entity_conflicts, raw_quotes=history), expected)


def test_shard_balance_breaks_top_key_ties_by_min_key(report):
    history = [
        *parse_quote_rows("b:1@0 a:1@0 c:1@0 z:1@0#1"),
        (9, 1, None, "z", 1.0, 0, epoch_to_datetime(0)),
    ]
    expected = [(FIRST_DAY, 0, 3, 3, "a", 1, 1.5), (FIRST_DAY, 1, 1, 1, "z", 1, 0.5)]
    assert_same_rows(report(feeds.shard_balance, raw_quotes=history), expected)


def test_symbol_is_served_when_exactly_half_of_responses_are_readable(report):
    watchlist = [(symbol, symbol.lower(), None, None) for symbol in "ABC"]
    result_df = report(
        feeds.watchlist_coverage,
        provider_payloads=make_poll_responses(A="r-", B="-r-", a="-"),
        watchlist=watchlist,
    )
    expected = [
        ("A", "a", 2, 1, epoch_to_datetime(0), "served"),
        ("B", "b", 3, 1, epoch_to_datetime(3), "failing"),
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            ("C", "c", 0, 0, None, "silent"),
            ("a", None, 1, 0, None, "unwatched"),
        ],
    )


def test_outage_requires_three_consecutive_failures_and_may_be_ongoing(report):
    result_df = report(
        feeds.provider_outages, provider_payloads=make_poll_responses(A="--r---r----")
    )
    assert_same_rows(
        result_df,
        [
            ("A", 3, 5, 3, epoch_to_datetime(3), epoch_to_datetime(6)),
            ("A", 7, 10, 4, epoch_to_datetime(7), None),
        ],
    )


def test_feed_without_valid_quotes_still_returns_total_row(report):
    result_df = report(
        feeds.approx_distinct_updates,
        raw_quotes=[(0, 0, "k", None, 1.0, 0, epoch_to_datetime(0))],
    )
    assert_same_rows(result_df, [("all", None, 0, 0, 0)])


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(report):
    history = parse_quote_rows(
        "a:8@1 a:8@2 a:4@3 a:1@3 a:8@4 a:4@5 b:1@7 b:2@8 c:2@1 c:1@2 c:0@3"
    )
    expected = [
        ("a", 0.5, 1, 8.0, 3, 4.0, 4),
        ("b", 0.0, 7, 1.0, 7, 1.0, 8),
        ("c", 0.5, 1, 2.0, 2, 1.0, None),
    ]
    assert_same_rows(report(prices.max_drawdown, raw_quotes=history), expected)


def test_trailing_average_excludes_tick_at_window_start(report):
    result_df = report(
        prices.trailing_moving_average,
        raw_quotes=parse_quote_rows("a:1@900 a:64@0 a:8@300 a:3@600 a:99@600"),
    )
    assert_same_rows(
        result_df.filter("lastupdatedate = 900"), [("a", 900, 1.0, 1.0, 2.0, 4.0, 3)]
    )


def test_crossover_skips_ticks_with_equal_averages(report):
    history = parse_quote_rows("a:1@0 a:3@300 a:5@9000 a:1@9300 a:1@20000 a:0.5@20300")
    assert_same_rows(
        report(prices.average_crossovers, raw_quotes=history),
        [("a", 9300, "down", 1.0, 3.0)],
    )


def test_completed_window_is_compared_with_nearest_previous_window(report):
    history = parse_quote_rows("a:5@9000 a:3@0 a:5@299 a:6@9300")
    result_df = report(prices.window_over_window_alarms, raw_quotes=history)
    assert_same_rows(result_df, [("a", 5, 9000, 0, 5.0, 4.0, 0.25)])


def test_ohlc_bars_use_event_time_not_arrival_order(report):
    result_df = report(
        prices.ohlc_bars,
        raw_quotes=parse_quote_rows("a:2@59 a:3@0 a:9@0 a:1@60 a:-1@30"),
    )
    expected = [
        ("a", 1, 0, 3.0, 3.0, 2.0, 2.0, 2),
        ("a", 1, 60, *[1.0] * 4, 1),
        ("a", 5, 0, 3.0, 3.0, 1.0, 1.0, 3),
    ]
    assert_same_rows(result_df.filter("bar_minutes < 15"), expected)


def test_time_weighted_average_holds_price_until_next_tick_up_to_fifteen_minutes(
    report,
):
    result_df = report(
        prices.time_weighted_average, raw_quotes=parse_quote_rows("a:4@100 a:8@250")
    )
    expected = [(0, 200, 5.0), (300, 300, 8.0), (600, 300, 8.0), (900, 250, 8.0)]
    assert_same_rows(result_df, [("a", 5, *window) for window in expected])


def test_price_grid_forward_fills_for_less_than_fifteen_minutes(report):
    result_df = report(
        prices.minute_price_grid, raw_quotes=parse_quote_rows("a:1@1 a:2@60 b:3@61")
    )
    expected = [("a", 60 * minute, 2.0, 60 * minute - 60) for minute in range(1, 16)]
    assert_same_rows(
        result_df,
        expected
        + [("b", 60 * minute, 3.0, 60 * minute - 61) for minute in range(2, 17)],
    )


def test_top_movers_break_ties_by_name_and_are_limited_to_ten(report):
    spec = (
        "".join(f"{name}:1@0 {name}:2@86400 " for name in "kjihgfedcba")
        + "y:1@0 y:1@86400 z:2@0 z:1@86400"
    )
    result_df = report(prices.daily_top_movers, raw_quotes=parse_quote_rows(spec))
    expected = [
        (SECOND_DAY, "up", rank, name, 2.0, 1.0, 1.0)
        for rank, name in enumerate("abcdefghij", start=1)
    ]
    assert_same_rows(
        result_df, [*expected, (SECOND_DAY, "down", 1, "z", 1.0, 2.0, -0.5)]
    )


def test_volatility_includes_returns_across_midnight_but_not_across_gaps(report):
    result_df = report(
        prices.realized_volatility,
        raw_quotes=parse_quote_rows("a:4@86399 a:1@86400 a:2@86700 a:64@87300"),
    )
    assert_same_rows(
        result_df, [("a", SECOND_DAY, 2, math.sqrt(5) * math.log(2), math.log(4))]
    )


def test_volatility_band_requires_eight_prior_ticks_with_nonzero_variance(report):
    def format_ticks(name, values):
        return (
            "".join(f"{name}:{price}@{n} " for n, price in enumerate(values))
            + f"{name}:20@900 "
        )

    history = parse_quote_rows(
        format_ticks("a", [9, 11] * 4)
        + format_ticks("b", [10] * 8)
        + format_ticks("c", [9, 11] * 3 + [10])
    )
    expected = [("a", 900, 20.0, 10.0, math.sqrt(8 / 7), 10 / math.sqrt(8 / 7))]
    assert_same_rows(
        report(prices.volatility_band_alarms, raw_quotes=history), expected
    )


def test_spike_requires_three_ticks_per_side_and_is_repaired_only_by_power_of_ten(
    report,
):
    series = {
        "a": [2, 2, 2, 200, 2, 2, 7, 2, 2],
        "b": [1, 1, 1, 1, 5, 5, 5, 5],
        "c": [2, 2, 2, 3, 2, 2, 2],
    }
    history = parse_quote_rows(
        " ".join(
            f"{name}:{price}@{n}"
            for name in series
            for n, price in enumerate(series[name])
        )
    )
    expected = [(3, "a", 3, 200.0, 2.0, 99.0), (20, "c", 3, 3.0, 2.0, 0.5)]
    assert_same_rows(report(prices.price_spikes, raw_quotes=history), expected)
    assert_same_rows(
        report(prices.price_scale_repairs, raw_quotes=history),
        [(3, "a", 3, 200.0, 2, 2.0)],
    )


def test_divergence_requires_three_peers_and_uses_interpolated_median(report):
    history = parse_quote_rows(
        "a:1@0 b:1@0 c:1@0 d:1@0 e:1@0 a:1@300 b:1@300 c:4@300 d:4@300 e:9@300 a:9@600 b:1@600"
    )
    watchlist = [(name, name, None, None if name == "e" else "all") for name in "abcde"]
    result_df = report(
        peers.peer_divergence_alarms, raw_quotes=history, watchlist=watchlist
    )
    assert_same_rows(
        result_df,
        [
            (name, 300, "all", 4, math.log(4) * (name > "b"), math.log(2))
            for name in "abcd"
        ],
    )


def test_window_closes_on_first_quote_from_same_entity_to_reach_deadline(report):
    history = parse_quote_rows("a:2@0 b:1@9000 a:1@599 a:4@299 a:1@600 a:9@1 a:1@601")
    assert_same_rows(
        report(live.stream_closed_windows, raw_quotes=history), [("a", 5, 0, 4, 2, 3.0)]
    )
