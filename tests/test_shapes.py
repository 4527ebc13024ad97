"""Compare the iterative and recursive price analyses with naive reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql_as_tuples
from tickwarden.analytics.shapes import find_level_segments
from tickwarden.plans import prices
from tickwarden.plans.definitions import TICKS_CTE


@pytest.fixture(params=["small_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_ticks_by_period(data_dir, period_seconds):
    """Return time-ordered ``(time, price)`` ticks grouped by entity and period start."""
    groups = defaultdict(list)
    for _, name, time, price in run_sql_as_tuples(
        data_dir, f"WITH {TICKS_CTE} SELECT * FROM ticks ORDER BY lastupdatedate"
    ):
        groups[name, time - time % period_seconds].append((time, price))
    return groups.items()


def test_cusum_drift_alarms_match_reference(splitting, data_dir):
    expected = []
    for (name, _), ticks in group_ticks_by_period(data_dir, 10**10):
        sums = {"up": 0, "down": 0}
        for (_, prev_price), (time, price) in pairwise(ticks):
            clipped_return = sorted([-0.003, math.log(price / prev_price), 0.003])[1]
            sums = {
                "up": max(0, sums["up"] + clipped_return - 0.0003),
                "down": max(0, sums["down"] - clipped_return - 0.0003),
            }
            if max(sums.values()) > 0.01:
                expected.append(
                    (name, time, max(sums, key=sums.get), max(sums.values()))
                )
                sums = {"up": 0, "down": 0}
    assert expected
    assert_same_rows(prices.cusum_drift_alarms(splitting, data_dir), expected)


def test_clipped_averages_match_reference(spark, data_dir):
    expected = []
    for window, ticks in group_ticks_by_period(data_dir, 900):
        inliers = np.array([price for _, price in ticks])
        passes = 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > 2.5 * inliers.std() + 1e-9 * inliers.mean()
        ).any():
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append(
            (*window, len(ticks), len(ticks) - len(inliers), passes, inliers.mean())
        )
    assert max(row[4] for row in expected) > 1
    assert_same_rows(prices.clipped_window_average(spark, data_dir), expected)


def reference_segments(ticks):
    log_prices = np.log([price for _, price in ticks])
    sse_by_split = {
        i: log_prices[:i].var() * i + log_prices[i:].var() * len(ticks[i:])
        for i in range(10, len(ticks) - 9)
    }
    split = min(sse_by_split, key=sse_by_split.get, default=None)
    if (
        split is None
        or abs(log_prices[:split].mean() - log_prices[split:].mean()) < 0.005
    ):
        return [(ticks[0][0], ticks[-1][0], len(ticks), math.exp(log_prices.mean()))]
    return reference_segments(ticks[:split]) + reference_segments(ticks[split:])


def test_price_level_shifts_match_reference(spark, data_dir):
    daily_ticks = group_ticks_by_period(data_dir, 86400)
    expected = [
        (name, *segment)
        for (name, _), ticks in daily_ticks
        for segment in reference_segments(ticks)
    ]
    assert len(expected) > len(daily_ticks)
    assert_same_rows(prices.price_level_shifts(spark, data_dir), expected)


def test_segmentation_breaks_ties_by_earliest_split():
    assert find_level_segments(
        np.array([0.0] * 10 + [0.1] * 5 + [0.2] * 10), 10, 0.005
    ) == [(0, 10), (10, 25)]


def interpolation_errors(ticks, selected_points):
    times, values = np.array(ticks).T
    return abs(np.interp(times, *np.array(sorted(selected_points)).T) / values - 1)


def test_chart_downsample_stays_within_tolerance_with_no_more_points_than_greedy(
    spark, data_dir
):
    points_by_series = defaultdict(set)
    for name, time, price in prices.chart_downsample(spark, data_dir).collect():
        points_by_series[name, time - time % 86400].add((time, price))
    for series_key, ticks in group_ticks_by_period(data_dir, 86400):
        greedy_points = {ticks[0], ticks[-1]}
        points = points_by_series.pop(series_key)
        assert greedy_points <= points <= set(ticks)
        assert interpolation_errors(ticks, points).max() <= 0.005
        while interpolation_errors(ticks, greedy_points).max() > 0.005:
            greedy_points.add(
                ticks[interpolation_errors(ticks, greedy_points).argmax()]
            )
        assert len(points) <= len(greedy_points)
    assert not points_by_series
