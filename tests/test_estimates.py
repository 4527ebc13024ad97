"""Tests that approximate aggregates meet their error bounds and alarm sampling is unbiased and deterministic."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.comparing import assert_same_rows, run_sql_as_tuples
from tickwarden.analytics.alarm_reports import stratified_sample
from tickwarden.analytics.sketches import (
    DELAY_QUANTILES,
    DEVIATION_QUANTILES,
    estimate_distinct_counts,
    build_hourly_summaries,
)
from tickwarden.plans import alarms, feeds
from tickwarden.plans.definitions import PUBLISHED_CTE, utc


def rows_of(df):
    return df.toArrow().to_pylist()


def assert_quantiles(row, sorted_values, quantiles, rank_error):
    rank_tolerance = rank_error * len(sorted_values) + 1
    for name, quantile in quantiles.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank <= max_rank, f"{name} is none of the group's values"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_deviation_quantiles(spark, medium_dir, rough_dir):
    sql = f"""WITH {PUBLISHED_CTE} SELECT windowtime, {utc("published_at")}::DATE, list(deviation ORDER BY deviation)
                    FROM scored WHERE isfinite(deviation) GROUP BY ALL"""
    for data_dir in (medium_dir, rough_dir):
        groups = {
            (window_size, day): values
            for window_size, day, values in run_sql_as_tuples(data_dir, sql)
        }
        for row in rows_of(alarms.approx_deviation_quantiles(spark, data_dir)):
            sorted_values = groups.pop((row["windowtime"], row["published_day"]))
            assert row["deviations"] == len(sorted_values)
            assert_quantiles(row, sorted_values, DEVIATION_QUANTILES, 0.0005)
        assert not groups


def test_delay_quantiles(spark, medium_dir, rough_dir):
    sql = """SELECT shard, floor(epoch(received_at) / 3600) * 3600,
                          list_sort(list(floor(epoch(received_at))::BIGINT - lastupdatedate))
                   FROM raw_quotes WHERE lastupdatedate >= 0 GROUP BY ALL"""
    for data_dir in (medium_dir, rough_dir):
        groups = {
            (shard, hour): values
            for shard, hour, values in run_sql_as_tuples(data_dir, sql)
        }
        for row in rows_of(feeds.approx_latency_quantiles(spark, data_dir)):
            sorted_values = groups.pop((row["shard"], row["received_hour"].timestamp()))
            assert (row["records"], row["max_delay"]) == (
                len(sorted_values),
                sorted_values[-1],
            )
            assert_quantiles(row, sorted_values, DELAY_QUANTILES, 0.002)
        assert not groups


def test_distinct_counts(spark, medium_dir, rough_dir):
    sql = """SELECT grain, floor(epoch(received_at) / width) * width, count(*), count(DISTINCT entityname),
                          count(DISTINCT (entityname, lastupdatedate))
                   FROM raw_quotes, (VALUES ('hour', 3600), ('day', 86400), ('all', NULL)) grains(grain, width)
                   WHERE entityname IS NOT NULL AND lastupdatedate IS NOT NULL GROUP BY ALL"""
    for data_dir in (medium_dir, rough_dir):
        exact_counts = {
            (grain, start): counts
            for grain, start, *counts in run_sql_as_tuples(data_dir, sql)
        }
        for row in rows_of(feeds.approx_distinct_updates(spark, data_dir)):
            record_count, *distinct_counts = exact_counts.pop(
                (row["grain"], row["period_start"] and row["period_start"].timestamp())
            )
            assert row["records"] == record_count
            for estimate, exact in zip(
                (row["entities"], row["updates"]), distinct_counts
            ):
                assert abs(estimate - exact) <= max(2, 0.05 * exact)
        assert not exact_counts


def test_sketches_have_bounded_size_and_merge_without_double_counting(medium):
    summaries_df = build_hourly_summaries(medium.raw_quotes)
    assert max(len(row.update_sketch) for row in summaries_df.collect()) < 17_000
    original, duplicated = (
        estimate_distinct_counts(df).filter("grain = 'all'").first()
        for df in (summaries_df, summaries_df.union(summaries_df))
    )
    assert duplicated.records == 2 * original.records and math.isclose(
        duplicated.updates, original.updates, rel_tol=0.02
    )


def test_alarm_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, medium
):
    sql = f"""WITH {PUBLISHED_CTE}
                    SELECT seq, count(*) OVER stratum AS size, (rank() OVER (stratum ORDER BY seq) - 0.5) / size
                    FROM alarms WINDOW stratum AS (PARTITION BY windowtime, {utc("published_at")}::DATE)"""
    stratum_sizes, percentile_ranks = (
        {row[0]: row[column] for row in run_sql_as_tuples(medium.folder, sql)}
        for column in (1, 2)
    )
    sample_df = alarms.alarm_review_sample(spark, medium.folder)
    sampled_rows = sample_df.collect()
    assert all(row.stratum_alarms == stratum_sizes[row.seq] for row in sampled_rows)
    strata = Counter(
        (row.windowtime, row.alarm_day, row.stratum_alarms) for row in set(sampled_rows)
    )
    assert all(count == min(size, 20) for (_, _, size), count in strata.items())
    assert sum(size for _, _, size in strata) == len(stratum_sizes)
    assert abs(
        sum(percentile_ranks[row.seq] for row in sampled_rows) / len(sampled_rows) - 0.5
    ) <= 1.2 / math.sqrt(len(sampled_rows))
    assert_same_rows(
        stratified_sample(medium.average_log.repartition(5), medium.rules), sample_df
    )
