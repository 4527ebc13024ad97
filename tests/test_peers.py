"""Tests for tiled comparisons and PageRank without materialised edges, against brute-force all-pairs references."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import (
    assert_same_rows,
    run_sql,
    run_sql_as_pandas,
    run_sql_as_tuples,
)
from tests.made_up import make_df, epoch_to_datetime
from tickwarden.analytics import neighbours, peers
from tickwarden.analytics.leaders import rank_leaders
from tickwarden.analytics.neighbours import choose_lsh_params, find_nearest_entities
from tickwarden.operators.ticks import returns
from tickwarden.operators.tiles import (
    PERIOD_WINDOWS,
    compare_in_tiles,
    build_return_profiles,
)
from tickwarden.plans import peers as peer_plans
from tickwarden.plans.definitions import LISTINGS_CTE, PUBLISHED_CTE, RETURNS_CTE
from tickwarden.sources import schemas


def quotes_from_prices(spark, prices_by_entity):
    """Build a raw quotes DataFrame with one quote every five minutes from each entity's price series."""
    ticks = [
        (name, float(price), 300 * n)
        for name, series in prices_by_entity.items()
        for n, price in enumerate(series)
    ]
    return make_df(
        spark,
        schemas.RAW_QUOTES,
        [(seq, 0, "k", *tick, epoch_to_datetime(0)) for seq, tick in enumerate(ticks)],
    )


def test_correlations_and_groups_match_reference_across_multiple_tiles(medium):
    pairs_df = peers.compute_correlations(
        medium.raw_quotes, medium.watchlist, tile_size=2
    )
    assert_same_rows(pairs_df, run_sql(medium.folder, peer_plans.PEER_CORRELATION_SQL))
    groups_df = peers.find_correlated_groups(
        medium.raw_quotes, medium.watchlist, tile_size=2
    )
    assert_same_rows(
        groups_df, run_sql(medium.folder, peer_plans.COMOVEMENT_GROUPS_SQL)
    )


def test_correlation_skips_constant_returns_and_uses_full_history(spark):
    steps = np.random.default_rng(0).normal(0, 0.001, (2, 5000))
    prices = {
        "a": np.exp(steps[0].cumsum()),
        "b": np.exp(steps.sum(axis=0).cumsum()),
        "flat": [3.0] * 50,
    }
    # Non-positive prices produce no tick, so every return of "rising" is exactly 1%.
    prices["rising"] = [100.0, 101.0, 0.0] * 30
    watchlist_df = make_df(
        spark, schemas.WATCHLIST, [(name, name, None, "all") for name in prices]
    )
    correlation = np.corrcoef(
        np.diff(np.log(prices["a"])), np.diff(np.log(prices["b"]))
    )[0, 1]
    result_df = peers.compute_correlations(
        quotes_from_prices(spark, prices), watchlist_df
    )
    assert_same_rows(result_df, [("a", "b", "all", 4999, correlation)])


def test_histories_are_split_into_periods_and_partial_aggregates_are_merged(spark):
    steps = np.random.default_rng(1).normal(0, 0.001, (2, 3 * PERIOD_WINDOWS)) * [
        [1],
        [0.3],
    ]
    # Returns of "stairs" are constant within each period but differ between periods; those of "rising" never vary.
    stairs_prices = [
        price
        for peak in (100.5, 101.0, 101.5)
        for price in [100.0, peak, 0.0] * (PERIOD_WINDOWS // 3)
    ]
    prices = {
        "a": np.exp(steps[0].cumsum()),
        "b": np.exp(steps.sum(axis=0).cumsum()),
        "stairs": stairs_prices,
    }
    quotes_df = quotes_from_prices(
        spark, {**prices, "rising": [100.0, 101.0, 0.0] * PERIOD_WINDOWS}
    )
    assert (
        max(
            len(row.returns)
            for row in build_return_profiles(returns(quotes_df)).collect()
        )
        == PERIOD_WINDOWS
    )

    watchlist_df = make_df(
        spark,
        schemas.WATCHLIST,
        [(name, name, None, "all") for name in ("a", "stairs", "rising")],
    )
    correlation = np.corrcoef(steps[0, 1::3], np.log(stairs_prices[1::3]))[0, 1]
    assert_same_rows(
        peers.compute_correlations(quotes_df, watchlist_df),
        [("a", "stairs", "all", PERIOD_WINDOWS, correlation)],
    )
    cosine = brute_force_neighbours(["a", "b"], steps.cumsum(axis=0)[:, 1:])[1][
        "a", "b"
    ]
    assert_same_rows(
        find_nearest_entities(quotes_df).where("entityname < 'c'"),
        [("a", "b", cosine), ("b", "a", cosine)],
    )


def reference_page_rank(data_dir, damping):
    edges = run_sql_as_tuples(
        data_dir,
        f"""WITH {PUBLISHED_CTE}, {LISTINGS_CTE},
            own AS (SELECT * FROM alarms JOIN listings USING (entityname) WHERE windowtime = 5)
            SELECT b.entityname AS follower, a.entityname AS leader, count(DISTINCT b.seq)
            FROM own a JOIN own b USING (peer_group)
            WHERE a.entityname <> b.entityname
              AND epoch_us(b.published_at) - epoch_us(a.published_at) BETWEEN 1 AND 120000000
            GROUP BY ALL""",
    )
    names = sorted({name for edge in edges for name in edge[:2]})
    weights = np.zeros((len(names), len(names)))
    for follower, leader, weight in edges:
        weights[names.index(follower), names.index(leader)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(names)) - damping * transition_matrix.T,
        np.full(len(names), (1 - damping) / len(names)),
    )
    return list(zip(names, scores))


@pytest.mark.parametrize("source", ["medium_dir", "rough_dir"])
def test_leader_ranks_match_reference_page_rank(spark, request, source):
    data_dir = request.getfixturevalue(source)
    assert_same_rows(
        peer_plans.alarm_leader_rank(spark, data_dir),
        reference_page_rank(data_dir, damping=0.85),
    )


def test_multi_block_group_converges_to_reference_ranks(rough):
    ranks_df = rank_leaders(
        rough.average_log, rough.rules, rough.watchlist, block_size=3
    )
    assert_same_rows(ranks_df, reference_page_rank(rough.folder, damping=0.85))


def brute_force_neighbours(names, vectors):
    """Return the exact nearest-neighbour pairs and the cosine similarity of every pair.

    Each entity gets up to five neighbours with similarity of at least 0.5. Ties are broken by ascending name.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = {
        (a, b): cosine
        for a, row in zip(names, unit_vectors @ unit_vectors.T)
        for b, cosine in zip(names, row)
        if a != b
    }
    ranked = {
        a: sorted((-round(cosines[a, b], 12), b) for b in names if b != a)[:5]
        for a in names
    }
    return {
        (a, b)
        for a, nearest in ranked.items()
        for _, b in nearest
        if cosines[a, b] >= 0.5
    }, cosines


def test_lsh_has_high_recall_on_sample_data(spark, medium_dir):
    returns_pdf = run_sql_as_pandas(
        medium_dir,
        f"WITH {RETURNS_CTE} FROM returns WHERE abs(log_return) <= 0.02 AND log_return <> 0",
    )
    vectors = (
        returns_pdf.pivot(index="entityname", columns="window_start")
        .dropna(thresh=20)
        .fillna(0)
    )
    expected_pairs, cosines = brute_force_neighbours(
        list(vectors.index), vectors.to_numpy()
    )
    actual = {
        (entity, neighbour): cosine
        for entity, neighbour, cosine in peer_plans.similar_entities(
            spark, medium_dir
        ).collect()
    }
    assert actual == pytest.approx({pair: cosines[pair] for pair in actual})
    assert len(expected_pairs.intersection(actual)) >= 0.95 * len(expected_pairs) > 0


def test_lsh_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    log_returns = 0.001 * (
        1.1 * rng.normal(size=(60, 60)).repeat(6, axis=0) + rng.normal(size=(360, 60))
    )
    log_returns[240:] = log_returns[0]
    names = [f"entity {i:03d}" for i in rng.permutation(len(log_returns))]
    assert choose_lsh_params(2, tile_size=512, similarity=0.5, recall=0.9) == (3, 7)
    assert choose_lsh_params(240, tile_size=16, similarity=0.5, recall=0.9) == (4, 11)

    prices = dict(zip(names, np.exp(log_returns.cumsum(axis=1))))
    result_pdf = find_nearest_entities(
        quotes_from_prices(spark, prices), tile_size=16
    ).toPandas()
    expected_pairs, cosines = brute_force_neighbours(names, log_returns[:, 1:])
    actual_pairs = list(zip(result_pdf.entityname, result_pdf.neighbour))
    np.testing.assert_allclose(
        result_pdf.similarity, [cosines[pair] for pair in actual_pairs]
    )
    assert (
        result_pdf.similarity.min() >= 0.5
        and result_pdf.entityname.value_counts().max() == 5
        and len(set(actual_pairs)) == len(actual_pairs)
    )
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.9 * len(expected_pairs)


def test_dissimilar_pairs_are_pruned_within_lsh_buckets(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shape = (40, PERIOD_WINDOWS + 300)
    log_returns = 0.001 * (
        rng.normal(size=shape)[::2].repeat(2, axis=0) + 0.3 * rng.normal(size=shape)
    )
    names = [f"entity {i:02d}" for i in range(len(log_returns))]
    captured_dfs = []

    def spy_compare_in_tiles(*args):
        captured_dfs.append(compare_in_tiles(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(neighbours, "compare_in_tiles", spy_compare_in_tiles)
    result_df = find_nearest_entities(
        quotes_from_prices(spark, dict(zip(names, np.exp(log_returns.cumsum(axis=1)))))
    )
    expected_pairs, cosines = brute_force_neighbours(names, log_returns[:, 1:])
    assert_same_rows(result_df, [(*pair, cosines[pair]) for pair in expected_pairs])
    assert {(row.one, row.other) for row in captured_dfs[0].collect()} == set(
        zip(names[::2], names[1::2])
    )
