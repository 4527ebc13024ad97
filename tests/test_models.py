"""Tests that the models are accurate on held-out data and free of look-ahead bias."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, unix_seconds

from tests.comparing import assert_same_rows, run_sql, run_sql_as_pandas
from tests.made_up import make_df, epoch_to_datetime
from tickwarden.models import alarm_risk, anomalies, bad_quotes, next_window, regimes
from tickwarden.models.feed_kinds import cluster_feeds
from tickwarden.plans import learning
from tickwarden.plans.definitions import PUBLISHED_CTE, STORED_QUOTES_CTE, TICKS_CTE
from tickwarden.plans.learning import AVERAGE_CUTOFF, QUOTE_CUTOFF
from tickwarden.sources import schemas

# The tests truncate the input at these timestamps, which fall in trading hours after each cutoff.
QUOTES_END = QUOTE_CUTOFF + timedelta(hours=15)
AVERAGES_END = AVERAGE_CUTOFF + timedelta(hours=15)

HELD_OUT_WINDOWS_SQL = f"""
WITH {TICKS_CTE},
windows AS (
    SELECT entityname, lastupdatedate // 300 * 300 AS window_start, avg(currentstockprice) AS average
    FROM ticks GROUP BY ALL)
SELECT own.*, later.average AS next_average
FROM windows own
LEFT JOIN windows later ON later.entityname = own.entityname AND later.window_start = own.window_start + 300
WHERE own.window_start >= {QUOTE_CUTOFF.timestamp()}"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def validate_and_get_labeled_rows(result_df, data_dir):
    """Check that there is one row per held-out window, then return the rows that have a next window."""
    merged_pdf = result_df.toPandas().merge(
        run_sql_as_pandas(data_dir, HELD_OUT_WINDOWS_SQL), how="outer", validate="1:1"
    )
    np.testing.assert_allclose(
        merged_pdf.stockpriceavg, merged_pdf.average, equal_nan=False
    )
    return merged_pdf.dropna(subset="next_average")


def test_classifier_detects_bad_quotes_without_feature_or_label_leakage(
    spark, medium, folder
):
    scores_df = learning.bad_quote_classifier(spark, medium.folder)
    held_out_sql = f"""WITH {STORED_QUOTES_CTE} SELECT seq, is_bad FROM valid LEFT JOIN quote_reviews USING (seq)
                   WHERE epoch(received_at) >= {QUOTE_CUTOFF.timestamp()}"""
    merged_pdf = scores_df.toPandas().merge(
        run_sql_as_pandas(medium.folder, held_out_sql), how="outer", indicator="side"
    )
    assert (merged_pdf.side == "both").all() and merged_pdf.bad_score.between(
        0, 1
    ).all()
    labeled_pdf = merged_pdf.dropna(subset="is_bad")
    assert (
        area_under_roc(labeled_pdf.bad_score, labeled_pdf.is_bad.astype(bool)) >= 0.92
    )

    is_early = col("seq") <= int(merged_pdf.seq.median())
    flipped_labels_df = medium.quote_reviews.withColumn(
        "is_bad", col("is_bad") != col("seq").isin(labeled_pdf.seq.tolist())
    )
    features_df = bad_quotes.build_quote_features(medium.raw_quotes.where(is_early))
    bad_quotes.train(features_df, flipped_labels_df, QUOTE_CUTOFF, folder)
    rescored_df = bad_quotes.score(
        features_df.where(col("received_at") >= QUOTE_CUTOFF), folder
    )
    assert_same_rows(rescored_df, scores_df.where(is_early))


def test_forecasts_beat_naive_baseline(spark, medium_dir):
    labeled_pdf = validate_and_get_labeled_rows(
        learning.next_average_forecast(spark, medium_dir), medium_dir
    )
    forecast_error, naive_error = (
        abs(labeled_pdf[name] / labeled_pdf.next_average - 1)
        for name in ("forecast_avg", "average")
    )
    assert (
        len(labeled_pdf) > 1000
        and forecast_error.median() <= 0.8 * naive_error.median()
    )


def test_learned_tolerances_meet_target_coverage_and_beat_constant_baseline(
    spark, medium_dir
):
    labeled_pdf = validate_and_get_labeled_rows(
        learning.learned_tolerance(spark, medium_dir), medium_dir
    )
    abs_returns = abs(labeled_pdf.next_average / labeled_pdf.average - 1).clip(
        upper=0.02
    )

    def pinball_loss(tolerance):
        return np.maximum(
            0.95 * (abs_returns - tolerance), 0.05 * (tolerance - abs_returns)
        ).mean()

    assert 0.93 <= (abs_returns <= labeled_pdf.tolerance).mean() <= 0.97
    assert pinball_loss(labeled_pdf.tolerance) <= 0.8 * pinball_loss(
        abs_returns.quantile(0.95)
    )


def test_window_models_do_not_change_when_later_ticks_are_removed(medium):
    end_ts = int(QUOTES_END.timestamp())
    for model in (next_window.forecasts, next_window.tolerances):
        truncated_df = model(
            medium.raw_quotes.where(col("lastupdatedate") < end_ts), QUOTE_CUTOFF
        )
        assert not truncated_df.isEmpty()
        assert_same_rows(
            truncated_df,
            model(medium.raw_quotes, QUOTE_CUTOFF).where(col("window_start") < end_ts),
        )


def test_alarm_probabilities_are_predictive_and_calibrated_without_lookahead(
    spark, medium
):
    outcomes_sql = f"""
        WITH {PUBLISHED_CTE},
        slots AS (
            SELECT entityname, windowtime, floor(epoch(published_at) / 900)::BIGINT * 900 AS slot,
                   bool_or(deviation >= tolerance) AS alarmed
            FROM scored WHERE deviation IS NOT NULL AND tolerance IS NOT NULL GROUP BY ALL)
        SELECT own.entityname, own.windowtime, to_timestamp(own.slot) AS slot_start,
               coalesce(later.alarmed, false) AS alarm_next
        FROM slots own LEFT JOIN slots later
          ON (later.entityname, later.windowtime, later.slot) = (own.entityname, own.windowtime, own.slot + 900)
        WHERE own.slot >= {AVERAGE_CUTOFF.timestamp()}"""
    predictions_df = learning.alarm_likelihood(spark, medium.folder)
    assert_same_rows(
        predictions_df.drop("probability"), run_sql(medium.folder, outcomes_sql)
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        area_under_roc(predictions_pdf.probability, predictions_pdf.alarm_next) >= 0.66
    )
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf.alarm_next.mean())
        <= 0.1
    )

    truncated_log_df = medium.average_log.where(col("published_at") < AVERAGES_END)
    truncated_pdf = alarm_risk.predict_alarm_probabilities(
        truncated_log_df, medium.rules, AVERAGE_CUTOFF
    ).toPandas()
    merged_pdf = truncated_pdf.merge(
        predictions_pdf, on=["entityname", "windowtime", "slot_start"]
    )
    assert len(merged_pdf) > 100
    np.testing.assert_allclose(
        merged_pdf.probability_x, merged_pdf.probability_y, rtol=1e-9
    )


def test_feed_clusters_have_low_within_cluster_variance(spark, medium_dir):
    features_sql = f"""
        WITH {STORED_QUOTES_CTE}
        SELECT entityname, count(*) AS records, 1 - count(DISTINCT lastupdatedate) / count(*) AS repeat_share,
               avg((floor(epoch(received_at)) - lastupdatedate > 300)::INTEGER) AS delayed_share
        FROM valid GROUP BY ALL HAVING count(*) >= 20"""
    clusters_df = learning.feed_behaviour_clusters(spark, medium_dir)
    assert_same_rows(clusters_df.drop("cluster_id"), run_sql(medium_dir, features_sql))
    clusters_pdf = clusters_df.toPandas()
    points = clusters_pdf[["repeat_share", "delayed_share"]].assign(
        size=np.log(clusters_pdf.records)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clusters_pdf.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (sq_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.98
    )
    assert sq_distances.min(axis=1).sum() <= 0.35 * (points**2).to_numpy().sum()


def test_smoothing_matches_brute_force_sum_over_state_sequences():
    model = regimes.RegimeModel()
    returns_by_day = [
        np.array([0.1, 3.0, -2.0, 0.0]),
        np.array([1.0]),
        np.array([4.0, 0.2]),
    ]
    persistence = np.array(model.persistence)
    variance = np.array(model.variance)
    volatile_probs = []
    expected_transitions = np.zeros((2, 2))
    for returns in returns_by_day:
        paths = np.array(list(product([0, 1], repeat=len(returns))))
        transition_probs = np.where(
            paths[:, 1:] == paths[:, :-1],
            persistence[paths[:, :-1]],
            1 - persistence[paths[:, :-1]],
        )
        densities = np.exp(-(returns**2) / variance[paths] / 2) / np.sqrt(
            variance[paths]
        )
        weights = (
            (1 - persistence[1 - paths[:, 0]])
            * transition_probs.prod(axis=1)
            * densities.prod(axis=1)
        )
        volatile_probs.extend(weights @ paths / weights.sum())
        np.add.at(
            expected_transitions,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    posteriors, transitions = model.smooth(returns_by_day)
    np.testing.assert_allclose(posteriors[:, 1], volatile_probs)
    np.testing.assert_allclose(transitions, expected_transitions)


def test_injected_volatile_regimes_are_detected_relative_to_entity_scale(spark):
    rng = np.random.default_rng(5)
    is_volatile = np.arange(560) % 140 >= 100
    ticks = [
        (name, float(price), 300 * window)
        for name, scale in {"quiet": 0.00005, "restless": 0.001, "frozen": 0.0}.items()
        for window, price in enumerate(
            np.exp(
                np.cumsum(rng.normal(size=560) * scale * np.where(is_volatile, 5, 1))
            )
        )
    ]
    quotes_df = make_df(
        spark,
        schemas.RAW_QUOTES,
        [(seq, 0, "k", *tick, epoch_to_datetime(0)) for seq, tick in enumerate(ticks)],
    )
    predicted = {name: np.zeros(560, bool) for name, _, _ in ticks}
    periods = regimes.detect_regimes(quotes_df).collect()
    for period in periods:
        predicted[period.entityname][
            period.spell_start // 300 : period.spell_end // 300
        ] = (period.regime == "wild")
    assert sum(period.return_count for period in periods) == 3 * 559
    assert (predicted["quiet"] == is_volatile).mean() > 0.95 and (
        predicted["restless"] == is_volatile
    ).mean() > 0.95
    assert not predicted["frozen"].any()


def test_injected_faults_get_highest_anomaly_scores(spark):
    rng, rows = np.random.default_rng(6), []
    for name, hour, minute in product(["prompt", "always late"], range(40), range(60)):
        received_time = hour * 3600 + minute * 60
        fault_hour = hour if name == "prompt" else None
        delay = int(rng.integers(20)) + (
            900 if name == "always late" or fault_hour == 3 else 0
        )
        event_time = (
            hour * 3600 + minute // 2 * 120 + 30
            if fault_hour == 7
            else max(received_time - delay, 0)
        )
        price = 100 * (1 + rng.normal() * (0.05 if fault_hour == 11 else 0.001))
        if (
            rng.random() > 0.05
            and not (fault_hour == 15 and 10 < minute < 50)
            and hour > 0
        ):
            rows.append(
                (
                    len(rows),
                    0,
                    name,
                    name,
                    price,
                    event_time,
                    epoch_to_datetime(received_time),
                )
            )
    scores_df = anomalies.compute_anomaly_scores(
        make_df(spark, schemas.RAW_QUOTES, rows)
    )
    top_rows = (
        scores_df.withColumn("hour", unix_seconds("received_hour") / 3600)
        .orderBy(desc("anomaly_score"))
        .take(4)
    )
    factors = {(row.entityname, row.hour): row.main_factor for row in top_rows}
    assert factors.pop(("prompt", 15)) in ("silence", "volume")
    assert factors == {
        ("prompt", 3): "delay",
        ("prompt", 7): "repeats",
        ("prompt", 11): "price",
    }


def test_large_returns_form_volatile_regime_and_gaps_split_periods(spark):
    log_returns = np.random.default_rng(7).normal(0, 0.001, 200)
    log_returns[100:140] = np.resize([0.03, -0.03], 40)
    ticks = [
        ("a", float(price), 300 * window)
        for window, price in enumerate(np.exp(log_returns.cumsum()))
        if window != 50
    ]
    quotes_df = make_df(
        spark,
        schemas.RAW_QUOTES,
        [(seq, 0, "k", *tick, epoch_to_datetime(0)) for seq, tick in enumerate(ticks)],
    )
    periods_df = regimes.detect_regimes(quotes_df).selectExpr(
        "spell_start div 300 AS first", "spell_end div 300 AS end", "regime"
    )
    assert_same_rows(
        periods_df,
        [(1, 50, "calm"), (52, 100, "calm"), (100, 140, "wild"), (140, 200, "calm")],
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        regimes.fit(regimes.scale_daily_returns(quotes_df), max_iterations=1)


def test_clustering_warns_when_not_converged(medium):
    with pytest.warns(RuntimeWarning, match="not converged"):
        cluster_feeds(medium.raw_quotes, starts=1, max_iterations=1)


def test_multi_hour_outage_produces_hourly_rows_with_highest_anomaly_scores(spark):
    minutes = [minute for minute in range(48 * 60) if not 605 <= minute < 835]
    rows = [
        (
            minute,
            0,
            "a",
            "a",
            100.0 + minute % 7 / 100,
            60 * minute,
            epoch_to_datetime(60 * minute),
        )
        for minute in minutes
    ]
    scores_df = anomalies.compute_anomaly_scores(
        make_df(spark, schemas.RAW_QUOTES, rows)
    ).where("anomaly_score > 2")
    result_df = scores_df.selectExpr(
        "unix_seconds(received_hour) div 3600 AS hour", "records", "silent_minutes"
    )
    assert_same_rows(result_df, [(10, 5, 55), (11, 0, 115), (12, 0, 175), (13, 5, 230)])
