"""Volatility regime detection per entity, using a two-state hidden Markov model of five-minute returns.

Returns are scaled by the entity's mean absolute return, so one model fits entities of any volatility and those
with short histories benefit from the pooled data. It is fitted by expectation-maximisation: tasks run the
forward-backward algorithm over entity-days, and Spark aggregates their expected counts.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exists,
    greatest,
    inline,
    lag,
    pandas_udf,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tickwarden.functions.numbers import clamp
from tickwarden.functions.times import DAY, floor_to
from tickwarden.operators.ticks import RETURN_SECONDS, returns
from tickwarden.sources.scratch import materialize

# Keeps the low-volatility state from collapsing onto the many returns that are exactly zero.
_MIN_VARIANCE = 0.1

# Scaled returns are clipped to this size, so a high-volatility regime requires a run of large returns, not one jump.
_MAX_SCALED_RETURN = 3.0

# Regime constraints: the volatilities differ by at least 2x, and regimes last at least ten windows on average.
_LEAST_VARIANCE_RATIO = 4.0
_LEAST_PERSISTENCE = 0.9


@dataclass(frozen=True)
class RegimeModel:
    """Scaled-return variance and self-transition probability for the low- and high-volatility states."""

    variance: tuple[float, float] = (0.7, 3.0)
    persistence: tuple[float, float] = (0.95, 0.9)

    def smooth(self, daily_returns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm, vectorised across days.

        Returns:
            The state posteriors for every return, concatenated across days, and the expected transition counts.
        """
        lengths = np.array([len(day) for day in daily_returns])
        offsets = np.cumsum(lengths) - lengths
        step_indices = [
            offsets[lengths > step] + step for step in range(1, lengths.max())
        ]
        persistence = np.array(self.persistence)
        variance = np.array(self.variance)
        transition_matrix = np.array(
            [[persistence[0], 1 - persistence[0]], [1 - persistence[1], persistence[1]]]
        )
        deviance = np.concatenate(daily_returns)[:, None] ** 2 / variance + np.log(
            variance
        )
        likelihood = np.exp((deviance.min(axis=1, keepdims=True) - deviance) / 2)

        forward = _normalise_rows(likelihood * (1 - persistence[::-1]))
        for idx in step_indices:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ transition_matrix * likelihood[idx]
            )
        backward = np.ones_like(forward)
        transition_counts = np.zeros((2, 2))
        for idx in reversed(step_indices):
            prev_forward = forward[idx - 1]
            evidence = likelihood[idx] * backward[idx]
            prev_backward = evidence @ transition_matrix.T
            transition_counts += transition_matrix * (
                prev_forward.T
                @ (evidence / (prev_forward * prev_backward).sum(axis=1, keepdims=True))
            )
            backward[idx - 1] = _normalise_rows(prev_backward)
        return _normalise_rows(forward * backward), transition_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def scale_daily_returns(quotes: DataFrame) -> DataFrame:
    """Collect ``windows``, ``returns`` and returns ``scaled`` by the entity's mean absolute return, per entity and UTC day."""
    points = sort_array(collect_list(struct("window_start", "log_return")))
    entity_window = Window.partitionBy("entityname")
    scale = when(col("typical") > 0, col("typical")).otherwise(1.0)
    scaled = transform(
        "returns", lambda x: clamp(x / scale, -_MAX_SCALED_RETURN, _MAX_SCALED_RETURN)
    )
    return (
        returns(quotes)
        .groupBy("entityname", floor_to("window_start", DAY).alias("day"))
        .agg(points.alias("points"), F.sum(F.abs("log_return")).alias("moved"))
        .withColumn(
            "typical",
            F.sum("moved").over(entity_window)
            / F.sum(size("points")).over(entity_window),
        )
        .withColumns(
            {"windows": col("points.window_start"), "returns": col("points.log_return")}
        )
        .select("entityname", "day", "windows", "returns", scaled.alias("scaled"))
    )


def fit(
    daily_returns: DataFrame, tolerance: float = 0.01, max_iterations: int = 50
) -> RegimeModel:
    """Run EM on materialized ``scale_daily_returns`` until all parameters converge within the relative ``tolerance``.

    Days with a constant price are excluded, as they indicate a feed fault rather than low volatility. If the fit
    does not converge within ``max_iterations``, warns and returns the latest model.
    """
    model = RegimeModel()
    daily_returns = daily_returns.where(exists("scaled", lambda x: x != 0))
    for _ in range(max_iterations):
        model, prev_model = _run_em_step(model, daily_returns), model
        if np.allclose(
            model.variance + model.persistence,
            prev_model.variance + prev_model.persistence,
            rtol=tolerance,
        ):
            return model
    warnings.warn(
        f"the regime model has not converged in {max_iterations} iterations",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def _run_em_step(model: RegimeModel, daily_returns: DataFrame) -> RegimeModel:
    def compute_expected_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = batch["scaled"].to_list()
            posteriors, transition_counts = model.smooth(scaled)
            yield pd.DataFrame(
                {
                    "state": [0, 1],
                    "windows": posteriors.sum(axis=0),
                    "squares": np.concatenate(scaled) ** 2 @ posteriors,
                    "steps": transition_counts.sum(axis=1),
                    "stays": transition_counts.diagonal(),
                }
            )

    schema = "state int, windows double, squares double, steps double, stays double"
    counts = daily_returns.select("scaled").mapInPandas(compute_expected_counts, schema)
    totals = counts.groupBy("state").sum("windows", "squares", "steps", "stays")
    # The current parameters act as one pseudo-observation, which avoids division by zero.
    variance = list(model.variance)
    persistence = list(model.persistence)
    for (
        state,
        window_count,
        sum_squares,
        transitions,
        self_transitions,
    ) in totals.collect():
        variance[state] = max(
            (sum_squares + variance[state]) / (window_count + 1), _MIN_VARIANCE
        )
        persistence[state] = (self_transitions + persistence[state]) / (transitions + 1)
    low_variance, high_variance = variance
    clipped_persistence = np.clip(persistence, _LEAST_PERSISTENCE, 0.999).tolist()
    return RegimeModel(
        (low_variance, max(high_variance, _LEAST_VARIANCE_RATIO * low_variance)),
        tuple(clipped_persistence),
    )


def detect_regimes(quotes: DataFrame) -> DataFrame:
    """Segment each entity's days into ``calm`` and ``wild`` regimes. A window without a return also ends a segment.

    ``spell_start`` and the exclusive ``spell_end`` are epoch seconds. ``volatility`` is the root mean square of
    the segment's returns, and ``confidence`` is the mean posterior probability of its ``regime``.
    """
    daily_returns = materialize(scale_daily_returns(quotes))
    model = fit(daily_returns)

    @pandas_udf("array<double>")
    def predict_high_vol_probs(scaled: pd.Series) -> pd.Series:
        posteriors, _ = model.smooth(scaled.to_list())
        return pd.Series(np.split(posteriors[:, 1], np.cumsum(scaled.map(len))[:-1]))

    day_window = Window.partitionBy("entityname", "day").orderBy("windows")
    is_high_vol = col("chance") > 0.5
    is_segment_start = (is_high_vol != lag(is_high_vol).over(day_window)) | (
        col("windows") - lag("windows").over(day_window) > RETURN_SECONDS
    )
    return (
        daily_returns.withColumn("chance", predict_high_vol_probs("scaled"))
        .select("entityname", "day", inline(arrays_zip("windows", "returns", "chance")))
        .withColumn("spell", count_if(is_segment_start).over(day_window))
        .groupBy(
            "entityname",
            "day",
            "spell",
            when(is_high_vol, "wild").otherwise("calm").alias("regime"),
        )
        .agg(
            F.min("windows").alias("spell_start"),
            (F.max("windows") + RETURN_SECONDS).alias("spell_end"),
            count("*").alias("return_count"),
            sqrt(avg(col("returns") ** 2)).alias("volatility"),
            avg(greatest("chance", 1 - col("chance"))).alias("confidence"),
        )
        .select(
            "entityname",
            "spell_start",
            "spell_end",
            "regime",
            "return_count",
            "volatility",
            "confidence",
        )
    )
