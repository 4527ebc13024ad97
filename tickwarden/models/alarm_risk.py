"""Predict which series will raise an alarm in the next 15 minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    log,
    min_by,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
)

from tickwarden.functions.numbers import clamp
from tickwarden.functions.times import HOUR, MINUTE, floor_to
from tickwarden.models.linear import fit_classifier, probability
from tickwarden.operators.alarms import (
    is_alarm,
    score_log,
    filter_valid_averages,
    with_deviation,
)
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.nearby import with_range_windows
from tickwarden.operators.windows import SERIES_KEY, lookup_rule_setting
from tickwarden.rules import Rules
from tickwarden.sources.scratch import materialize

SLOT_SECONDS = 15 * MINUTE

_LOOKBACK_SECONDS = 3 * HOUR
_FEATURES = (
    "alarmed",
    "peak",
    "mean_move",
    "activity",
    "alarm_share",
    "usual_peak",
    "recent_peak",
    "novelty",
    "size",
)


def _slot_start() -> Column:
    return floor_to(unix_seconds("published_at"), SLOT_SECONDS)


def _outcome_columns(window: WindowSpec) -> dict[str, Column]:
    has_next_slot = lead("slot").over(window) == col("slot") + SLOT_SECONDS
    return {
        "alarm_next": coalesce(has_next_slot & lead("alarmed").over(window), lit(False))
    }


def build_slot_features(average_log: DataFrame, rules: Rules) -> DataFrame:
    """Build point-in-time features for each series as of the end of each slot, plus a training ``label``.

    Averages are compared in publish-time order. Arrival order would leak future data by comparing a republished
    average with one published after it.
    """
    timestamped = average_log.withColumn("instant", unix_micros("published_at"))
    deduped = filter_valid_averages(timestamped).groupBy(
        *SERIES_KEY, "instant", "published_at"
    )
    deduped = deduped.agg(min_by("stockpriceavg", "seq").alias("stockpriceavg"))
    scored = with_deviation(
        deduped, Blocks.plan(timestamped, "instant", ["entityname"])
    )

    deviation_ratio = try_divide(
        col("deviation"), lookup_rule_setting(rules, "tolerance")
    )
    scaled_deviation = sqrt(clamp(coalesce(deviation_ratio, lit(0.0)), 0.0, 3.0))
    slots = scored.groupBy(*SERIES_KEY, _slot_start().alias("slot")).agg(
        bool_or(is_alarm(rules)).alias("alarmed"),
        F.max(scaled_deviation).alias("peak"),
        avg(scaled_deviation).alias("mean_move"),
        log(least(count("*"), lit(8))).alias("activity"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lookback = window.rangeBetween(-_LOOKBACK_SECONDS, Window.currentRow)
        return {
            "alarm_share": count_if("alarmed").over(lookback)
            / (count("*").over(lookback) + 1),
            "usual_peak": avg("peak").over(lookback),
            "recent_peak": avg("peak").over(
                window.rangeBetween(-2 * SLOT_SECONDS, Window.currentRow)
            ),
            "novelty": 1 / count("*").over(lookback),
            "size": log("windowtime"),
            "label": _outcome_columns(window)["alarm_next"],
        }

    return with_range_windows(
        slots,
        build_window_columns,
        time="slot",
        keys=SERIES_KEY,
        before=_LOOKBACK_SECONDS,
        after=SLOT_SECONDS,
    )


def predict_alarm_probabilities(
    average_log: DataFrame, rules: Rules, cutoff: datetime
) -> DataFrame:
    """Predict the next-slot alarm ``probability`` for each series and slot with a deviation, from ``cutoff`` on.

    ``alarm_next`` holds the actual outcome, for evaluating the predictions.
    """
    monitored = average_log.filter(
        col("windowtime").isin([rule.windowtime for rule in rules])
    )
    cutoff_seconds = int(cutoff.timestamp())
    features = materialize(build_slot_features(monitored, rules))
    model = fit_classifier(
        features.filter(col("slot") <= cutoff_seconds - 2 * SLOT_SECONDS), _FEATURES
    )

    scored = score_log(monitored).filter(
        col("deviation").isNotNull() & (_slot_start() >= cutoff_seconds)
    )
    slots = scored.groupBy(*SERIES_KEY, _slot_start().alias("slot")).agg(
        bool_or(is_alarm(rules)).alias("alarmed")
    )
    outcomes = with_range_windows(
        slots, _outcome_columns, time="slot", keys=SERIES_KEY, after=SLOT_SECONDS
    )
    probability_col = probability(model, _FEATURES).alias("probability")
    predictions = features.filter(col("slot") >= cutoff_seconds).select(
        *SERIES_KEY, "slot", probability_col
    )
    return outcomes.join(predictions, [*SERIES_KEY, "slot"]).select(
        *SERIES_KEY,
        timestamp_seconds("slot").alias("slot_start"),
        "alarm_next",
        "probability",
    )
