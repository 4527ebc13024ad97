"""Tolerance calibration, and alarms based on per-series, time-varying or per-user tolerances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tickwarden.functions.numbers import finite_or_null, is_finite
from tickwarden.operators.alarms import is_alarm, score_log, plan_series_blocks
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.joins import salted_join
from tickwarden.operators.scan import as_of_join, greatest, least, scan, total
from tickwarden.operators.windows import SERIES_KEY, lookup_rule_setting
from tickwarden.rules import Rules
from tickwarden.sources.scratch import materialize

CANDIDATE_BASIS_POINTS = (0, 5, 10, 20, 50, 100, 200, 500)


def sweep_tolerances(
    average_log: DataFrame, basis_points: Sequence[int] = CANDIDATE_BASIS_POINTS
) -> DataFrame:
    """Count the alarms each candidate tolerance would have raised, and the entities affected, per window size."""
    alarm_counts = [
        struct(
            lit(bp).alias("tolerance_bp"),
            count_if(col("deviation") >= bp / 10_000).alias("alarms"),
        )
        for bp in basis_points
    ]
    per_series = (
        score_log(average_log)
        .filter(col("deviation").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("deviations"), array(*alarm_counts).alias("outcomes"))
    )
    return (
        per_series.select("windowtime", "deviations", inline("outcomes"))
        .groupBy("windowtime", "tolerance_bp")
        .agg(
            F.sum("deviations").alias("deviations"),
            F.sum("alarms").alias("alarms"),
            count_if(col("alarms") > 0).alias("entities"),
        )
    )


def calibrate_tolerances(
    average_log: DataFrame,
    rules: Rules,
    updates_per_alarm: int = 100,
    min_deviations: int = 20,
) -> DataFrame:
    """Suggest a tolerance for each series that raises about one alarm every ``updates_per_alarm`` updates.

    The quantile is exact. It is computed from cumulative counts of the series' distinct deviations in descending
    order, so no task has to hold an entire series in memory.
    """
    deviation = col("deviation")
    blocks = plan_series_blocks(average_log)
    histogram = materialize(
        score_log(average_log, blocks)
        .filter(is_finite(deviation) & (deviation >= 0))
        .groupBy(*SERIES_KEY, "deviation")
        .agg(count("*").alias("copies"))
    )
    series_totals = histogram.groupBy(*SERIES_KEY).agg(
        F.sum("copies").alias("deviations"),
        F.sum(when(is_alarm(rules), col("copies")).otherwise(0)).alias("alarms_now"),
    )
    desc_blocks = blocks.reordered(histogram, "deviation").negated("depth")
    ranked = scan(
        histogram.withColumn("depth", -deviation),
        desc_blocks,
        SERIES_KEY,
        {"at_or_above": total("copies")},
    )
    target_rank = expr(f"deviations div {int(updates_per_alarm)}") + 1
    contains_rank = (col("at_or_above") >= target_rank) & (
        col("at_or_above") - col("copies") < target_rank
    )
    return (
        desc_blocks.lookup(
            ranked,
            series_totals.filter(col("deviations") >= min_deviations),
            SERIES_KEY,
        )
        .filter(contains_rank)
        .select(
            *SERIES_KEY,
            "deviations",
            deviation.alias("suggested_tolerance"),
            col("at_or_above").alias("alarms_suggested"),
            when(
                lookup_rule_setting(rules, "tolerance").isNotNull(), col("alarms_now")
            ).alias("alarms_now"),
        )
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per series and effective time. Non-finite tolerances become null (rule default)."""
    return changes.groupBy(*SERIES_KEY, "effective_at").agg(
        F.max("change_id").alias("change_id"),
        max_by(finite_or_null("tolerance"), "change_id").alias("tolerance"),
    )


def compute_point_in_time_alarms(
    average_log: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Compute alarms using the tolerance in effect at publish time; ``change_id`` is null for the rule default."""
    published = unix_micros("published_at").alias("instant")
    effective = unix_micros("effective_at").alias("instant")
    timestamps = average_log.select("entityname", published).unionByName(
        changes.select("entityname", effective)
    )
    deviations = (
        score_log(average_log)
        .filter(col("deviation").isNotNull())
        .select("seq", *SERIES_KEY, "deviation", published)
    )
    overrides = get_latest_changes(changes).select(
        *SERIES_KEY, effective, struct("change_id", "tolerance").alias("edit")
    )
    tolerance = coalesce("edit.tolerance", lookup_rule_setting(rules, "tolerance"))
    change_id = when(col("edit.tolerance").isNotNull(), col("edit.change_id"))
    return (
        as_of_join(
            deviations,
            overrides,
            Blocks.plan(timestamps, "instant", ["entityname"]),
            SERIES_KEY,
        )
        .filter(col("deviation") >= tolerance)
        .select(
            "seq",
            *SERIES_KEY,
            "deviation",
            tolerance.alias("tolerance"),
            change_id.alias("change_id"),
        )
    )


def count_subscription_alerts(
    average_log: DataFrame, subscriptions: DataFrame, rules: Rules
) -> DataFrame:
    """Return each subscription's alert count and its first and last alert, based on its own tolerance.

    Subscriptions are never joined to individual averages. Each series' deviations and tolerances are sorted together
    in descending order, so running aggregates give the result for every tolerance in a single pass.
    """
    tolerance = coalesce(
        finite_or_null("tolerance"), lookup_rule_setting(rules, "tolerance")
    )
    thresholds = subscriptions.withColumn("tolerance", tolerance).withColumn(
        "depth", -col("tolerance")
    )
    deviations = score_log(average_log).select(
        *SERIES_KEY, (-col("deviation")).alias("depth"), "seq"
    )
    histogram = materialize(
        deviations.unionByName(
            thresholds.select(*SERIES_KEY, "depth"), allowMissingColumns=True
        )
        .filter(col("depth").isNotNull())
        .groupBy(*SERIES_KEY, "depth")
        .agg(
            count("seq").alias("alarms"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            bool_or(col("seq").isNull()).alias("wished"),
        )
    )
    running_aggs = {
        "alarms": total("alarms"),
        "first_seq": least("first_seq"),
        "last_seq": greatest("last_seq"),
    }
    alert_stats = scan(
        histogram,
        Blocks.plan(histogram, "depth", ["entityname"]),
        SERIES_KEY,
        running_aggs,
    ).filter("wished")
    joined = salted_join(
        thresholds, alert_stats, [*SERIES_KEY, "depth"], "subscription_id", "left"
    ).fillna(0, ["alarms"])
    return joined.select(
        "subscription_id", "user_id", "tolerance", "alarms", "first_seq", "last_seq"
    )
