"""Audits that compare alarms from two ways of processing the same history, and reconcile output logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, when

from tickwarden.operators.alarms import (
    filter_alarms,
    score_log,
    plan_series_blocks,
    filter_valid_averages,
)
from tickwarden.operators.ingest import QUOTE_FIELDS, decode_valid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.records import decode_series_records
from tickwarden.operators.windows import SERIES_KEY, Clock, TimeUnit, explode_rules
from tickwarden.rules import Rules
from tickwarden.sources.scratch import materialize


def _join_alarm_sets(**alarm_sets: DataFrame) -> DataFrame:
    """Full outer join two alarm sets on ``seq`` and series key, naming each deviation column after its keyword."""
    join_keys = ["seq", *SERIES_KEY]
    left_df, right_df = (
        df.select(*join_keys, col("deviation").alias(name))
        for name, df in alarm_sets.items()
    )
    return left_df.join(right_df, join_keys, "full")


def compare_migration_alarms(quotes: DataFrame, rules: Rules) -> DataFrame:
    """Compare each series' alarms between the legacy (single clock, seconds read as milliseconds) and current monitors.

    Both monitors use the same tolerances, so the counts isolate the effect of the windowing change.
    """
    deduped_df = materialize(
        Monitor(quotes).kept.select(
            "seq", "shard", "record_key", *QUOTE_FIELDS, "received_at"
        )
    )
    legacy = Monitor(
        deduped_df, rules, Clock.SINGLE, TimeUnit.MILLISECONDS, deduplicated=True
    )
    current = Monitor(deduped_df, rules, deduplicated=True)
    # Every average could raise an alarm, so the join uses as many partitions as the averages do.
    join_blocks = current.blocks.repeated(len(rules))
    legacy_df, current_df = (
        join_blocks.deal(monitor.alarms, ["seq", *SERIES_KEY])
        for monitor in (legacy, current)
    )
    in_legacy = col("before").isNotNull()
    in_current = col("after").isNotNull()
    return (
        _join_alarm_sets(before=legacy_df, after=current_df)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(in_legacy & in_current).alias("alarms_kept"),
            count_if(~in_current).alias("alarms_lost"),
            count_if(~in_legacy).alias("alarms_gained"),
        )
    )


def find_redelivery_effects(average_log: DataFrame, rules: Rules) -> DataFrame:
    """Find alarms caused or suppressed by redelivered averages.

    With at-least-once delivery, an old average can be redelivered and become the baseline. An alarm is "spurious"
    if it is raised only with duplicates present, and "masked" if it is raised only after deduplication.
    """
    blocks = plan_series_blocks(average_log)
    grouped_averages = filter_valid_averages(average_log).groupBy(
        *SERIES_KEY, "published_at", "stockpriceavg"
    )
    deduped_df = grouped_averages.agg(F.min("seq").alias("seq"))
    joined_df = _join_alarm_sets(
        raised=filter_alarms(score_log(average_log, blocks), rules),
        due=filter_alarms(score_log(deduped_df, blocks), rules),
    )
    effect = (
        when(col("due").isNull(), "spurious")
        .when(col("raised").isNull(), "masked")
        .alias("effect")
    )
    return joined_df.select(
        "seq", *SERIES_KEY, effect, coalesce("raised", "due").alias("deviation")
    ).dropna(subset="effect")


def reconcile_logs(
    quote_log: DataFrame, average_log: DataFrame, alarm_log: DataFrame, rules: Rules
) -> DataFrame:
    """Return record counts from the monitor's three keyed logs, plus the latest average, per entity and rule."""
    quotes_df = (
        decode_valid_quotes(quote_log)
        .groupBy("entityname")
        .agg(count("*").alias("quotes"))
    )
    averages_df = decode_series_records(average_log, "stockpriceavg").groupBy(
        *SERIES_KEY
    )
    averages_df = averages_df.agg(
        count("*").alias("averages"), max_by("stockpriceavg", "seq").alias("last_avg")
    )
    alarms_df = (
        decode_series_records(alarm_log, "deviation")
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("alarms"))
    )
    joined_df = (
        quotes_df.select("*", explode_rules(rules))
        .join(averages_df, [*SERIES_KEY], "left")
        .join(alarms_df, [*SERIES_KEY], "left")
    )
    return joined_df.select(
        *SERIES_KEY, "quotes", "averages", "alarms", "last_avg"
    ).fillna(0, ["averages", "alarms"])
