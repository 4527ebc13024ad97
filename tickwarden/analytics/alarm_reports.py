"""Alarm reports computed from a stored log of averages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tickwarden.analytics.listings import with_market
from tickwarden.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    day_of_timestamp,
    floor_timestamp,
    floor_to,
)
from tickwarden.operators.alarms import (
    is_alarm,
    filter_alarms,
    score_log,
    plan_series_blocks,
    filter_valid_averages,
)
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.scan import as_of_join, latest, previous, scan
from tickwarden.operators.windows import SERIES_KEY
from tickwarden.rules import Rules
from tickwarden.sources.scratch import materialize


def _compute_alarms(average_log: DataFrame, rules: Rules) -> DataFrame:
    return filter_alarms(score_log(average_log), rules)


def _published_micros() -> Column:
    return unix_micros("published_at")


def _plan_time_blocks(average_log: DataFrame, grain: int | None = None) -> Blocks:
    return Blocks.plan(
        average_log.withColumn("instant", _published_micros()),
        "instant",
        ["entityname"],
        grain=grain,
    )


def episodes(
    average_log: DataFrame, rules: Rules, max_gap: int = 15 * MINUTE
) -> DataFrame:
    """Sessionize each entity's alarms into episodes separated by gaps of more than ``max_gap`` seconds.

    Alarms are pre-aggregated into time buckets of width ``max_gap``, since a bucket cannot span two episodes.
    """
    gap_micros = max_gap * MICROS_PER_SECOND
    blocks = _plan_time_blocks(average_log, grain=gap_micros)
    buckets_df = (
        _compute_alarms(average_log, rules)
        .groupBy(
            "entityname", floor_to(_published_micros(), gap_micros).alias("instant")
        )
        .agg(
            F.min(_published_micros()).alias("first"),
            F.max(_published_micros()).alias("last"),
            count("*").alias("alarms"),
            collect_set("windowtime").alias("sizes"),
            F.max("deviation").alias("peak"),
        )
    )
    lagged_df = scan(
        blocks.settle(buckets_df, "entityname"),
        blocks,
        ["entityname"],
        {"before": previous("last")},
    )
    is_episode_start = col("before").isNull() | (
        col("first") - col("before") > gap_micros
    )
    sessions_df = scan(
        lagged_df,
        blocks,
        ["entityname"],
        {"started": latest(when(is_episode_start, col("first")))},
    )
    return sessions_df.groupBy(
        "entityname", timestamp_micros("started").alias("started_at")
    ).agg(
        timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("alarms").alias("alarms"),
        size(array_distinct(flatten(collect_set("sizes")))).alias("window_sizes"),
        F.max("peak").alias("peak_deviation"),
    )


def rollup_alarms(
    average_log: DataFrame, rules: Rules, watchlist: DataFrame
) -> DataFrame:
    """Return alarm totals and the top entity by market, day and window size. Null dimensions mark subtotals."""
    dimensions = ("market", "alarm_day", "windowtime")
    grouping_sets = [
        ["entityname", *cols]
        for n in range(len(dimensions) + 1)
        for cols in combinations(dimensions, n)
    ]
    daily_df = (
        _compute_alarms(average_log, rules)
        .groupBy(*SERIES_KEY, day_of_timestamp("published_at").alias("alarm_day"))
        .count()
    )
    per_entity_df = (
        with_market(daily_df, watchlist)
        .groupingSets(grouping_sets, "entityname", *dimensions)
        .agg(F.sum("count").alias("own"))
    )
    return per_entity_df.groupBy(*dimensions).agg(
        F.sum("own").alias("alarms"),
        count("*").alias("entities"),
        min_by("entityname", struct(-col("own"), "entityname")).alias("top_entity"),
        F.max("own").alias("top_alarms"),
    )


def detect_alarm_storms(
    average_log: DataFrame,
    rules: Rules,
    watchlist: DataFrame,
    slot_seconds: int = 5 * MINUTE,
    min_entities: int = 3,
) -> DataFrame:
    """Detect market-wide moves: time slots in which at least half of a market's active entities raise an alarm."""
    is_falling = col("stockpriceavg") < col("prev_avg")
    per_entity_df = (
        score_log(average_log)
        .groupBy(
            "entityname",
            floor_timestamp("published_at", slot_seconds).alias("slot_start"),
        )
        .agg(
            bool_or(is_alarm(rules)).alias("has_alarm"),
            bool_or(is_alarm(rules) & is_falling).alias("has_fall"),
        )
    )
    return (
        with_market(per_entity_df, watchlist)
        .groupBy("market", "slot_start")
        .agg(
            count("*").alias("active"),
            count_if("has_alarm").alias("alarmed"),
            count_if("has_fall").alias("falling"),
        )
        .filter(
            (col("alarmed") >= min_entities) & (2 * col("alarmed") >= col("active"))
        )
    )


def compute_follow_through(
    average_log: DataFrame, rules: Rules, horizon: int = 15 * MINUTE
) -> DataFrame:
    """Check whether each alarm's price move held, using its series' last average in the next ``horizon`` seconds."""
    prev_avg = col("prev_avg")
    current_avg = col("stockpriceavg")
    later_avg = col("later_avg")
    moves_df = _compute_alarms(average_log, rules).filter(current_avg != prev_avg)
    probes_df = moves_df.withColumn(
        "instant", _published_micros() + horizon * MICROS_PER_SECOND
    )
    timeline_df = (
        filter_valid_averages(average_log)
        .groupBy(*SERIES_KEY, _published_micros().alias("instant"))
        .agg(max_by("stockpriceavg", "seq").alias("later_avg"))
        .withColumn("later_instant", col("instant"))
    )
    move_held = when(current_avg > prev_avg, later_avg > prev_avg).otherwise(
        later_avg < prev_avg
    )
    return (
        as_of_join(probes_df, timeline_df, _plan_time_blocks(average_log), SERIES_KEY)
        .withColumn(
            "later_avg", when(col("later_instant") > _published_micros(), later_avg)
        )
        .withColumn("direction", when(current_avg > prev_avg, "up").otherwise("down"))
        .withColumn(
            "outcome",
            when(later_avg.isNull(), "unknown")
            .when(move_held, "held")
            .otherwise("undone"),
        )
        .select(
            "seq",
            *SERIES_KEY,
            "direction",
            "prev_avg",
            "stockpriceavg",
            "later_avg",
            "outcome",
        )
    )


def positions(average_log: DataFrame, rules: Rules) -> DataFrame:
    """Backtest buying on each series' rising alarms and selling on its falling ones, returning the gain per position.

    A series has an open position if and only if its latest alarm was rising. Each position therefore consists of
    the rising alarms since the previous falling alarm, plus the falling alarm that closes it.
    """
    prev_avg = col("prev_avg")
    current_avg = col("stockpriceavg")
    rising_seq = when(current_avg > prev_avg, col("seq"))
    falling_seq = when(current_avg < prev_avg, col("seq"))
    blocks = plan_series_blocks(average_log)
    signals_df = filter_alarms(score_log(average_log, blocks), rules).filter(
        (prev_avg > 0) & (current_avg > 0) & (current_avg != prev_avg)
    )
    return (
        scan(signals_df, blocks, SERIES_KEY, {"previous_fall": previous(falling_seq)})
        .groupBy(*SERIES_KEY, "previous_fall")
        .agg(
            F.min(rising_seq).alias("entry_seq"),
            min_by(current_avg, rising_seq).alias("entry_price"),
            F.min(falling_seq).alias("exit_seq"),
            min_by(current_avg, falling_seq).alias("exit_price"),
        )
        .filter(col("entry_seq").isNotNull())
        .withColumn("gain", col("exit_price") / col("entry_price") - 1)
        .drop("previous_fall")
    )


def stratified_sample(
    average_log: DataFrame, rules: Rules, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` alarms for each day and window size.

    Rows are ranked by a hash of ``seq``, so the sample is independent of input order. Each task shuffles only its
    local top ``per_stratum`` rows of each stratum.
    """
    stratum_cols = ["windowtime", "alarm_day"]
    day = day_of_timestamp("published_at").alias("alarm_day")
    alarms_df = materialize(
        _compute_alarms(average_log, rules).select("seq", *SERIES_KEY, day, "deviation")
    )
    rank_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64("seq", lit(seed)), "seq"
    )
    sample_df = alarms_df.withColumn("ticket", row_number().over(rank_window)).filter(
        col("ticket") <= per_stratum
    )
    stratum_sizes_df = alarms_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_alarms")
    )
    return sample_df.join(stratum_sizes_df, stratum_cols).select(
        *alarms_df.columns, "stratum_alarms"
    )
