"""Throttle alarms to at most one per series in any cooldown period.

Whether an alarm is sent depends on the previously sent alarm, and that dependency chain is unbounded. Unlike other
recurrences, this one therefore cannot start midway from a speculative state. Hot series are pruned first instead:
each alarm points to the alarm that would be sent after it, and pointer doubling finds the whole chain in a number
of iterations logarithmic in its length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lit, struct

from tickwarden.operators.alarms import plan_series_blocks
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.fold import Recurrence, States, fold
from tickwarden.operators.scan import as_of_join, greatest, scan, total
from tickwarden.operators.windows import SERIES_KEY
from tickwarden.sources.scratch import materialize

COOLDOWN_STATE_SCHEMA = "sent_at bigint, waiting bigint, held_back bigint"


# Sentinels: ``held_back`` for a suppressed alarm, and ``sent_at`` for a series that has never sent an alarm.
NOT_SENT, _NEVER = -1, -(2**63)


def _advance_cooldown(
    quiet: int,
    firsts: np.ndarray,
    starts: States,
    instant: np.ndarray,
    skipped: np.ndarray,
) -> States:
    """Return the state after each alarm: last send time, pending count, and the suppressed count reported if sent."""
    start_sent_at, start_waiting, _ = starts
    num_rows = len(instant)
    sorted_times = np.sort(instant)
    run_ends = np.append(firsts[1:], num_rows)
    run_ids = np.repeat(np.arange(len(firsts)), run_ends - firsts)
    running_max_rank = np.maximum.accumulate(
        run_ids * num_rows + np.searchsorted(sorted_times, instant)
    )

    def find_next_sent(runs: np.ndarray, sent_at: np.ndarray) -> np.ndarray:
        next_idx = np.searchsorted(
            running_max_rank,
            runs * num_rows + np.searchsorted(sorted_times, sent_at + quiet),
        )
        return np.where(next_idx < run_ends[runs], next_idx, num_rows)

    is_sent = np.zeros(num_rows + 1, bool)
    pointers = np.append(find_next_sent(run_ids, instant), num_rows)
    is_sent[find_next_sent(np.arange(len(firsts)), start_sent_at)] = True
    for _ in range(num_rows.bit_length()):
        is_sent[pointers[is_sent]], pointers = True, pointers[pointers]

    last_sent_idx = np.maximum.accumulate(
        np.where(is_sent[:-1], np.arange(num_rows), -1)
    )
    has_sent = last_sent_idx >= firsts[run_ids]
    cum_count = np.cumsum(skipped + 1)
    waiting = cum_count - np.where(
        has_sent,
        cum_count[last_sent_idx],
        ((cum_count - skipped - 1)[firsts] - start_waiting)[run_ids],
    )
    prev_waiting = np.roll(waiting, 1)
    prev_waiting[firsts] = start_waiting
    held_back = np.where(is_sent[:-1], prev_waiting + skipped, NOT_SENT)
    return (
        np.where(has_sent, instant[last_sent_idx], start_sent_at[run_ids]),
        waiting,
        held_back,
    )


def throttle(alarms: DataFrame, quiet: int, initial_states: DataFrame) -> DataFrame:
    """Process alarms in ``seq`` order, sending those whose ``instant`` is at least ``quiet`` after the last one sent.

    Args:
        initial_states: The starting state of each series, with the columns of ``COOLDOWN_STATE_SCHEMA``.

    Returns:
        At least the sent alarms and the last alarm of each series, with the state after each. ``held_back`` is
        ``NOT_SENT`` for suppressed alarms.
    """
    if quiet <= 0:
        raise ValueError("the quiet period must be positive")
    blocks = plan_series_blocks(alarms)
    df = alarms.withColumn("skipped", lit(0).cast("bigint"))
    if blocks.splits("entityname"):
        is_hot = blocks.is_hot("entityname")
        df = df.filter(~is_hot).unionByName(
            _prune_alarms(alarms.filter(is_hot), blocks, quiet, initial_states)
        )
    cooldown = Recurrence(
        partial(_advance_cooldown, quiet),
        ["instant", "skipped"],
        COOLDOWN_STATE_SCHEMA,
        (_NEVER, 0, NOT_SENT),
    )
    return fold(df, Blocks("seq"), SERIES_KEY, cooldown, seeds=initial_states).drop(
        "skipped"
    )


def _prune_alarms(
    alarms: DataFrame, blocks: Blocks, quiet: int, initial_states: DataFrame
) -> DataFrame:
    """Keep the alarms to send and the last of each series; ``skipped`` counts those pruned just before each."""
    running_aggs = {
        "place": total(lit(1)),
        "reached": greatest("instant", inclusive=False),
    }
    numbered = materialize(scan(alarms, blocks, SERIES_KEY, running_aggs))
    series_bounds = numbered.groupBy(*SERIES_KEY).agg(
        F.min("instant").alias("earliest"), F.max("seq").alias("seq")
    )
    origins = series_bounds.join(initial_states, list(SERIES_KEY), "left").select(
        *SERIES_KEY, coalesce("sent_at", col("earliest") - quiet).alias("instant")
    )
    # Only an alarm later than all preceding ones can be sent, and for those, time order matches arrival order.
    candidates = numbered.filter(
        col("reached").isNull() | (col("instant") > col("reached"))
    )
    sent_seqs = _find_reachable_alarms(
        origins,
        candidates,
        blocks.reordered(numbered, "instant").negated("countdown"),
        quiet,
    )

    prev_row_number = lag("place", default=0).over(
        Window.partitionBy(*SERIES_KEY).orderBy("seq")
    )
    retained = numbered.join(
        sent_seqs.union(series_bounds.select("seq")), "seq", "left_semi"
    )
    return retained.select(
        *alarms.columns, (col("place") - prev_row_number - 1).alias("skipped")
    )


def _find_reachable_alarms(
    origins: DataFrame, candidates: DataFrame, reversed_blocks: Blocks, quiet: int
) -> DataFrame:
    """Return the ``seq`` of each candidate reachable from its series' origin in steps of at least ``quiet``."""
    join_keys = [*SERIES_KEY, "instant"]
    instant = col("instant")
    sources = (
        candidates.select(*join_keys)
        .union(origins)
        .distinct()
        .withColumn("countdown", -(instant + quiet))
    )
    targets = candidates.select(
        *SERIES_KEY,
        (-instant).alias("countdown"),
        struct("instant", "seq").alias("next"),
    )
    pointers = materialize(
        as_of_join(sources, targets, reversed_blocks, SERIES_KEY)
        .drop("countdown")
        .filter(isnotnull("next"))
    )

    reachable = origins.withColumn("seq", lit(None).cast("bigint"))
    while not pointers.isEmpty():
        successors = reachable.join(pointers, join_keys).select(*SERIES_KEY, "next.*")
        reachable = materialize(reachable.unionByName(successors))
        first_hops = pointers.select(
            *SERIES_KEY, instant.alias("departure"), "next.instant"
        )
        pointers = materialize(
            first_hops.join(pointers, join_keys).select(
                *SERIES_KEY, col("departure").alias("instant"), "next"
            )
        )
    return reachable.select("seq")
