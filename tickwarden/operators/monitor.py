"""The batch monitoring pipeline over historical quotes, with one lazily built DataFrame per stage."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.operators.alarms import filter_alarms
from tickwarden.operators.averages import (
    compute_running_averages,
    compute_scored_averages,
)
from tickwarden.operators.blocks import HOT_COL, Blocks
from tickwarden.operators.dedup import drop_flagged_duplicates, flag_duplicates
from tickwarden.operators.ingest import QUOTE_FIELDS, filter_valid_quotes
from tickwarden.operators.windows import (
    SERIES_KEY,
    TOTAL_COLUMNS,
    Clock,
    TimeUnit,
    assign_windows,
    is_on_time,
    with_stream_time,
)
from tickwarden.rules import DEFAULT_RULES, Rules


def plan_quote_blocks(
    quotes: DataFrame, clock: Clock = Clock.SHARD, window_sizes: int = 1
) -> Blocks:
    """Plan how to split hot keys, clocks and entities, profiling the quotes once for all monitor stages.

    An entity's task holds ``window_sizes`` copies of each quote, which lowers its hot key threshold by that factor.
    """
    keys = list(dict.fromkeys(["record_key", clock.key, "entityname"]))
    return Blocks.plan(
        clock.route(quotes), "seq", keys, copies={"entityname": window_sizes}
    )


@dataclass(frozen=True)
class Monitor:
    """Replays quotes in ``seq`` order: drops duplicate and late quotes, averages the rest and scores the averages.

    The quotes are shuffled three times: by key, by clock and by entity. They are replicated for each window size
    only after the last shuffle.

    Attributes:
        quotes: Typed quotes with ``seq``, ``shard`` and ``record_key``. Invalid quotes are dropped.
        rules: The window sizes, with their grace periods and tolerances.
        clock: The scope of the stream time used to detect late quotes.
        unit: The time unit of ``lastupdatedate``.
        last_quotes: The latest accepted quote for each key from a previous run.
        baselines: The latest average for each series from a previous run.
        deduplicated: Whether ``quotes`` were already deduplicated upstream, which saves the first shuffle.
    """

    quotes: DataFrame
    rules: Rules = DEFAULT_RULES
    clock: Clock = Clock.SHARD
    unit: TimeUnit = TimeUnit.SECONDS
    last_quotes: DataFrame | None = None
    baselines: DataFrame | None = None
    deduplicated: bool = False

    @property
    def settings(self) -> str:
        """The configuration that affects the results, serialized for ``Folder.claim``."""
        return " ".join([*map(str, self.rules), self.clock.value, self.unit.value])

    @cached_property
    def blocks(self) -> Blocks:
        """The block plan for splitting hot keys, clocks and entities."""
        return plan_quote_blocks(self.quotes, self.clock, len(self.rules))

    @cached_property
    def flagged(self) -> DataFrame:
        """The valid quotes, with ``prev_lastupdatedate`` and ``isduplicate``."""
        return flag_duplicates(
            filter_valid_quotes(self.quotes), self.blocks, self.last_quotes
        )

    @cached_property
    def kept(self) -> DataFrame:
        """The deduplicated quotes."""
        return (
            self.quotes if self.deduplicated else drop_flagged_duplicates(self.flagged)
        )

    @cached_property
    def clocked(self) -> DataFrame:
        """The deduplicated quotes, with the ``stream_time`` at which each arrived."""
        blocks = self.blocks
        if self.clock is Clock.SINGLE and not blocks.splits(self.clock.key):
            # A single clock puts every quote under one key, so split it regardless of row count.
            blocks = Blocks.plan(
                self.clock.route(self.quotes), "seq", [self.clock.key], min_rows=1
            )
        deduped_quotes = self.clock.route(self.kept).select(
            "seq", "shard", *QUOTE_FIELDS, "received_at"
        )
        return with_stream_time(
            blocks.settle(deduped_quotes, self.clock.key), blocks, self.clock.key
        )

    @cached_property
    def windowed(self) -> DataFrame:
        """One row per deduplicated quote and rule, including late quotes."""
        return assign_windows(self.clocked, self.rules, self.unit)

    @cached_property
    def counted(self) -> DataFrame:
        """The rows of ``windowed`` that arrived while their window was open."""
        return self.windowed.filter(is_on_time(self.unit))

    @cached_property
    def late(self) -> DataFrame:
        """The rows of ``windowed`` that arrived after their window's grace period ended."""
        return self.windowed.filter(~is_on_time(self.unit))

    @cached_property
    def _settled(self) -> DataFrame:
        return self.blocks.settle(self.clocked.drop("shard"), "entityname", apart=True)

    @cached_property
    def averages(self) -> DataFrame:
        """The running window average for each on-time quote and rule.

        Only the quotes of hot entities are read twice and joined to the totals of their preceding blocks.
        """

        def compute_averages(quotes: DataFrame, blocks: Blocks) -> DataFrame:
            return compute_running_averages(quotes, self.rules, blocks, self.unit).drop(
                *TOTAL_COLUMNS
            )

        if not self.blocks.splits("entityname"):
            return compute_averages(self._settled, self.blocks)
        non_hot_averages = compute_averages(
            self._settled.filter(~col(HOT_COL)), replace(self.blocks, hot={})
        )
        return non_hot_averages.union(
            compute_averages(self._settled.filter(col(HOT_COL)), self.blocks)
        )

    @cached_property
    def scored(self) -> DataFrame:
        """The averages, with ``prev_avg`` and ``deviation``."""
        scored = compute_scored_averages(
            self._settled, self.rules, self.blocks, self.unit, baselines=self.baselines
        )
        return scored.drop(*TOTAL_COLUMNS)

    @cached_property
    def alarms(self) -> DataFrame:
        """The averages whose deviation meets or exceeds their rule's tolerance."""
        return filter_alarms(self.scored, self.rules).select(
            "seq", *SERIES_KEY, "deviation"
        )
