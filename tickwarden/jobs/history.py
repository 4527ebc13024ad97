"""Batch jobs that run the monitor over historical data: replay, resume from a previous run, and backfill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tickwarden.jobs.publish import publish_quotes
from tickwarden.operators.alarms import (
    get_latest_averages,
    filter_alarms,
    filter_valid_averages,
)
from tickwarden.operators.dedup import latest_quotes
from tickwarden.operators.ingest import decode_valid_quotes, filter_invalid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.windows import SERIES_KEY, Clock
from tickwarden.rules import Rules
from tickwarden.session import side_by_side
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable, apply_upserts
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import materialize, scratch_scope


class RunOutput:
    """The logs and state tables in a run's output folder.

    The logs are append-only, so a folder is tied to the rules, clock and time unit of its first run.

    Attributes:
        rejected_quotes: Invalid quotes with their rejection reasons.
        kept_quotes: Deduplicated quotes written by a backfill.
        averages: Every emitted average, with its deviation.
        alarms: Deviations that met or exceeded their tolerance.
        last_quotes: The latest accepted quote per key, used as state by the next run.
        baselines: The latest average per series, used as state by the next run.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.rejected_quotes = FolderLog(
            folder / "rejected_quotes", schemas.REJECTED_QUOTES
        )
        self.kept_quotes = FolderLog(folder / "kept_quotes", schemas.KEPT_QUOTES)
        self.averages = FolderLog(folder / "averages", schemas.SCORED_AVERAGES)
        self.alarms = FolderLog(folder / "alarms", schemas.ALARMS)
        self.last_quotes = KeyedTable(
            folder / "last_quotes", schemas.QUOTE_STORE, ("record_key",)
        )
        self.baselines = KeyedTable(folder / "baselines", schemas.BASELINES, SERIES_KEY)

    def store_results(self, monitor: Monitor) -> None:
        """Write the averages, then derive alarms from the stored rows to avoid recomputing the monitor."""
        self.folder.claim(monitor.settings)
        self.averages.append_missing(monitor.scored, ["seq", "windowtime"])
        self.alarms.append_missing(
            filter_alarms(self.averages.read(), monitor.rules), ["seq", "windowtime"]
        )


@scratch_scope()
def replay_history(
    monitor: Monitor, folder: Folder, *, leave_state: bool = True
) -> RunOutput:
    """Write the monitor's averages and alarms, and quarantine invalid quotes.

    Args:
        leave_state: Also write the two state tables that a later run can resume from.
    """
    # Copy the monitor because its stages may be backed by scratch tables that are dropped when this job ends.
    output = RunOutput(folder)
    monitor = replace(monitor)
    folder.claim(monitor.settings)
    with side_by_side(folder.spark) as submit:
        submit(
            output.rejected_quotes.append_missing,
            filter_invalid_quotes(monitor.quotes),
            ["seq"],
        )
        if leave_state:
            monitor = replace(
                monitor, quotes=materialize(monitor.kept), deduplicated=True
            )
            submit(
                _store_state,
                output.last_quotes,
                monitor.last_quotes,
                latest_quotes(monitor.kept),
            )
        output.store_results(monitor)
        if leave_state:
            _store_state(
                output.baselines,
                monitor.baselines,
                get_latest_averages(output.averages.read()),
            )
    return output


@scratch_scope()
def resume_history(
    quotes: DataFrame,
    rules: Rules,
    last_quotes: DataFrame,
    earlier_averages: DataFrame,
    folder: Folder,
) -> RunOutput:
    """Resume from a previous run and write both state tables for the next one.

    The first new quotes are compared with ``last_quotes``, and the first new averages with the latest valid
    ones in ``earlier_averages``, which may be a full log or a previous run's ``baselines``. Window and clock
    state is not carried over.
    """
    baselines = materialize(
        get_latest_averages(filter_valid_averages(earlier_averages))
    )
    return replay_history(
        Monitor(quotes, rules, last_quotes=last_quotes, baselines=baselines), folder
    )


def _store_state(
    table: KeyedTable, earlier: DataFrame | None, changes: DataFrame
) -> None:
    state = (
        changes
        if earlier is None
        else apply_upserts(earlier, materialize(changes), table.key)
    )
    table.replace(state, table.next_version())


@scratch_scope()
def backfill(
    payloads: DataFrame, watchlist: DataFrame, rules: Rules, folder: Folder
) -> RunOutput:
    """Run the full pipeline from raw payloads to alarms, with each stage reading the previous stage's log.

    Lateness is evaluated against a per-entity clock, so quotes from a lagging feed are not dropped.
    """
    output = RunOutput(folder)
    quotes = materialize(
        decode_valid_quotes(publish_quotes(payloads, watchlist, folder).read())
    )
    output.kept_quotes.append_missing(Monitor(quotes).kept, ["seq"])
    output.store_results(
        Monitor(output.kept_quotes.read(), rules, Clock.ENTITY, deduplicated=True)
    )
    return output
