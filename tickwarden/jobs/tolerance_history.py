"""Tolerance history per series, tracked as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from tickwarden.analytics.tolerances import get_latest_changes
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.scan import previous, scan
from tickwarden.operators.windows import SERIES_KEY
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable

_SCHEMA = f"{schemas.TOLERANCE_CHANGES}, starts_period boolean, valid_to timestamp"


class ToleranceHistory:
    """A table of tolerance changes that supports idempotent, out-of-order loads.

    A change that repeats the previous tolerance does not start a new period. It is still stored, because a
    backdated change may later be inserted between the two.
    """

    def __init__(self, folder: Folder) -> None:
        self._edits = KeyedTable(folder, _SCHEMA, (*SERIES_KEY, "effective_at"))

    def load(self, changes: DataFrame) -> None:
        """Upsert changes into the history, recomputing and rewriting only the affected series."""
        columns = schemas.column_names(schemas.TOLERANCE_CHANGES)
        changes = changes.select(*columns)
        existing = self._edits.read().select(*columns)
        affected = existing.join(
            changes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
        )
        blocks = Blocks.plan(
            _with_effective_micros(changes.unionByName(existing)),
            "instant",
            ["entityname"],
        )
        updates = _with_validity_periods(
            get_latest_changes(changes.unionByName(affected)), blocks
        )
        self._edits.upsert(updates, self._edits.next_version())

    def periods(self) -> DataFrame:
        """Return one row per validity period.

        ``valid_to`` is exclusive, and null for the last period. A null tolerance means the rule's default applies.
        """
        period_starts = self._edits.read().filter("starts_period")
        return period_starts.select(
            *SERIES_KEY,
            col("effective_at").alias("valid_from"),
            "valid_to",
            "tolerance",
            "change_id",
        )


def _with_effective_micros(changes: DataFrame) -> DataFrame:
    return changes.withColumn("instant", unix_micros("effective_at"))


def _with_validity_periods(changes: DataFrame, blocks: Blocks) -> DataFrame:
    # The struct distinguishes "no previous change" from "previous change reset to the rule's default (null)".
    with_previous = scan(
        _with_effective_micros(changes),
        blocks,
        SERIES_KEY,
        {"before": previous(struct("tolerance"))},
    )
    has_changed = col("before").isNull() | ~col("before.tolerance").eqNullSafe(
        col("tolerance")
    )
    flagged = with_previous.withColumns(
        {"starts_period": has_changed, "countdown": -col("instant")}
    )
    next_start = previous(when(col("starts_period"), col("effective_at")))
    return scan(
        flagged, blocks.negated("countdown"), SERIES_KEY, {"valid_to": next_start}
    )
