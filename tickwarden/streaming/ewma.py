"""Streaming alarms against an exponentially weighted moving average (EWMA), a baseline with no window boundaries."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickwarden.functions.numbers import is_finite, relative_deviation
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.dedup import get_latest_per_key
from tickwarden.operators.fold import Recurrence, States, fold
from tickwarden.operators.ingest import QUOTE_FIELDS
from tickwarden.operators.scan import greatest, scan
from tickwarden.operators.ticks import plan_tick_blocks
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.schemas import column_names
from tickwarden.streaming.job import MicroBatch, StreamJob

_ALARMS_SCHEMA = "seq bigint, entityname string, currentstockprice double, baseline double, deviation double"
_STATE_SCHEMA = "level double, level_time bigint, baseline double"

_NO_TIME = -1


def _decay(
    half_life: float,
    firsts: np.ndarray,
    starts: States,
    price: np.ndarray,
    time: np.ndarray,
) -> States:
    """Return the updated EWMA, event time and previous EWMA (NaN for a first quote) for each quote.

    Each update is an affine map, and so is their composition, so a prefix scan by recursive doubling vectorizes them.
    """

    def lag(values: np.ndarray, initial: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[firsts] = initial
        return shifted

    initial_ewma, initial_time, _ = starts
    prev_time = lag(time, initial_time)
    decay = np.where(
        prev_time == _NO_TIME,
        0.0,
        0.5 ** ((time - np.maximum(prev_time, 0)) / half_life),
    )
    ewma = (1 - decay) * price
    ewma[firsts] += decay[firsts] * initial_ewma
    decay[firsts] = 0
    for stride in (1 << step for step in range(len(ewma).bit_length())):
        ewma[stride:] += decay[stride:] * ewma[:-stride]
        decay[stride:] *= decay[:-stride]
    return ewma, time, np.where(prev_time == _NO_TIME, np.nan, lag(ewma, initial_ewma))


class EwmaAlarmer(StreamJob):
    """Appends prices that deviate from their entity's EWMA by at least ``tolerance`` to ``alarms``.

    Only quotes with a positive price and a strictly increasing event time are used. A price's weight halves
    every ``half_life`` seconds of event time.
    """

    def __init__(
        self, folder: Folder, tolerance: float = 0.01, half_life: float = 300.0
    ) -> None:
        super().__init__(folder)
        self.tolerance = tolerance
        self.alarms = FolderLog(folder / "alarms", _ALARMS_SCHEMA)
        self.levels = KeyedTable(
            folder / "levels", f"entityname string, {_STATE_SCHEMA}", ("entityname",)
        )
        input_cols = ["currentstockprice", "lastupdatedate"]
        self._decay = Recurrence(
            partial(_decay, half_life),
            input_cols,
            _STATE_SCHEMA,
            initial=(0.0, _NO_TIME, 0.0),
        )

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        price = col("currentstockprice")
        time = col("lastupdatedate")
        state = batch.state_for(rows, self.levels)
        blocks = Blocks.plan(rows, "seq", ["entityname"])
        valid = rows.filter(
            col("entityname").isNotNull() & is_finite(price) & (price > 0) & (time >= 0)
        )
        latest_times = state.select(
            "entityname", col("level_time").alias("lastupdatedate")
        )
        scanned = scan(
            valid,
            blocks,
            ["entityname"],
            {"reached": greatest(time, inclusive=False)},
            seeds=latest_times,
        )
        in_order = scanned.filter(time > coalesce("reached", lit(_NO_TIME))).select(
            "seq", *QUOTE_FIELDS
        )

        # Event time now follows arrival order, with at most one quote per second, so few entities remain hot keys.
        in_order = blocks.settle(in_order, "entityname")
        fold_blocks = (
            plan_tick_blocks(in_order) if blocks.splits("entityname") else blocks
        )
        with_ewma = fold(
            in_order, fold_blocks, ["entityname"], self._decay, seeds=state
        )
        scored = batch.share(with_ewma).withColumn(
            "deviation", relative_deviation(col("baseline"), price)
        )
        batch.append(self.alarms, scored.filter(col("deviation") >= self.tolerance))
        batch.upsert(
            self.levels,
            get_latest_per_key(scored, ["entityname"], column_names(_STATE_SCHEMA)),
        )
