"""Feed health monitoring: detects inactive entities and heavy-hitter keys within a shard."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwarden.functions.times import MICROS_PER_SECOND, MINUTE
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.feeds import QUOTES
from tickwarden.operators.scan import greatest, scan
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import KeyedTable
from tickwarden.sources.logs import FolderLog
from tickwarden.streaming.job import MicroBatch, StreamJob

_SILENCES_SCHEMA = "entityname string, silent_from timestamp, resumed_at timestamp"
_SUMMARIES_SCHEMA = (
    "shard int, records bigint, keys array<string>, counts array<bigint>"
)


class SilenceWatch(StreamJob):
    """Detects entities that send no quotes for more than ``timeout_seconds``, which price alarms do not catch.

    A silence is added to ``ongoing`` as soon as the rest of the feed has advanced past the timeout. It moves to
    ``ended`` when the entity's quotes resume.
    """

    def __init__(self, folder: Folder, timeout_seconds: int = 10 * MINUTE) -> None:
        super().__init__(folder)
        self._quiet = timeout_seconds * MICROS_PER_SECOND
        self.last_heard = KeyedTable(
            folder / "last_heard", "entityname string, heard bigint", ("entityname",)
        )
        self.ongoing = KeyedTable(folder / "ongoing", _SILENCES_SCHEMA, ("entityname",))
        self.ended = FolderLog(folder / "ended", _SILENCES_SCHEMA)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        valid = rows.filter(col("entityname").isNotNull())
        rows = valid.select(
            "seq", "entityname", unix_micros("received_at").alias("heard")
        )
        state = batch.state(self.last_heard)
        blocks = Blocks.plan(rows, "seq", ["entityname"])
        with_previous = scan(
            rows,
            blocks,
            ["entityname"],
            {"before": greatest("heard", inclusive=False)},
            seeds=state,
        )
        ended = with_previous.filter(
            col("heard") - col("before") > self._quiet
        ).withColumns(
            {
                "silent_from": timestamp_micros("before"),
                "resumed_at": timestamp_micros("heard"),
            }
        )
        last_seen = batch.share(
            rows.drop("seq")
            .unionByName(state)
            .groupBy("entityname")
            .agg(F.max("heard").alias("heard"))
        )
        ongoing = last_seen.filter(
            last_seen.agg(F.max("heard")).scalar() - col("heard") > self._quiet
        ).withColumns(
            {
                "silent_from": timestamp_micros("heard"),
                "resumed_at": lit(None).cast("timestamp"),
            }
        )
        batch.append(self.ended, ended)
        batch.replace(self.ongoing, ongoing)
        batch.replace(self.last_heard, last_seen)

    def silences(self) -> DataFrame:
        """Return all silences detected so far. ``resumed_at`` is null for ongoing ones."""
        return self.ended.read().unionByName(self.ongoing.read())


def _with_record_key(log: DataFrame) -> DataFrame:
    """Decode only the key. Every record counts towards its key, so values are not parsed and nothing is rejected."""
    return log.withColumns(
        {
            "record_key": col("log_key").cast("string"),
            "reason": lit(None).cast("string"),
        }
    )


class HeavyKeyWatch(StreamJob):
    """Detects keys that account for a large share of a shard, with state size independent of key cardinality.

    Each shard has a Misra-Gries summary of at most ``capacity`` counters, into which every batch's exact counts are
    merged. Counters never overestimate, and underestimate by at most the shard's record count over ``capacity + 1``.
    """

    feed = replace(
        QUOTES, typed="shard int, record_key string", decode=_with_record_key
    )

    def __init__(self, folder: Folder, capacity: int = 400) -> None:
        super().__init__(folder)
        self.capacity = capacity
        self.summaries = KeyedTable(folder / "summaries", _SUMMARIES_SCHEMA, ("shard",))

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        keyed = rows.filter(col("record_key").isNotNull())
        state = batch.state(self.summaries)
        partial_counts = keyed.select("shard", lit(1).alias("records")).union(
            state.select("shard", "records")
        )
        shard_totals = partial_counts.groupBy("shard").agg(
            F.sum("records").alias("records")
        )

        counters = keyed.withColumn("counter", lit(1)).unionByName(
            _explode_counters(state).drop("records")
        )
        merged = counters.groupBy("shard", "record_key").agg(
            F.sum("counter").alias("counter")
        )
        # Spark applies this limit in each task before shuffling by shard, so a large shard is not a bottleneck.
        rank = row_number().over(
            Window.partitionBy("shard").orderBy(desc("counter"), "record_key")
        )
        top_keys = merged.withColumn("place", rank).filter(
            col("place") <= self.capacity + 1
        )
        decrement = F.max(
            when(col("place") > self.capacity, col("counter")).otherwise(0)
        )
        decremented = top_keys.withColumn(
            "counter", col("counter") - decrement.over(Window.partitionBy("shard"))
        )
        retained = (
            decremented.filter("counter > 0")
            .groupBy("shard")
            .agg(collect_list(struct("*")).alias("kept"))
        )
        array_cols = {"keys": col("kept.record_key"), "counts": col("kept.counter")}
        batch.replace(
            self.summaries,
            shard_totals.join(retained, "shard", "left").withColumns(array_cols),
        )

    def heavy_keys(self, share: float = 0.02) -> DataFrame:
        """Return all keys with at least ``share`` of their shard. May include keys up to ``1 / capacity`` below it."""
        is_candidate = col("counter") >= col("records") * (share - 1 / self.capacity)
        hitters = _explode_counters(self.summaries.read()).filter(is_candidate)
        return hitters.selectExpr(
            "shard",
            "record_key",
            "records AS shard_records",
            "counter AS estimated_records",
        )


def _explode_counters(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "shard",
        "records",
        inline(arrays_zip("keys", "counts")).alias("record_key", "counter"),
    )
