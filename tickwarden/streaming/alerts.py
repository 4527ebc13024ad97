"""Streaming consumers of the averages log: a price board, throttled notifications and confirmed alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwarden.functions.times import MICROS_PER_SECOND, MINUTE, floor_to
from tickwarden.operators.alarms import is_alarm, filter_alarms
from tickwarden.operators.cooldown import COOLDOWN_STATE_SCHEMA, NOT_SENT, throttle
from tickwarden.operators.dedup import get_latest_per_key
from tickwarden.operators.windows import SERIES_KEY
from tickwarden.rules import Rules
from tickwarden.sources.folders import Folder
from tickwarden.sources.keyed_table import DailyTable, KeyedTable
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.schemas import column_names
from tickwarden.sources.scratch import materialize
from tickwarden.streaming.job import AverageStreamJob, MicroBatch
from tickwarden.streaming.stages import DeviationStage

_NOTIFICATIONS_SCHEMA = "seq bigint, entityname string, windowtime int, published_at timestamp, deviation double, held_back bigint"
_TIMED_ALARMS_SCHEMA = (
    "seq bigint, entityname string, windowtime int, instant bigint, deviation double"
)
_EPOCH_SECONDS_SQL = f"instant div {MICROS_PER_SECOND}"
_CONFIRMED_ALARMS_SCHEMA = (
    "seq bigint, entityname string, published_at timestamp, deviation double"
)


def _latest_value_where(value_col: str, condition: Column) -> Column:
    return max_by(value_col, when(condition, col("seq")))


class PriceBoard(AverageStreamJob):
    """Maintains ``board``: one row per entity with its latest average for each of ``sizes`` and its alarm count."""

    def __init__(
        self, folder: Folder, rules: Rules, sizes: tuple[int, ...] = (5, 10, 15)
    ) -> None:
        super().__init__(folder)
        self.rules = rules
        self.sizes = sizes
        avg_fields = ", ".join(f"avg_{size} double" for size in sizes)
        schema = f"entityname string, {avg_fields}, last_seq bigint, alarms bigint, last_alarm_at timestamp"
        self.board = KeyedTable(folder / "board", schema, ("entityname",))
        self.deviation = DeviationStage(folder)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        latest = {
            f"avg_{size}": _latest_value_where(
                "stockpriceavg", col("windowtime") == size
            )
            for size in self.sizes
        }
        latest["last_alarm_at"] = _latest_value_where(
            "published_at", is_alarm(self.rules)
        )
        updates = (
            self.deviation.score_log(rows, batch)
            .groupBy("entityname")
            .agg(
                F.max("seq").alias("last_seq"),
                count_if(is_alarm(self.rules)).alias("alarms"),
                *[expr.alias(name) for name, expr in latest.items()],
            )
        )
        existing = batch.state_for(rows, self.board).select(
            "entityname", struct("alarms", *latest).alias("shown")
        )
        merged_cols = {name: coalesce(name, f"shown.{name}") for name in latest}
        merged_cols["alarms"] = col("alarms") + coalesce("shown.alarms", lit(0))
        batch.upsert(
            self.board,
            updates.join(existing, "entityname", "left").withColumns(merged_cols),
        )


class AlarmThrottle(AverageStreamJob):
    """Appends at most one alarm per series to ``notifications`` in any period of ``cooldown_seconds``.

    Each notification counts the alarms suppressed since the previous one. Suppressed alarms do not extend the cooldown.
    """

    def __init__(
        self, folder: Folder, rules: Rules, cooldown_seconds: int = 15 * MINUTE
    ) -> None:
        super().__init__(folder)
        self.rules = rules
        self.notifications = FolderLog(folder / "notifications", _NOTIFICATIONS_SCHEMA)
        self.waits = KeyedTable(
            folder / "waits",
            f"entityname string, windowtime int, {COOLDOWN_STATE_SCHEMA}",
            SERIES_KEY,
        )
        self.deviation = DeviationStage(folder)
        self._quiet = cooldown_seconds * MICROS_PER_SECOND

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        alarms = batch.share(
            _select_timed_alarms(self.deviation.score_log(rows, batch), self.rules)
        )
        decisions = batch.share(
            throttle(alarms, self._quiet, batch.state_for(alarms, self.waits))
        )
        sent = decisions.filter(col("held_back") != NOT_SENT)
        batch.append(
            self.notifications,
            sent.withColumn("published_at", timestamp_micros("instant")),
        )
        batch.upsert(
            self.waits,
            get_latest_per_key(
                decisions, SERIES_KEY, column_names(COOLDOWN_STATE_SCHEMA)
            ),
        )


def _select_timed_alarms(scored: DataFrame, rules: Rules) -> DataFrame:
    published_micros = unix_micros("published_at").alias("instant")
    return filter_alarms(scored, rules).select(
        "seq", *SERIES_KEY, published_micros, "deviation"
    )


class AlarmConfirmer(AverageStreamJob):
    """Appends an alarm to ``confirmed`` once each of ``confirming_sizes`` has an alarm at about the same time.

    An average can be republished with its original timestamp arbitrarily late, so pending alarms never expire.
    Alarms are stored partitioned by day, and a batch loads only those of the same entities close in time to its own.

    Args:
        size: The window size whose alarms need confirmation.
        confirming_sizes: The window sizes that must each have an alarm for the same entity.
        within_seconds: The maximum publish time difference, in either direction, from the alarm being confirmed.
    """

    def __init__(
        self,
        folder: Folder,
        rules: Rules,
        size: int = 5,
        confirming_sizes: tuple[int, ...] = (10, 15),
        within_seconds: int = 60,
    ) -> None:
        super().__init__(folder)
        self.rules = rules
        self.size = size
        self.witnesses = confirming_sizes
        self._reach = within_seconds * MICROS_PER_SECOND
        self.alarms = DailyTable(
            folder / "alarms",
            _TIMED_ALARMS_SCHEMA,
            ("seq", "windowtime", "instant"),
            _EPOCH_SECONDS_SQL,
        )
        self.confirmed = FolderLog(folder / "confirmed", _CONFIRMED_ALARMS_SCHEMA)
        self.deviation = DeviationStage(folder)

    def process(self, rows: DataFrame, batch: MicroBatch) -> None:
        incoming = batch.share(
            _select_timed_alarms(self.deviation.score_log(rows, batch), self.rules)
        )
        batch.upsert(self.alarms, incoming)
        # A new alarm can confirm one in an adjacent bucket, whose other confirming alarms may be one bucket further.
        bucket = floor_to("instant", self._reach)
        nearby_bucket = explode(
            sequence(
                bucket - 2 * self._reach, bucket + 2 * self._reach, lit(self._reach)
            )
        )
        buckets = materialize(
            incoming.select("entityname", nearby_bucket.alias("cell")).distinct()
        )
        bounds = buckets.select(
            explode(array("cell", col("cell") + self._reach)).alias("instant")
        )
        stored = self.alarms.read(batch.number, self.alarms.days_of(bounds)).withColumn(
            "cell", bucket
        )
        known = (
            stored.join(buckets, ["entityname", "cell"], "left_semi")
            .drop("cell")
            .withColumn("known", lit(True))
        )
        batch.append(
            self.confirmed,
            self._newly_confirmed(
                incoming.withColumn("known", lit(False)).unionByName(known)
            ),
        )

    def _newly_confirmed(self, alarms: DataFrame) -> DataFrame:
        """Return the confirmed alarms, excluding those already confirmed by the ``known`` rows alone.

        Time is split into buckets of ``within_seconds``. A confirming alarm covers its whole bucket, the end of the
        previous one and the start of the next. Two timestamps per bucket therefore summarize a window size's
        coverage, and the join matches each alarm to at most one row.
        """
        alarm_time = col("instant")
        bucket = floor_to("instant", self._reach)
        nearby_buckets = array(bucket - self._reach, bucket, bucket + self._reach)

        def aggregate_coverage(condition: Column) -> Column:
            until = F.max(
                when(condition & (bucket <= col("cell")), alarm_time + self._reach)
            )
            since = F.min(
                when(condition & (bucket > col("cell")), alarm_time - self._reach)
            )
            return struct(until.alias("until"), since.alias("since"))

        def is_covered(spans_col: str) -> Column:
            in_range = forall(
                spans_col,
                lambda span: (alarm_time <= span["until"])
                | (alarm_time >= span["since"]),
            )
            return coalesce(in_range, lit(False))

        size_filters = [col("windowtime") == size for size in self.witnesses]
        coverage = (
            alarms.filter(col("windowtime").isin(*self.witnesses))
            .withColumn("cell", explode(nearby_buckets))
            .groupBy("entityname", "cell")
            .agg(
                array(*[aggregate_coverage(cond) for cond in size_filters]).alias(
                    "now"
                ),
                array(
                    *[aggregate_coverage(cond & col("known")) for cond in size_filters]
                ).alias("before"),
            )
        )
        candidates = alarms.filter(col("windowtime") == self.size).withColumn(
            "cell", bucket
        )
        return (
            candidates.join(coverage, ["entityname", "cell"])
            .filter(is_covered("now") & ~(col("known") & is_covered("before")))
            .withColumn("published_at", timestamp_micros("instant"))
        )
