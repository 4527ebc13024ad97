"""Parquet tables with one row per key and versioned, idempotent upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tickwarden.functions.times import DAY
from tickwarden.sources.folders import Folder, empty_dataframe, table_writer
from tickwarden.sources.schemas import column_names

# Day numbers wrap around after about eleven years, which bounds the partition count for any input timestamps.
_DAY_CYCLE = 4096


def apply_upserts(
    base_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``base_df`` with ``changes_df`` upserted on ``key_cols``. Note that ``changes_df`` is read twice."""
    unchanged_df = base_df.join(
        changes_df.select(*key_cols), list(key_cols), "left_anti"
    )
    return changes_df.select(*base_df.columns).unionByName(unchanged_df)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: the latest ``snapshot=<version>`` subfolder plus any later ``changes=<version>``.

    An upsert writes only the changed rows, so its cost scales with the size of the change. After ``max_changes``
    upserts, the next is compacted into a new snapshot. Earlier versions stay readable, so a retried step can start
    from the same state as its first attempt. Versions written by this instance are deleted once they are
    more than ``kept_snapshots`` snapshots old; versions from earlier runs are never deleted.
    """

    folder: Folder
    schema: str
    key: tuple[str, ...]
    max_changes: int = 20
    kept_snapshots: int = 10
    _removers: dict[int, Callable[[], object]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> list[int]:
        """List the stored versions in ascending order."""
        return sorted(
            self.folder.numbered("snapshot") + self.folder.numbered("changes")
        )

    def next_version(self) -> int:
        """Return the next version number."""
        return max(self.versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        return _merge_snapshots(self, [self.parts(before)])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. Idempotent per version."""
        if not (paths := self.parts(before=version)):
            self.replace(df, version)
        elif len(paths) > self.max_changes:
            self.replace(
                apply_upserts(self.read(before=version), df, self.key), version
            )
        else:
            self._own(
                version,
                self.folder.publish(
                    f"changes={version}", df.select(*column_names(self.schema))
                ),
            )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents with ``df``. Idempotent per version."""
        self._own(
            version,
            self.folder.publish(
                f"snapshot={version}", df.select(*column_names(self.schema))
            ),
        )

    def adopt(self, staging_folder: Folder, version: int, *, whole: bool) -> None:
        """Commit staged files as a full snapshot if ``whole`` is true, otherwise as a change set."""
        name = f"{'snapshot' if whole else 'changes'}={version}"
        self.folder.create()
        if not (self.folder / name).exists():
            self._own(version, self.folder.adopt(name, staging_folder))

    def parts(self, before: int | None = None) -> list[str]:
        """List the paths of the latest snapshot and its later change sets, optionally before the given version."""

        def list_versions(prefix: str) -> list[int]:
            return [
                version
                for version in self.folder.numbered(prefix)
                if before is None or version < before
            ]

        if not (snapshots := list_versions("snapshot")):
            return []
        changes = [
            f"changes={version}"
            for version in list_versions("changes")
            if version > snapshots[-1]
        ]
        return [
            (self.folder / name).path
            for name in (f"snapshot={snapshots[-1]}", *changes)
        ]

    def _own(self, version: int, delete_callback: Callable[[], object] | None) -> None:
        if delete_callback:
            self._removers[version] = delete_callback
        min_retained_version = self.folder.numbered("snapshot")[
            -1 - self.kept_snapshots :
        ][0]
        for expired_version in [v for v in self._removers if v < min_retained_version]:
            self._removers.pop(expired_version)()


@dataclass(frozen=True)
class DailyTable:
    """A history table with one ``KeyedTable`` per day partition, so a step reads and compacts only affected days.

    Attributes:
        seconds: A SQL expression for a row's time in epoch seconds. Rows with the same key must have the same time.
    """

    folder: Folder
    schema: str
    key: tuple[str, ...]
    seconds: str
    max_changes: int = 20
    _days: dict[int, KeyedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the distinct day partition numbers in ``df``."""
        return [day for (day,) in df.select(self._day_number()).distinct().collect()]

    def read(
        self, before: int | None = None, days: Iterable[int] | None = None
    ) -> DataFrame:
        """Read all or selected day partitions, in their current state or their state before the given version."""
        days = self.folder.numbered("day") if days is None else days
        return _merge_snapshots(self, [self._day(day).parts(before) for day in days])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must be cached and have unique keys. Retrying a version completes a partial write."""
        paths_by_day = {
            day: self._day(day).parts(before=version) for day in self.days_of(df)
        }
        if to_compact := [
            paths for paths in paths_by_day.values() if len(paths) > self.max_changes
        ]:
            df = apply_upserts(_merge_snapshots(self, to_compact), df, self.key)
        with ExitStack() as cleanup:
            staging_folder = self.folder.temporary_child("_draft", until=cleanup)
            with_day_df = df.select(
                *column_names(self.schema), self._day_number().alias("day")
            )
            table_writer(with_day_df).partitionBy("day").mode("append").parquet(
                staging_folder.path
            )
            for day, paths in paths_by_day.items():
                self._day(day).adopt(
                    staging_folder / f"day={day}",
                    version,
                    whole=not paths or paths in to_compact,
                )

    def _day_number(self) -> Column:
        return expr(f"pmod(({self.seconds}) div {DAY}, {_DAY_CYCLE})")

    def _day(self, day: int) -> KeyedTable:
        table = KeyedTable(
            self.folder / f"day={day}",
            self.schema,
            self.key,
            self.max_changes,
            kept_snapshots=1,
        )
        return self._days.setdefault(day, table)


def _merge_snapshots(
    table: KeyedTable | DailyTable, path_groups: list[list[str]]
) -> DataFrame:
    """Read and merge path groups, each a snapshot followed by its change sets. Groups must have disjoint keys."""
    spark = table.folder.spark
    columns = column_names(table.schema)
    snapshot_paths = [paths[0] for paths in path_groups if paths]
    change_paths = [path for paths in path_groups for path in paths[1:]]
    if not snapshot_paths:
        return empty_dataframe(spark, table.schema)
    base_df = spark.read.schema(table.schema).parquet(*snapshot_paths)
    if not change_paths:
        return base_df
    reader = spark.read.schema(f"{table.schema}, changes bigint").option(
        "basePath", table.folder.path
    )
    changes_df = reader.parquet(*change_paths)
    if any(len(paths) > 2 for paths in path_groups):
        latest_values = [
            max_by(name, "changes").alias(name)
            for name in columns
            if name not in table.key
        ]
        changes_df = changes_df.groupBy(*table.key).agg(
            F.max("changes"), *latest_values
        )
    return apply_upserts(base_df, changes_df.select(*columns), table.key)
