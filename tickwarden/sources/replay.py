"""Replay a stored table to an incremental job in ordered batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from tickwarden.session import side_by_side
from tickwarden.sources.logs import FolderLog, segment_name
from tickwarden.sources.scratch import create_scratch_folder
from tickwarden.sources.sizing import create_sized_session


def split_into_loads(df: DataFrame, order_col: Column, parts: int) -> list[DataFrame]:
    """Split ``df`` into ``parts`` similarly sized, consecutive ranges of a numeric, non-null ``order_col``."""
    quantiles = [part / parts for part in range(1, parts)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100 * parts)).first()[0]
        if quantiles
        else None
    )
    batches, remaining_df = [], df
    for boundary in boundaries or []:
        batches.append(remaining_df.filter(order_col <= boundary))
        remaining_df = df.filter(order_col > boundary)
    return [*batches, remaining_df]


def replay_as_log(df: DataFrame, order_col: Column, parts: int) -> Iterator[FolderLog]:
    """Copy ``df`` into a scratch log one range of ``order_col`` at a time, yielding the log after each.

    A table's files are unordered, so they cannot be streamed directly.
    """
    scratch_folder = create_scratch_folder(create_sized_session(df), "replay")
    staging_folder = scratch_folder / "waiting"
    log = FolderLog(scratch_folder / "log", df.schema.toDDL())
    segments = {
        segment_name(index): batch_df
        for index, batch_df in enumerate(split_into_loads(df, order_col, parts))
    }
    with side_by_side(df.sparkSession) as submit:
        for name, batch_df in segments.items():
            submit(staging_folder.publish, name, batch_df)
    log.folder.create()
    for name in segments:
        log.folder.adopt(name, staging_folder / name)
        yield log
