"""Partition sizing for cases that adaptive query execution (AQE) does not handle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tickwarden.session import clone_session

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

TASK_ROWS_SETTING = "spark.tickwarden.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

_TRIVIAL_BYTES = 256 << 10
_BYTES_PER_TASK = 16 << 20


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without reading any data. For a table, this is the total file size."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts and aggregations."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or None if Spark's default is sufficient."""
    num_tasks = math.ceil(row_count / get_rows_per_task(spark))
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    return num_tasks if num_tasks > default_tasks else None


def bounded_shuffle(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into bounded partitions, for a step that holds ``row_count`` rows across all tasks.

    AQE never adds partitions, and coalesces them based on their compressed size. It cannot account for rows that
    are later exploded and sorted several times.
    """
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_for_parsing(raw_df: DataFrame) -> DataFrame:
    """Repartition a medium-sized input by ``seq`` so that parsing uses all cores.

    Parsing costs far more than reading, and a few megabytes of Parquet may be a single row group, and so a single
    task. An input with at least one file per core, as is typical of a job's own log, is not repartitioned.
    """
    cores = raw_df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = _TRIVIAL_BYTES < estimate_bytes(raw_df) < cores * _BYTES_PER_TASK
    return (
        raw_df.repartition(cores, "seq")
        if is_medium_sized and len(raw_df.inputFiles()) < cores
        else raw_df
    )


def create_sized_session(df: DataFrame) -> SparkSession:
    """Return a session for streaming ``df``, with shuffle partitions capped by input size and parallelism.

    Cached DataFrames are never coalesced, and each of their partitions adds output files to every batch.
    """
    spark = df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_bytes(df) // _BYTES_PER_TASK
    )
    if int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) <= max_partitions:
        return spark
    return clone_session(spark, {SHUFFLE_PARTITIONS_SETTING: str(max_partitions)})
