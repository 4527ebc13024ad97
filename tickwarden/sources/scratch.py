"""Working space under the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwarden.session import bind_to_session, clone_session
from tickwarden.sources.folders import Folder, table_writer

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark sorts a task's output unless the writer limit exceeds the files it needs; a boolean partition column needs two.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        Folder(spark, tempfile.gettempdir()).temporary_child("tickwarden").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` or else the application exits."""
    return Folder(spark, _checkpoint_root(spark)).temporary_child(
        prefix, until=_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so that they do not accumulate during a long run."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(
    df: DataFrame,
    *,
    into: Folder | None = None,
    apart_by: str | None = None,
    dictionaries: bool = True,
    release_shuffles: bool = False,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    The table survives executor loss and truncates the lineage. Later steps benefit from column pruning and
    predicate pushdown, and Spark knows the table's actual size when deciding whether to broadcast it.

    Args:
        into: A new folder to use instead, for a table that must outlive the current ``scratch_scope``.
        apart_by: A boolean column to partition by, enabling partition pruning. It must be the last column.
        dictionaries: Whether to enable Parquet dictionary encoding, which is wasted work for hashes.
        release_shuffles: Delete this step's shuffle files immediately rather than at a later garbage collection,
            so that a job only needs enough disk for its largest step.
        settings: Session settings for this step only.
    """
    spark = df.sparkSession
    output_folder = into or create_scratch_folder(spark, "table")
    settings = {
        **(_SHUFFLE_CLEANUP_SETTINGS if release_shuffles else {}),
        **(settings or {}),
    }
    if apart_by:
        settings |= _UNSORTED_WRITE_SETTINGS
    output_df = bind_to_session(clone_session(spark, settings), df) if settings else df
    writer = table_writer(output_df).option("parquet.enable.dictionary", dictionaries)
    writer.mode("append").parquet(output_folder.path, partitionBy=apart_by)
    return spark.read.schema(df.schema).parquet(output_folder.path)


class IterationStore:
    """Scratch tables for an iterative algorithm. Each table is deleted as soon as the next is stored."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_scratch_folder(spark, "iterates")
        self._release = ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The DataFrame returned by the previous call can no longer be read afterwards."""
        cleanup = ExitStack()
        materialized_df = materialize(
            df, into=self._folder.temporary_child("step", until=cleanup)
        )
        self._release.close()
        self._release = cleanup
        return materialized_df
