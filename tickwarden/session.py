"""Session defaults, per-action settings, and concurrent execution of independent actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch rebuilds the same plans. These two settings reduce the overhead: the generated classes
    # overflow the default codegen cache, and capturing each column's Python call site takes several JVM calls.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SubmitTask = Callable[..., None]


def build_session(
    app_name: str = "tickwarden", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results never depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the settings of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if defaults.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the logical plan of ``df`` to another session of the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[SubmitTask]:
    """Yield a function ``submit(action, *args)`` that runs Spark actions concurrently in a thread pool.

    This lets small writes use the task slots that large ones leave idle. On exit, the block waits for all actions
    and raises the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable[..., object], *args: object) -> None:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action), *args
                )
            )

        yield submit
    for future in futures:
        future.result()
