"""Folders on the cluster's shared file system."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# JSON records are repetitive text, which Zstandard compresses much better than Snappy even at its fastest level.
_PUBLISH_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system with atomic renames, which Spark checkpoints also require."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def temporary_child(self, prefix: str, until: ExitStack | None = None) -> Folder:
        """Create a uniquely named subfolder, deleted when ``until`` closes or, by default, on application exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = child._locate()
        file_system.mkdirs(path)
        if until is None:
            file_system.deleteOnExit(path)
        else:
            until.callback(file_system.delete, path, True)
        return child

    def visible_names(self) -> list[str]:
        """List the names in the folder, excluding the hidden entries that Spark's readers ignore."""
        file_system, path = self._locate()
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return [name for name in names if not name.startswith(("_", "."))]

    def numbered(self, prefix: str) -> list[int]:
        """List the numbers of the subfolders named ``<prefix>=<number>``, in ascending order."""
        file_system, pattern = (self / f"{prefix}=*")._locate()
        statuses = file_system.globStatus(pattern) or []
        return sorted(
            int(status.getPath().getName().partition("=")[2]) for status in statuses
        )

    def claim(self, settings: str) -> None:
        """Record a checksum of the job's settings, raising ``ValueError`` if an earlier run used different ones."""
        checksum = zlib.crc32(settings.encode())
        if self.numbered("_settings") not in ([], [checksum]):
            raise ValueError(
                f"{self.path} was written with other settings than {settings!r}; use a new folder"
            )
        (self / f"_settings={checksum}").create()

    def adopt(self, name: str, source: Folder) -> Callable[[], object]:
        """Move ``source``, written by this run, to the new subfolder ``name`` and return a callback to delete it."""
        file_system, target = (self / name)._locate()
        if file_system.exists(target) or not file_system.rename(
            source._locate()[1], target
        ):
            raise OSError(f"could not move {source.path} to {target.toString()}")
        return partial(file_system.delete, target, True)

    def publish(self, name: str, df: DataFrame) -> Callable[[], object] | None:
        """Write ``df`` as Parquet to the subfolder ``name``, unless it already exists.

        The data is written to a hidden staging folder and then renamed. The commit is atomic, a failed
        attempt is safe to retry, and nothing is ever overwritten.

        Returns:
            A callback that deletes the subfolder if this call created it, otherwise ``None``.
        """
        if (self / name).exists():
            return None
        staging_folder = self / f"_draft-{uuid.uuid4().hex}"
        table_writer(df).options(**_PUBLISH_OPTIONS).parquet(staging_folder.path)
        return self.adopt(name, staging_folder)


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for high-cardinality offsets, times and prices."""
    high_cardinality_cols = [
        name for name, dtype in df.dtypes if dtype in ("bigint", "double", "timestamp")
    ]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols}
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(1)
        .filter(lit(False))
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in fields])
    )
