"""Append-only logs backed by a Parquet folder or a Kafka topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickwarden.sources.folders import Folder, empty_dataframe
from tickwarden.sources.schemas import column_names

# A record's seq is its offset shifted left by this many bits, plus its partition number.
_PARTITION_BITS = 16

_SEGMENT_COL = "segment"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FolderLog:
    """A log stored as immutable, atomically committed ``segment=<n>`` subfolders.

    Any Parquet reader can read the folder, and any Parquet folder with a matching schema can be read as a log.

    Attributes:
        batch_bytes: Soft size limit for a streaming micro-batch, which ends with the segment that reaches it. Files
            outside segments have no guaranteed order, so a folder containing any is streamed without a limit.
    """

    folder: Folder
    schema: str
    batch_bytes: int = 1 << 30

    @property
    def is_keyed(self) -> bool:
        """Whether the log holds keyed JSON records rather than typed rows."""
        return "log_value" in column_names(self.schema)

    def read(self) -> DataFrame:
        """Read the entire log as a batch."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream the log's file paths, oldest first; ``rows_of`` converts each micro-batch to rows."""
        self.folder.create()
        reader = self.folder.spark.readStream.format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        )
        if all(
            name.startswith(f"{_SEGMENT_COL}=") for name in self.folder.visible_names()
        ):
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.load(self.folder.path, recursiveFileLookup=True).select("path")

    def rows_of(self, batch_df: DataFrame) -> DataFrame | None:
        """Read the files in a ``stream`` micro-batch with an inferred schema; return ``None`` if none need reading.

        A segment's files are unordered, so the batch containing its first file by name reads the whole segment.
        """
        spark = self.folder.spark
        paths = []
        first_files = {}
        for (path,) in batch_df.collect():
            parent, _, name = path.rpartition("/")
            if not parent.rpartition("/")[2].startswith(f"{_SEGMENT_COL}="):
                paths.append(path)
                continue
            if parent not in first_files:
                first_files[parent] = min(Folder(spark, parent).visible_names())
            if name == first_files[parent]:
                paths.append(parent)
        return spark.read.parquet(*paths, recursiveFileLookup=True) if paths else None

    def append(self, df: DataFrame, segment: int) -> None:
        """Append ``df`` as the given segment. Idempotent per segment."""
        self.folder.publish(
            segment_name(segment), df.select(*column_names(self.schema))
        )

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not yet in the log, so that reruns add no duplicates."""
        segments = self.folder.numbered(_SEGMENT_COL)
        if segments:
            df = df.join(
                self.read().select(*key_cols), list(key_cols), "left_anti"
            ).orderBy(*key_cols)
        self.append(df, max(segments, default=-1) + 1)


def segment_name(segment: int) -> str:
    """Return a segment's subfolder name, zero-padded so that names sort in numeric order from -1 upward."""
    return f"{_SEGMENT_COL}={segment:010d}"


@dataclass(frozen=True)
class TopicLog:
    """A log of keyed records in a Kafka topic, with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    is_keyed = True

    @property
    def source_options(self) -> dict[str, str]:
        """Kafka source options for reading from the earliest offset in batches of bounded size."""
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        return {
            **base_options,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": "20000000",
            **self.options,
        }

    @property
    def sink_options(self) -> dict[str, str]:
        """Kafka sink options for writes acknowledged by all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read the topic's current contents as a batch."""
        return self.rows_of(
            self.spark.read.format("kafka").options(**self.source_options).load()
        )

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offset; ``rows_of`` converts each micro-batch to rows."""
        return (
            self.spark.readStream.format("kafka").options(**self.source_options).load()
        )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Convert Kafka records to log rows, deduplicating within the batch."""
        return from_kafka(batch_df).dropDuplicates(["source", "seq", "log_key"])

    def append(self, df: DataFrame, segment: int) -> None:
        """Write ``df`` to the topic with the segment number as a header. Retrying a segment sends it again."""
        to_kafka(df, segment).write.format("kafka").options(**self.sink_options).save()

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not yet in the topic, so that reruns add no duplicates."""
        self.append(
            df.join(self.read().select(*key_cols), list(key_cols), "left_anti"),
            segment=0,
        )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to log rows.

    Metadata that ``to_kafka`` wrote to the headers is restored. A record from another producer gets its partition as
    ``shard``, its timestamp as ``received_at``, and a unique ``seq`` that increases within the partition.
    """

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    fallback_seq = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records_df.select(
        coalesce(get_header("seq").try_cast("bigint"), fallback_seq).alias("seq"),
        coalesce(get_header("shard").try_cast("int"), "partition").alias("shard"),
        col("key").alias("log_key"),
        col("value").alias("log_value"),
        coalesce(
            timestamp_micros(get_header("received_at").try_cast("bigint")), "timestamp"
        ).alias("received_at"),
        get_header("source").alias("source"),
    )


def to_kafka(records_df: DataFrame, segment: int) -> DataFrame:
    """Convert keyed records to Kafka sink rows, with metadata columns as headers.

    Kafka preserves per-key order only within a single producer, so all records for a key go to the same task.
    """
    metadata = {name: col(name) for name in ("seq", "shard", "source")} | {
        "received_at": unix_micros("received_at")
    }
    headers = {_SEGMENT_COL: lit(segment)} | {
        name: value for name, value in metadata.items() if name in records_df.columns
    }
    header_structs = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    ]
    sorted_df = records_df.repartition("log_key").sortWithinPartitions("seq")
    return sorted_df.select(
        col("log_key").alias("key"),
        col("log_value").alias("value"),
        array(*header_structs).alias("headers"),
    )


Log = FolderLog | TopicLog


def open_log(spark: SparkSession, location: str, schema: str) -> Log:
    """Open ``kafka://host:port[,host:port]/topic[?option=value]`` as a topic, and any other location as a folder."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderLog(Folder(spark, location), schema)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"a topic is written kafka://host:port/name, got {location!r}")
    if "log_value" not in column_names(schema):
        raise ValueError(
            f"{location} is a topic, which holds keyed records; typed rows need a folder"
        )
    return TopicLog(spark, url.netloc, topic, dict(parse_qsl(url.query)))


def enforce_schema(schema: str, df: DataFrame) -> DataFrame:
    """Select and cast the columns in ``schema``. Raise on missing columns, which Parquet would read as nulls."""
    if missing_cols := [
        name for name in column_names(schema) if name not in df.columns
    ]:
        raise ValueError(
            f"the input lacks {', '.join(missing_cols)}; it has {', '.join(df.columns)}"
        )
    return df.select(
        *[col(name).cast(dtype) for name, dtype in map(str.split, schema.split(","))]
    )
