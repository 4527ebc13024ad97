"""Storage for a tokenized corpus in seekable Zstandard files, sorted by ascending ``doc_id``.

Tasks write the files and Spark commits a Parquet manifest listing them. Readers only open files in the manifest, so
they never see orphan files from failed or retried tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tickwarden.llm.arrays import run_starts
from tickwarden.llm.columns import sanitized_text
from tickwarden.llm.files import new_file, open_file
from tickwarden.llm.seekable import FrameReader, FrameWriter
from tickwarden.llm.sharing import share
from tickwarden.llm.tokenizing import ID_TYPE, Encoder
from tickwarden.sources.folders import Folder
from tickwarden.sources.sizing import SHUFFLE_PARTITIONS_SETTING

_MANIFEST_SCHEMA = "file string, part long, start_in_part long, tokens long, first_doc_id long, last_doc_id long"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token files in ``folder``, which must be accessible to PyArrow on every executor."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        *,
        file_tokens: int = 1 << 26,
        level: int = 1,
    ) -> None:
        """Tokenize ``docs`` into files of about ``file_tokens`` tokens, at Zstandard compression ``level``.

        All rows are written, including duplicates. Null or empty text is encoded as just the end token. Rows are
        sorted by ``doc_id`` (nulls first), then by text. Other columns are ignored. Token ids use two bytes if the
        vocabulary fits, otherwise four. Raises ``FileExistsError`` if the folder already has a committed store.
        """
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder.path} already holds a token store")
        self.folder.create()
        uri = self.folder.uri
        id_bytes = 2 if encoder.id_limit <= 1 << 16 else 4
        shared_encoder = share(docs.sparkSession, encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            documents = _encode_documents(batches, shared_encoder.value)
            for file_index, first_document in zip(count(), documents):
                file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:8]}.zst"
                with new_file(f"{uri}/{file_name}") as stream:
                    writer = FrameWriter(stream, id_bytes, level)
                    writer.append(*first_document)
                    while writer.tokens < file_tokens and (
                        document := next(documents, None)
                    ):
                        writer.append(*document)
                    writer.finish()
                yield _manifest_row(file_name, partition_id, offset, writer)
                offset += writer.tokens

        sort_cols = ["doc_id", "text"]
        texts = docs.select(
            docs["doc_id"].cast("long").alias("doc_id"), sanitized_text().alias("text")
        )
        partitioned = texts.repartitionByRange("doc_id").sortWithinPartitions(
            *sort_cols
        )
        self.folder.publish(
            "manifest", partitioned.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )

    def files(self) -> DataFrame:
        """List each ``file`` with its ``tokens``, ``first_doc_id``, ``last_doc_id`` and global offset ``start``."""
        manifest = self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.folder / "manifest").path
        )
        # The unpartitioned window sees only one row per write task, regardless of corpus size.
        totals = manifest.groupBy("part").agg(F.sum("tokens").alias("tokens"))
        offsets = totals.select(
            "part",
            (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias(
                "start"
            ),
        )
        with_offsets = manifest.join(broadcast(offsets), "part").withColumn(
            "start", expr("start + start_in_part")
        )
        return with_offsets.drop("part", "start_in_part")

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read all documents, or only the frames for ``doc_ids`` if given.

        Returns:
            ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, and ``ids`` as
            little-endian unsigned 32-bit integers. A frame checksum mismatch fails the job.
        """
        uri, files = self.folder.uri, self.files()
        requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                if requested_ids is None or _may_contain(entry, requested_ids):
                    with open_file(f"{uri}/{entry['file']}") as stream:
                        yield from _read_documents(
                            FrameReader(stream), entry["start"], requested_ids
                        )

        num_partitions = int(self.folder.spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        return files.repartition(num_partitions).mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids binary"
        )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for span, encoded in encoder.encode(batch["text"]):
            for doc_id, ids in zip(
                batch["doc_id"][span].to_pylist(), encoded.to_pylist(), strict=True
            ):
                yield doc_id, np.frombuffer(ids, ID_TYPE)


def _manifest_row(
    file_name: str, partition_id: int, offset: int, writer: FrameWriter
) -> pa.RecordBatch:
    fields = {
        "part": partition_id,
        "start_in_part": offset,
        "tokens": writer.tokens,
        "first_doc_id": writer.doc_ids[0],
        "last_doc_id": writer.doc_ids[-1],
    }
    return pa.record_batch(
        {
            "file": [file_name],
            **{key: pa.array([value], pa.int64()) for key, value in fields.items()},
        }
    )


def _may_contain(entry: dict, requested_ids: np.ndarray) -> bool:
    """Return whether any of the sorted ``requested_ids`` falls within a manifest entry's ``doc_id`` range."""
    if entry["last_doc_id"] is None:
        return False
    lower_bound = (
        0
        if entry["first_doc_id"] is None
        else np.searchsorted(requested_ids, entry["first_doc_id"])
    )
    return lower_bound < np.searchsorted(
        requested_ids, entry["last_doc_id"], side="right"
    )


def _read_documents(
    reader: FrameReader, offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    selected = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        selected = selected[
            pc.is_in(reader.doc_ids, pa.array(requested_ids)).to_numpy(
                zero_copy_only=False
            )
        ]
    for frames in np.split(
        selected, run_starts(reader.starts[selected] // _TOKENS_PER_BATCH)
    )[1:]:
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(frames),
                "start": offset + reader.starts[frames],
                "n_tokens": reader.starts[frames + 1] - reader.starts[frames],
                "ids": [
                    reader.ids(frame).astype(ID_TYPE).tobytes() for frame in frames
                ],
            }
        )
