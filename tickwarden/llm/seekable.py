"""Reader and writer for token id files in the Zstandard seekable format.

    frame of document 1 | frame of document 2 | ... | directory | seek table

Each document is an independent frame of little-endian token ids. The trailing seek table stores each frame's sizes
and checksum, so a reader decompresses only the frames it needs. The directory stores the token id width and the
document ids. Both are skippable frames, so ``zstd -d`` decompresses a file to a plain stream of token ids.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tickwarden.llm.arrays import lengths_to_offsets

# Constants and record layouts of the seekable format. The directory may use any other skippable magic number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)

_CHECKSUM = "<I"
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class FrameWriter:
    """Appends documents to ``stream`` using ``id_bytes`` bytes per token id. Call ``finish`` to finalize the file."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.tokens = 0

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DIRECTORY_ENTRY
        )
        directory = bytes([self._id_bytes]) + entries.tobytes()
        payload = struct.pack(_CHECKSUM, _checksum(directory)) + directory
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, payload), b"")
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads individual documents from an open ``file``. Raises ``ValueError`` if any data it reads is corrupt.

    Attributes:
        doc_ids: The document id of each frame.
        starts: The starting token offset of each frame.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._offsets = lengths_to_offsets(self._frames["compressed"])

        payload = self._read_frame(len(self._frames) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        directory = payload[struct.calcsize(_CHECKSUM) :]
        if payload[: struct.calcsize(_CHECKSUM)] != struct.pack(
            _CHECKSUM, _checksum(directory)
        ):
            raise ValueError("the directory of a token file is damaged")
        self._id_bytes = directory[0]
        entries = np.frombuffer(directory, _DIRECTORY_ENTRY, offset=1)
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.starts = lengths_to_offsets(self._frames["decompressed"]) // self._id_bytes

    def ids(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its size and checksum, and return its token ids."""
        try:
            content = self._decompressor.decompress(self._read_frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(
                f"the frame of document {self.doc_ids[frame_index]} is damaged"
            ) from error
        if (len(content), _checksum(content)) != self._frames[frame_index].item()[1:]:
            raise ValueError(
                f"the frame of document {self.doc_ids[frame_index]} is damaged"
            )
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _read_frame(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["compressed"][frame_index]),
            int(self._offsets[frame_index]),
        )

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - struct.calcsize(_FOOTER)
        if footer_offset >= 0:
            num_frames, flags, magic = struct.unpack(
                _FOOTER, self._file.read_at(struct.calcsize(_FOOTER), footer_offset)
            )
            table_offset = footer_offset - num_frames * _SEEK_ENTRY.itemsize
            if (
                (flags, magic) == (_HAS_CHECKSUMS, _FOOTER_MAGIC)
                and num_frames
                and table_offset >= 0
            ):
                frames = np.frombuffer(
                    self._file.read_at(footer_offset - table_offset, table_offset),
                    _SEEK_ENTRY,
                )
                if (
                    frames["compressed"].sum() + struct.calcsize(_SKIPPABLE_HEADER)
                    == table_offset
                ):
                    return frames
        raise ValueError("the seek table of a token file is missing or damaged")
