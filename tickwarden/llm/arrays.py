"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Config for stages that send full texts to Python. The JVM and Python both buffer several batches and retain that memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def split_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices of about ``max_bytes``. Only the last text in a slice can cross the limit."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize non-negative ``values`` into sorted unique values and inverse indices."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(values << index_bits | np.arange(len(values)))
    starts = run_starts(packed >> index_bits)
    inverse = np.empty_like(values)
    inverse[packed & (1 << index_bits) - 1] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(values))
    )
    return packed[starts] >> index_bits, inverse


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def rows_of(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of a numeric list array as NumPy views."""
    values = lists.values.to_numpy(zero_copy_only=False)
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per non-root node, pointing to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


class IntCodec:
    """Compresses non-negative integer arrays one byte plane at a time, for storage and shuffles."""

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        """Compress ``values`` to bytes."""
        num_planes = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
        stream = self._compressor.compressobj(size=num_planes * len(values))
        chunks = [bytes([num_planes])]
        for plane in values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:num_planes]:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*chunks, stream.flush()])

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decompress the output of ``pack`` back into the original values."""
        planes = np.frombuffer(
            self._decompressor.decompress(packed[1:]), np.uint8
        ).reshape(packed[0], -1)
        return sum(
            plane.astype(np.int64) << 8 * index for index, plane in enumerate(planes)
        )
