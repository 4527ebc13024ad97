"""Compressed integer sequences that support vectorized lookups without decompression.

Both encodings are stored as little-endian 64-bit words with a size header, so consecutive sequences can be read
from a memory-mapped file by constructing them in order.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tickwarden.llm.arrays import lengths_to_offsets

WORD = np.dtype("<i8")

# Sized so that a search's working arrays fit in the CPU cache.
_KEYS_PER_BATCH = 1 << 14

# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


def _split_into_batches(keys: np.ndarray) -> list[np.ndarray]:
    return np.array_split(keys, len(keys) // _KEYS_PER_BATCH + 1)


class PackedInts:
    """Bit-packed integers with frame-of-reference encoding, using the bit width of ``max - min``."""

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as 64-bit words."""
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        bit_width = (max_value - min_value).bit_length()
        bit_offsets = np.arange(len(values)) * bit_width
        deltas = (values - min_value).astype(np.int64)
        words = np.zeros(len(values) * bit_width // 64 + 2, WORD)
        np.add.at(words, bit_offsets >> 6, deltas << (bit_offsets & 63))
        np.add.at(
            words, (bit_offsets >> 6) + 1, deltas >> 1 >> (63 - (bit_offsets & 63))
        )
        return np.concatenate([[len(words), bit_width, min_value], words]).astype(WORD)

    def __init__(self, buffer: np.ndarray) -> None:
        size, self._width, self._least = buffer[:3].tolist()
        self.rest = buffer[3 + size :]
        self._words = buffer[3 : 3 + size].view("<u8")

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_indices = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = (
            self._words.take(word_indices) >> shift
            | self._words[1:].take(word_indices) << 1 << 63 - shift
        )
        return (bits.view(np.int64) & (1 << self._width) - 1) + self._least


class EliasFano:
    """A non-decreasing integer sequence encoded in about ``2 + log2(max / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i``,
    so each set bit represents a value and each zero bit ends a bucket of values with equal high bits.
    """

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as 64-bit words. The input must be non-empty and non-negative."""
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        num_buckets = (int(values[-1]) >> low_bits) + 1
        unary = np.zeros((num_buckets + len(values)) // 64 * 64 + 64, bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        high = np.packbits(unary, bitorder="little").view(WORD)
        low = PackedInts.encode(values & (1 << low_bits) - 1)
        return np.concatenate([[len(high), low_bits, num_buckets], high, low]).astype(
            WORD
        )

    def __init__(self, buffer: np.ndarray) -> None:
        size, self._low_bits, self._buckets = buffer[:3].tolist()
        self._high = buffer[3 : 3 + size].view(np.uint8)
        self._low = PackedInts(buffer[3 + size :])
        self.rest = self._low.rest

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        def decode_batch(batch: np.ndarray) -> np.ndarray:
            return (
                self._select(batch, self._ones_before, 0x00) - batch
            ) << self._low_bits | self._low[batch]

        return np.concatenate(list(map(decode_batch, _split_into_batches(indices))))

    def successor(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each key, and whether that value is an exact match."""
        batch_results = map(self._successor, _split_into_batches(keys))
        return tuple(map(np.concatenate, zip(*batch_results, strict=True)))

    def _successor(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = np.minimum(keys >> self._low_bits, self._buckets)
        low = keys & (1 << self._low_bits) - 1
        indices = self._bucket_end(np.maximum(bucket - 1, 0)) * (bucket > 0)
        bucket_end = self._bucket_end(bucket)
        # Binary search the low bits within each bucket. Only the few large buckets need the larger steps.
        bucket_sizes = bucket_end - indices
        for step in (
            1 << bit
            for bit in reversed(range(int(bucket_sizes.max(initial=0)).bit_length()))
        ):
            active = np.flatnonzero(bucket_sizes >= step)
            candidates = np.minimum(
                indices.take(active) + step, bucket_end.take(active)
            )
            to_advance = np.flatnonzero(self._low[candidates - 1] < low.take(active))
            indices.put(active.take(to_advance), candidates.take(to_advance))
        return indices, (indices < bucket_end) & (self._low[indices] == low)

    def _bucket_end(self, buckets: np.ndarray) -> np.ndarray:
        return self._select(buckets, self._zeros_before, 0xFF) - buckets

    def _select(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, after applying ``xor_mask``.

        Only the range between the minimum and maximum rank is searched, which is narrow for sorted keys.
        """
        bounds = [ranks.min(), ranks.max()] if len(ranks) else [0, 0]
        start, end = np.searchsorted(prefix_counts, bounds, side="right")
        byte_indices = np.searchsorted(
            prefix_counts[start:end], ranks, side="right"
        ) + (start - 1)
        bits = (self._high.take(byte_indices) ^ xor_mask).astype(np.int64)
        return 8 * byte_indices + _SET_BITS.take(
            8 * bits + ranks - prefix_counts.take(byte_indices)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(~self._high))
