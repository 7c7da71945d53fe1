"""Compressed integer sequences with vectorised, in-place random access.

Each sequence is a view over one array of 64-bit words, which may be backed by a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from wayline.llm.blocks import lengths_to_offsets

# Lookup table of bit positions for each byte value, with the set bits listed first.
_SET_BIT_POSITIONS = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable")
    .astype(np.uint8)
    .ravel()
)
_MAX_UNALIGNED_BITS = 56
# One random access costs about as much as bulk-decoding this many values.
_DECODED_VALUES_PER_READ = 10


class PackedInts:
    """Integers bit-packed to the width their range needs. The first two words store the width and base value."""

    def __init__(self, words: np.ndarray) -> None:
        self._width, self._lowest = words[:2].view(np.int64).tolist()
        # Overlapping 8-byte windows, one per byte offset, so that a single read covers a whole value.
        self._windows = np.ndarray(
            words[2:].nbytes - 7, np.int64, words[2:], strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Bit-pack an array of 64-bit integers into words."""
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        width = width if width <= _MAX_UNALIGNED_BITS else 64
        bit_offsets = np.arange(len(values)) * width
        deltas = (values - base).view(np.uint64)
        word_index = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(bits, word_index, deltas << shift)
        np.add.at(bits, word_index + 1, deltas >> 1 >> (63 - shift))
        return np.concatenate([np.array([width, base]).view(np.uint64), bits])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        bits = self._windows[bit_offsets >> 3] >> (bit_offsets & 7)
        return (bits & (1 << min(self._width, 63)) - 1) + self._lowest


class EliasFano:
    """A non-decreasing sequence of ``n`` integers below ``u`` in about ``2 + log2(u / n)`` bits each (Vigna, 2013).

    The low bits of each value are bit-packed. The high bits identify a bucket: a bit vector has a 0 at the start of
    each bucket and a 1 for each value in it.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._size, self._low_bits, self._buckets, num_high_words = words[:4].tolist()
        self._highs = words[4 : 4 + num_high_words]
        self._lows = PackedInts(words[4 + num_high_words :])
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(num_high_words + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing array of non-negative 64-bit integers into words."""
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> low_bits) + 1
        is_value = np.zeros(64 * ((len(values) + num_buckets + 2) // 64 + 1), bool)
        is_value[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(is_value, bitorder="little").view(np.uint64)
        header = np.array([len(values), low_bits, num_buckets, len(highs)], np.uint64)
        return np.concatenate(
            [header, highs, PackedInts.encode(values & (1 << low_bits) - 1)]
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bucket = self._select(indices, ones=True) - indices - 1
        return bucket << self._low_bits | self._lows[indices]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        bucket = np.minimum(values >> self._low_bits, self._buckets)
        low = values & (1 << self._low_bits) - 1
        indices, bucket_end = (
            self._select(rank, ones=False) - rank for rank in (bucket, bucket + 1)
        )
        pending = np.flatnonzero(indices < bucket_end)
        start = indices[pending]
        stop = bucket_end[pending]
        target = low[pending]
        while len(pending):
            middle = (start + stop) >> 1
            is_before = self._lows[middle] < target
            start = np.where(is_before, middle + 1, start)
            stop = np.where(is_before, stop, middle)
            indices[pending] = start
            active = np.flatnonzero(start < stop)
            pending = pending[active]
            start = start[active]
            stop = stop[active]
            target = target[active]
        return indices, (indices < bucket_end) & (self._lows[indices] == low)

    def decoded(self) -> DecodedSequence:
        """Decode all values in one pass, which is much cheaper than looking each one up."""
        indices = np.arange(self._size)
        ones = np.flatnonzero(
            np.unpackbits(self._highs.view(np.uint8), bitorder="little").view(bool)
        )
        return DecodedSequence(
            ones - indices - 1 << self._low_bits | self._lows[indices]
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit vector positions of the 1s with the given ranks, or of the 0s if ``ones`` is false."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._highs[word_index] if ones else ~self._highs[word_index]
        rank = (ranks - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & (1 << width) - 1)
            is_upper = (rank >= lower_count).view(np.uint8)
            rank -= lower_count * is_upper
            bit_offset += width * is_upper
            bits >>= width * is_upper
        return 64 * word_index + (
            bit_offset + _SET_BIT_POSITIONS[8 * (bits & 255).view(np.int64) + rank]
        )


class DecodedSequence:
    """An ``EliasFano`` sequence decoded into memory, with the same lookup interface."""

    def __init__(self, values: np.ndarray) -> None:
        # Append a sentinel so that a successor lookup past the last element never reports a match.
        self._values = np.append(values, -1)

    def __len__(self) -> int:
        return len(self._values) - 1

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._values[indices]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        indices = np.searchsorted(self._values[:-1], values)
        return indices, self._values[indices] == values


def open_sequence(words: np.ndarray, num_reads: int) -> EliasFano | DecodedSequence:
    """Open an encoded sequence, decoding it eagerly if that is cheaper than ``num_reads`` in-place lookups."""
    sequence = EliasFano(words)
    return (
        sequence.decoded()
        if num_reads * _DECODED_VALUES_PER_READ > len(sequence)
        else sequence
    )
