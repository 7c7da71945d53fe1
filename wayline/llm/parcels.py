"""Serialize integer arrays into compressed binary payloads to reduce shuffle size to a few bytes per entry."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wayline.llm.blocks import lengths_to_offsets

_OVERFLOW_SENTINEL = 2**32 - 1
# Row count, column count and number of overflow values.
_HEADER = struct.Struct("3q")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(table: np.ndarray) -> bytes:
    """Compress a 2D int64 array whose values are mostly small and non-negative.

    Each row is split into byte planes, and values that overflow 32 bits are stored separately.
    """
    return _pack_runs(table, np.arange(table.shape[1]), [0, table.shape[1]])[0]


def unpack(*payloads: bytes) -> np.ndarray:
    """Decompress payloads and concatenate them column-wise. A single upcast keeps per-payload overhead low."""
    codec = pa.Codec("zstd")
    chunks = []
    overflow_buffers = []
    for payload in payloads:
        n_rows, n_cols, n_overflow = _HEADER.unpack_from(payload)
        start = _HEADER.size + 8 * n_overflow
        overflow_buffers.append(payload[_HEADER.size : start])
        chunks.append(
            np.ndarray(
                (n_rows, 4, n_cols),
                np.uint8,
                codec.decompress(payload[start:], 4 * n_rows * n_cols),
            )
        )
    planes = np.concatenate(chunks, axis=2)
    values_u32 = np.stack(list(planes.swapaxes(0, 1)), axis=-1).view(np.uint32)[..., 0]
    table = values_u32.astype(np.int64)
    table[_overflow_indices(values_u32)] = np.frombuffer(
        b"".join(overflow_buffers), np.int64
    )
    return table


def count_entries(payload: bytes) -> int:
    """Return the number of columns in a packed array."""
    return _HEADER.unpack_from(payload)[1]


def partition_by_address(
    table: np.ndarray, addresses: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Partition the columns by address, returning the distinct addresses and one payload for each."""
    order = np.argsort(addresses, kind="stable")
    sorted_addresses = addresses[order]
    starts = find_run_starts(sorted_addresses[None])
    return sorted_addresses[starts], _pack_runs(
        table, order, [*starts.tolist(), len(order)]
    )


def sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge duplicate columns of ``keys`` and append a row with their summed counts.

    Columns are grouped by sorting on a hash, so a key may appear more than once after a hash collision.
    """
    hashes = np.zeros(len(counts), np.uint64)
    for row in keys.view(np.uint64):
        hashes += row
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    order = fast_argsort((hashes >> len(counts).bit_length() + 1).view(np.int64))
    sorted_keys = keys.take(order, axis=1)
    starts = find_run_starts(sorted_keys)
    totals = np.diff(lengths_to_offsets(counts[order])[np.append(starts, len(order))])
    return np.vstack([sorted_keys.take(starts, axis=1), totals])


def find_run_starts(table: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal columns."""
    return np.flatnonzero(
        np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))[: table.shape[1]]
    )


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative 64-bit integers, using a plain sort when value and index fit in 64 bits together."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(values)
    sort_keys = values.view(np.uint64) << index_bits
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= (1 << index_bits) - 1
    return sort_keys.view(np.int64)


def _pack_runs(
    table: np.ndarray, order: np.ndarray, bounds: Sequence[int]
) -> list[bytes]:
    """Reorder the columns by ``order`` and pack each run into a payload. Only compression is done per payload."""
    values_u32 = np.minimum(
        table.view(np.uint64), _OVERFLOW_SENTINEL, out=np.empty(table.shape, np.uint32)
    ).take(order, axis=1)
    rows, columns = _overflow_indices(values_u32)
    overflow_bytes = table[rows, order[columns]].tobytes()
    overflow_bounds = np.searchsorted(columns, bounds).tolist()
    codec = pa.Codec("zstd")
    planes = values_u32.view(np.uint8).reshape(*values_u32.shape, 4).transpose(0, 2, 1)
    return [
        _HEADER.pack(len(table), stop - start, overflow_stop - overflow_start)
        + overflow_bytes[8 * overflow_start : 8 * overflow_stop]
        + codec.compress(planes[..., start:stop].ravel(), asbytes=True)
        for (start, stop), (overflow_start, overflow_stop) in zip(
            pairwise(bounds), pairwise(overflow_bounds)
        )
    ]


def _overflow_indices(values_u32: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the overflow values in column-major order."""
    rows, columns = np.divmod(
        np.flatnonzero(values_u32 == _OVERFLOW_SENTINEL), values_u32.shape[1]
    )
    order = np.argsort(columns, kind="stable")
    return rows[order], columns[order]
