"""NumPy operations on a size-bounded block of points, for use inside Spark tasks.

Point and center arrays have shape ``(dimensions, n)``. A block is a point array with an extra row of weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_DISTANCES_IN_CACHE = 32_768
# Above this many centers, pruning candidates per tile of points is worth the cost of sorting.
_FEW_CENTERS, _PLACES_PER_TILE = 64, 400
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(points: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table of coordinates and weights into a binary block."""
    return np.array(
        [column.to_numpy() for column in points.columns], dtype=float
    ).tobytes()


def unpack(packed: pa.BinaryScalar, dimensions: int) -> np.ndarray:
    """Deserialize a block written by ``pack``."""
    return np.frombuffer(packed.as_buffer()).reshape(dimensions + 1, -1)


def nearest_center_indices(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center by squared distance, breaking ties by lowest index."""
    if centers.shape[1] <= _FEW_CENTERS or points.shape[1] <= _PLACES_PER_TILE:
        return _nearest_brute_force(points, centers)
    labels = np.empty(points.shape[1], dtype=np.intp)
    for tile in _split_into_tiles(points):
        tile_points = points.take(tile, axis=1)
        candidates = _candidate_centers(tile_points, centers)
        labels[tile] = candidates[
            _nearest_brute_force(tile_points, centers[:, candidates])
        ]
    return labels


def cluster_sums(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return one column per cluster: total weight, then weighted sums of squared distances and per-axis offsets."""
    points, weights = block[:-1], block[-1]
    labels = nearest_center_indices(points, centers)
    offsets = points - centers.take(labels, axis=1)
    terms = (1, np.square(offsets).sum(axis=0), *offsets)
    return np.array(
        [np.bincount(labels, weights * term, centers.shape[1]) for term in terms]
    )


def race(
    block: np.ndarray, chosen: np.ndarray, winners: int, seed: tuple[int, int]
) -> np.ndarray:
    """Sample up to ``winners`` points by weight times squared distance to the nearest ``chosen`` center, if any.

    The result has a row of exponential sampling keys followed by the coordinates. Taking the smallest keys across
    all blocks gives a weighted sample without replacement. Randomness comes from a seeded hash of the coordinates,
    so the sample does not depend on how points are partitioned into blocks.
    """
    points, rates = block[:-1], block[-1]
    if chosen.size:
        offsets = points - chosen.take(nearest_center_indices(points, chosen), axis=1)
        is_new = offsets.any(axis=0)
        points = points.compress(is_new, axis=1)
        rates = (rates * np.square(offsets).sum(axis=0).clip(1e-200))[is_new]
    hashes = np.random.SeedSequence(seed).generate_state(1, np.uint64)
    for coordinate in (*points.view(np.uint64), 0, 0):
        hashes = (hashes ^ hashes >> 32 ^ coordinate) * _FIBONACCI_MULTIPLIER
    sampling_keys = -np.log(((hashes >> 11) + 1) / 2.0**53) / rates
    return np.vstack([sampling_keys, points])[:, np.argsort(sampling_keys)[:winners]]


def init_kmeans_plus_plus(block: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Select ``k`` initial centers from a block of distinct points, or all points if there are at most ``k``.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007): each center is the best of a few distance-weighted samples.
    """
    block = block.take(np.lexsort(block[:-1]), axis=1)
    points = block[:-1]
    weights = block[-1]
    rng = np.random.default_rng(seed)
    if len(weights) <= k:
        return points
    center_indices = []
    min_sq_dists = np.full(len(weights), 1e100)
    for _ in range(k):
        cum_weights = np.cumsum(weights * min_sq_dists)
        candidates = cum_weights.searchsorted(
            rng.random(2 + int(math.log(k))) * cum_weights[-1], side="right"
        )
        sq_dists = sum(
            np.square(axis - axis[candidates, None]) for axis in points
        ).clip(1e-100, min_sq_dists)
        best = (sq_dists * weights).sum(axis=1).argmin()
        center_indices.append(candidates[best])
        min_sq_dists = sq_dists[best]
        min_sq_dists[candidates[best]] = 0
    return points[:, center_indices]


def _nearest_brute_force(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    centers = np.ascontiguousarray(centers)
    labels = np.empty(points.shape[1], dtype=np.intp)
    batch_size = max(1, _DISTANCES_IN_CACHE // centers.shape[1])
    for start in range(0, len(labels), batch_size):
        sq_diffs = points[:, start : start + batch_size, None] - centers[:, None]
        sq_diffs *= sq_diffs
        labels[start : start + batch_size] = sum(sq_diffs[1:], sq_diffs[0]).argmin(
            axis=1
        )
    return labels


def _split_into_tiles(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield point indices in evenly sized spatial tiles, splitting by the first coordinate and then the last."""
    num_splits = math.ceil(math.sqrt(points.shape[1] / _PLACES_PER_TILE))
    for strip in np.array_split(points[0].argsort(), num_splits):
        yield from np.array_split(strip[points[-1, strip].argsort()], num_splits)


def _candidate_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the indices of the centers that could be nearest to any of the points.

    A center is pruned only if its minimum distance to the points' bounding box exceeds another center's maximum.
    """
    low = points.min(axis=1, keepdims=True) - centers
    high = points.max(axis=1, keepdims=True) - centers
    min_sq_dists = np.square(np.maximum(np.maximum(low, -high), 0)).sum(axis=0)
    max_sq_dists = np.square(np.maximum(-low, high)).sum(axis=0)
    return np.flatnonzero(min_sq_dists <= max_sq_dists.min())
