"""Exact all-pairs Hamming distance search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each branch partitions its fingerprints into those inside and outside a radius around its vantage point. By the
triangle inequality, a near pair is split only if both points are close to the radius. The outer point is therefore
replicated to the inner side as a query point, which then descends every branch that could contain a match. These
replicas are called guests, while the points that a partition owns are its residents.

The Hamming distance is the sum of the distances in each band of bits, and each branch splits on one band. The lower
bounds from different bands therefore add up, so the maximum distance limits the number of bands in which a guest can
cross a radius. Each guest stores its fingerprint and a bitmask that encodes each band's lower bound in unary.

The top of the tree is built from a sample, and its leaves define the shards. Each task builds its shard's subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayline.execution import ship_library
from wayline.llm.columns import bounded_sample

# Sample SAMPLE_PER_SHARD fingerprints per shard: at most 1/32 of the input, and never more than 16 MB.
MIN_SHARD_SIZE = 1_024
MAX_SHARD_SIZE = 500_000
MAX_SHARDS = 65_536
SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 256
_POINTS_AT_ONCE = 500_000
_GUESTS_PER_COMPARISON = 2_048
_BAND_BITS = 16
_NO_RESIDENTS = np.zeros(0, np.uint64)
_NO_GUESTS = np.zeros((0, 2), np.uint64)
_PAIR_SCHEMA = "src long, dst long"


@dataclass(frozen=True)
class Leaf:
    """Leaf node holding the points assigned to it when the tree was built."""

    number: int
    points: np.ndarray


@dataclass(frozen=True)
class Branch:
    """Internal node. Points within ``radius`` bits of ``vantage`` in the band at ``first_bit`` go to ``inner``."""

    vantage: np.uint64
    first_bit: int
    radius: int
    inner: Branch | Leaf
    outer: Branch | Leaf

    def excess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's band distance minus the radius, which is 0 or less for inner points."""
        return (
            _band_distances(points, self.vantage, self.first_bit).view(np.int8)
            - self.radius
        )

    def admit(
        self, guests: np.ndarray, bounds: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Apply this band's distance lower ``bounds`` for a subtree and return the guests that could still match."""
        bound_masks = (
            guests[:, 1]
            | ((1 << np.maximum(bounds, 0).astype(np.uint64)) - 1) << self.first_bit
        )
        candidates = np.flatnonzero(np.bitwise_count(bound_masks) <= max_distance)
        return np.column_stack([guests[candidates, 0], bound_masks[candidates]])


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return each pair (``src``, ``dst``) of fingerprints within ``max_distance`` bits exactly once.

    The input must be a materialized column of distinct fingerprints. ``shard_size`` affects only how the work is
    partitioned. By default it is chosen to keep every core busy.
    """
    return _search_pairs(fingerprints, max_distance, shard_size, lambda pairs: pairs)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as ``find_near_pairs``, but sparse even where pairs are dense."""
    return _search_pairs(fingerprints, max_distance, shard_size, _to_star_edges)


def build_vp_tree(
    points: np.ndarray, leaf_size: int, leaf_ids: Iterator[int], first_bit: int = 0
) -> Branch | Leaf:
    """Build a vantage-point tree over distinct points, numbering its leaves from ``leaf_ids``.

    Each path cycles through the bands, skipping any band in which all its points are equal.
    """
    if len(points) <= leaf_size:
        return Leaf(next(leaf_ids), points)
    vantage = points[len(points) // 2]
    for first_bit in [(first_bit + offset) % 64 for offset in range(0, 64, _BAND_BITS)]:
        if (distances := _band_distances(points, vantage, first_bit)).any():
            break
    cumulative_counts = np.bincount(distances).cumsum()[:-1]
    radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
    sides = (points[distances <= radius], points[distances > radius])
    inner, outer = (
        build_vp_tree(side, leaf_size, leaf_ids, first_bit + _BAND_BITS)
        for side in sides
    )
    return Branch(vantage, first_bit, radius, inner, outer)


def route_to_leaves(
    tree: Branch | Leaf, residents: np.ndarray, guests: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf reached, with its residents and guests. Each resident is routed to exactly one leaf."""
    stack = [(tree, residents, guests)]
    while stack:
        node, residents, guests = stack.pop()
        if not len(residents) and not len(guests):
            continue
        if isinstance(node, Leaf):
            yield node, residents, guests
            continue
        is_outer = node.excess(residents) > 0
        outer = residents[is_outer]
        candidates = np.concatenate(
            [guests, np.column_stack([outer, np.zeros_like(outer)])]
        )
        excess = node.excess(candidates[:, 0])
        stack.append(
            (
                node.inner,
                residents[~is_outer],
                node.admit(candidates, excess, max_distance),
            )
        )
        stack.append(
            (
                node.outer,
                outer,
                node.admit(guests, 1 - excess[: len(guests)], max_distance),
            )
        )


def _band_distances(
    points: np.ndarray, vantage: np.uint64, first_bit: int
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & (2**_BAND_BITS - 1) << first_bit)


def _search_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int | None,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    spark = fingerprints.sparkSession
    shard_tree, n_shards = _build_shard_tree(fingerprints, shard_size)
    broadcast_tree = spark.sparkContext.broadcast(shard_tree)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _coalesce_arrays(
            batch.column(0).to_numpy().view(np.uint64) for batch in batches
        ):
            chunks = [
                {"shard": leaf.number, "is_guest": is_guest, "points": part.tobytes()}
                for leaf, residents, guests in route_to_leaves(
                    broadcast_tree.value, points, _NO_GUESTS, max_distance
                )
                for is_guest, part in ((False, residents), (True, guests))
                if len(part)
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for pairs in _coalesce_arrays(_pairs_in_shards(chunks, max_distance)):
            yield pa.record_batch(
                list(reduce_pairs(pairs).view(np.int64).T), ["src", "dst"]
            )

    ship_library(spark)
    chunks = fingerprints.mapInArrow(
        assign_shards, "shard long, is_guest boolean, points binary"
    )
    by_shard = chunks.repartitionById(
        n_shards, chunks.shard.cast("int")
    ).sortWithinPartitions("shard", "is_guest")
    return by_shard.mapInArrow(search_shards, _PAIR_SCHEMA)


def _build_shard_tree(
    fingerprints: DataFrame, shard_size: int | None
) -> tuple[Branch | Leaf, int]:
    total = fingerprints.count()
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(max(total // cores, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    sample_size = SAMPLE_PER_SHARD * min(total // shard_size, MAX_SHARDS)
    sample = (
        bounded_sample(fingerprints, sample_size, *fingerprints.columns)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    leaf_ids = count()
    return build_vp_tree(sample.view(np.uint64), SAMPLE_PER_SHARD, leaf_ids), next(
        leaf_ids
    )


def _pairs_in_shards(chunks: Iterable[dict], max_distance: int) -> Iterator[np.ndarray]:
    """Yield the near pairs in each shard.

    A shard's residents must come first and are indexed in an in-memory tree. Its guests are then streamed through
    the tree, so they need not fit in memory.
    """
    tree = Leaf(0, _NO_RESIDENTS)
    for (_, is_guest), group in groupby(chunks, itemgetter("shard", "is_guest")):
        arrays = (np.frombuffer(chunk["points"], np.uint64) for chunk in group)
        if is_guest:
            for guests in _coalesce_arrays(arrays):
                yield from _pairs_in_leaves(
                    tree, _NO_RESIDENTS, guests.reshape(-1, 2), max_distance
                )
        else:
            residents = np.sort(np.concatenate(list(arrays)))
            tree = build_vp_tree(residents, _LEAF_SIZE, count())
            yield from _pairs_in_leaves(tree, residents, _NO_GUESTS, max_distance)


def _pairs_in_leaves(
    tree: Branch | Leaf, residents: np.ndarray, guests: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    def find_matches(points: np.ndarray, leaf: Leaf) -> np.ndarray:
        hits = np.flatnonzero(
            np.bitwise_count(points[:, None] ^ leaf.points) <= max_distance
        )
        return np.column_stack(
            [points[hits // len(leaf.points)], leaf.points[hits % len(leaf.points)]]
        )

    for leaf, leaf_residents, leaf_guests in route_to_leaves(
        tree, residents, guests, max_distance
    ):
        symmetric_pairs = find_matches(leaf_residents, leaf)
        yield symmetric_pairs[symmetric_pairs[:, 0] < symmetric_pairs[:, 1]]
        for start in range(0, len(leaf_guests), _GUESTS_PER_COMPARISON):
            yield find_matches(
                leaf_guests[start : start + _GUESTS_PER_COMPARISON, 0], leaf
            )


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Return one edge from each fingerprint to the minimum of its connected component, excluding self-loops."""
    points, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(points))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return np.column_stack([points, points[roots]])[points != points[roots]]


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate a stream of small arrays into fewer, larger batches."""
    buffer, size = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        size += len(array)
        if size >= _POINTS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
