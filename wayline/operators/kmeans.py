"""Fit k-means models on any numeric columns, by default ``lat`` and ``lon``.

Distances are squared and unscaled. Rows with non-finite coordinates are dropped, and duplicates count as weights.

Points are deduplicated once and cached in packed blocks. Each initialization step (k-means||; Bahmani et al., 2012)
and each iteration of Lloyd's algorithm is one pass over the blocks, in which each task emits a few rows per center.
MLlib's ``KMeans`` is not used because it does not accept initial centers and its result depends on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wayline.execution import cached, create_local_df, run_concurrently, ship_library
from wayline.functions.numeric import is_finite
from wayline.operators import point_math
from wayline.operators.centers import MAX_CENTERS, Centers
from wayline.storage import materialize

COORDINATE_COLUMNS = ("lat", "lon")
# Number of initialization passes, and candidates sampled per center in each pass.
START_PASSES, CANDIDATES_PER_CENTER = 3, 3
# Center shifts up to this size are treated as rounding error.
CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KMeansResult:
    """Fitted centers (one per array column), cluster sizes, sums of squared distances and the iteration count."""

    cids: Sequence[int]
    coordinates: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int

    @property
    def centers(self) -> Centers:
        """The ``Centers`` model, for a result fitted on latitude and longitude."""
        return Centers(zip(self.cids, *self.coordinates))

    def table(
        self, spark: SparkSession, coordinate_cols: Sequence[str] = ("clat", "clon")
    ) -> DataFrame:
        """Return one row per center with ``cid``, the coordinate columns, ``n`` and ``cost``."""
        rows = zip(self.cids, *self.coordinates, self.sizes, self.costs)
        coordinate_ddl = "".join(
            f"x{axis} double, " for axis in range(len(coordinate_cols))
        )
        df = create_local_df(
            spark, rows, f"cid bigint, {coordinate_ddl}n bigint, cost double"
        )
        return df.toDF("cid", *coordinate_cols, "n", "cost")


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iterations: int,
    seed: int,
    columns: Sequence[str] = COORDINATE_COLUMNS,
) -> KMeansResult:
    """Fit ``k`` centers, or one per distinct point if there are fewer, until convergence or ``max_iterations``."""
    return fit_kmeans_sizes(points, [k], max_iterations, seed, columns)[k]


def fit_kmeans_sizes(
    points: DataFrame,
    k_values: Sequence[int],
    max_iterations: int,
    seed: int,
    columns: Sequence[str] = COORDINATE_COLUMNS,
) -> dict[int, KMeansResult]:
    """Compute the ``fit_kmeans`` result for each of ``k_values`` concurrently, scanning the input only once."""
    for k in k_values:
        require_valid_k(k)
    with _cached_point_blocks(points, columns) as blocks:

        def fit(k: int) -> KMeansResult:
            return blocks.iterate(
                blocks.start(k, seed), max_iterations, CONVERGENCE_TOLERANCE
            )

        return dict(
            zip(
                k_values,
                run_concurrently(
                    points.sparkSession, [partial(fit, k) for k in k_values]
                ),
            )
        )


def refine_centers(
    points: DataFrame, initial: Centers, max_iterations: int, tolerance: float = 0.0
) -> KMeansResult:
    """Run Lloyd's algorithm from ``initial`` until no center shifts more than ``tolerance``, preserving cluster IDs."""
    with _cached_point_blocks(points, COORDINATE_COLUMNS) as blocks:
        result = blocks.iterate(initial.coordinates(), max_iterations, tolerance)
    return replace(result, cids=[center.cid for center in initial.rows])


def require_valid_k(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and ``MAX_CENTERS``."""
    if not 1 <= k <= MAX_CENTERS:
        raise ValueError(
            f"a cluster model needs at least one centre and at most {MAX_CENTERS}, not {k}"
        )


def deduplicate_points(
    points: DataFrame, columns: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Return the distinct finite points per group as ``x0``, ``x1``, etc., with their row count as ``weight``.

    The result is materialized, so the input is read only once even if executors are lost.
    """
    coordinates = [
        col(f"`{name}`").cast("double").alias(f"x{axis}")
        for axis, name in enumerate(columns)
    ]
    deduped = (
        points.filter(is_finite(*columns))
        .groupBy(*group_cols, *coordinates)
        .agg(count("*").alias("weight"))
    )
    return materialize(deduped, "places")


@dataclass(frozen=True)
class _PointBlocks:
    """Distinct points packed into one binary ``block`` per batch, which NumPy reads without per-row conversion."""

    blocks: DataFrame
    dimensions: int

    def start(self, k: int, seed: int) -> np.ndarray:
        """Initialize with k-means||: sample candidates by distance, weight them by cluster size and select ``k``."""
        candidates = np.zeros((self.dimensions, 0))
        for step in range(START_PASSES):
            candidates = np.hstack(
                [
                    candidates,
                    self._draw(candidates, CANDIDATES_PER_CENTER * k, (seed, step)),
                ]
            )
        return point_math.init_kmeans_plus_plus(
            np.vstack([candidates, self._sums(candidates)[0]]), k, seed
        )

    def iterate(
        self, centers: np.ndarray, max_iterations: int, tolerance: float
    ) -> KMeansResult:
        """Run Lloyd's algorithm until convergence or ``max_iterations``. Empty clusters keep their centers."""
        sums = self._sums(centers)
        iterations = 0
        has_moved = True
        while has_moved and iterations < max_iterations:
            shifts = sums[2:] / np.maximum(sums[0], 1)
            has_moved = (np.linalg.norm(shifts, axis=0) > tolerance).any()
            centers = centers + shifts
            iterations = iterations + 1
            sums = self._sums(centers)
        return KMeansResult(
            range(centers.shape[1]),
            centers,
            sums[0].astype(np.int64),
            sums[1],
            iterations,
        )

    def _draw(
        self, candidates: np.ndarray, winners: int, seed: tuple[int, int]
    ) -> np.ndarray:
        def sample_partition(blocks: Iterator[np.ndarray]) -> np.ndarray:
            reservoir = np.zeros((len(candidates) + 1, 0))
            for block in blocks:
                reservoir = np.hstack(
                    [reservoir, point_math.race(block, candidates, winners, seed)]
                )
                reservoir = reservoir[:, np.argsort(reservoir[0])[:winners]]
            return reservoir

        samples = self._by_task(sample_partition, self.dimensions + 1)
        return _collect_as_array(samples.orderBy(*samples.columns).limit(winners))[1:]

    def _sums(self, centers: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.dimensions + 2, centers.shape[1]))

        def sum_partition(blocks: Iterator[np.ndarray]) -> np.ndarray:
            partial_sums = sum(
                (point_math.cluster_sums(block, centers) for block in blocks),
                np.zeros_like(sums),
            )
            return np.vstack([np.arange(partial_sums.shape[1]), partial_sums])[
                :, partial_sums[0] > 0
            ]

        if centers.size:
            totals = _collect_as_array(
                self._by_task(sum_partition, self.dimensions + 3)
                .groupBy("v0")
                .sum()
                .drop("sum(v0)")
            )
            sums[:, totals[0].astype(int)] = totals[1:]
        return sums

    def _by_task(
        self, summarize: Callable[[Iterator[np.ndarray]], np.ndarray], num_cols: int
    ) -> DataFrame:
        """Apply ``summarize`` per partition. Its ``num_cols`` output rows become the columns ``v0``, ``v1``, etc."""
        output_cols = [f"v{i}" for i in range(num_cols)]
        dimensions = self.dimensions

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                point_math.unpack(block, dimensions)
                for batch in batches
                for block in batch["block"]
            )
            yield pa.record_batch(list(summarize(blocks)), output_cols)

        return self.blocks.mapInArrow(
            summarize_partition, ", ".join(f"{name} double" for name in output_cols)
        )


@contextmanager
def _cached_point_blocks(
    points: DataFrame, columns: Sequence[str]
) -> Iterator[_PointBlocks]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [point_math.pack(batch)]})

    ship_library(points.sparkSession)
    with cached(
        deduplicate_points(points, columns).mapInArrow(pack, "block binary")
    ) as blocks:
        yield _PointBlocks(blocks, len(columns))


def _collect_as_array(small_df: DataFrame) -> np.ndarray:
    return np.array(small_df.collect(), float).reshape(-1, len(small_df.columns)).T
