"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from statistics import fmean

import numpy as np

Point = tuple[float, float]


def is_finite(*values: float | None) -> bool:
    """Return True if no value is null, NaN or infinite."""
    return all(value is not None and math.isfinite(value) for value in values)


def group_rows_by(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    """Group rows by the value of ``column``."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(groups)


def is_within_sampling_error(count: int, n_trials: int, probability: float) -> bool:
    """Return True if ``count`` is within four standard deviations of the binomial mean."""
    return abs(count - n_trials * probability) <= 4 * math.sqrt(
        n_trials * probability * (1 - probability)
    )


def roc_area(labelled_scores: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels, scores = map(np.array, zip(*labelled_scores))
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def extract_points(rows: Iterable[dict]) -> list[Point]:
    """Return all finite (lat, lon) coordinates, including duplicates."""
    return [
        (row["lat"], row["lon"]) for row in rows if is_finite(row["lat"], row["lon"])
    ]


def extract_centers(rows: Iterable[dict]) -> dict[int, Point]:
    """Return each cluster's center, asserting that it is the same in all of the cluster's rows."""
    distinct_centers = {(row["cid"], (row["clat"], row["clon"])) for row in rows}
    assert len(dict(distinct_centers)) == len(distinct_centers)
    return dict(distinct_centers)


def squared_distance(a: Point, b: Point) -> float:
    """Return the squared Euclidean distance, treating degrees as planar coordinates."""
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def find_nearest_center(point: Point, centers: dict[int, Point]) -> int:
    """Return the ID of the nearest center, breaking ties by lowest ID."""
    return min(centers, key=lambda cid: (squared_distance(point, centers[cid]), cid))


def assign_points_to_centers(
    points: list[Point], centers: dict[int, Point]
) -> dict[int, list[Point]]:
    """Group points by their nearest center."""
    clusters = {cid: [] for cid in centers}
    for point in points:
        clusters[find_nearest_center(point, centers)].append(point)
    return clusters


def moved(points: list[Point], centers: dict[int, Point]) -> dict[int, Point]:
    """Return the updated centers after one k-means iteration."""
    return {
        cid: tuple(map(fmean, zip(*members))) or centers[cid]
        for cid, members in assign_points_to_centers(points, centers).items()
    }


def summarize_clusters(points: list[Point], centers: dict[int, Point]) -> list[tuple]:
    """Return each cluster's ID, center coordinates, point count and cost (sum of squared distances)."""
    return [
        (
            cid,
            *centers[cid],
            len(members),
            float(sum(squared_distance(point, centers[cid]) for point in members)),
        )
        for cid, members in assign_points_to_centers(points, centers).items()
    ]


def has_converged(points: list[Point], centers: dict[int, Point]) -> bool:
    """Return True if moving the centers to their cluster means would reduce the cost by at most 5%."""
    clusters = summarize_clusters(points, centers)
    means = moved(points, centers)
    cost_reduction = sum(
        n * squared_distance(centers[cid], means[cid]) for cid, _, _, n, _ in clusters
    )
    return cost_reduction <= 0.05 * sum(cost for *_, cost in clusters) + 1e-12


def pagerank(vertices: list, edges: list[tuple], reset_prob: float = 0.15) -> dict:
    """Compute converged PageRank scores by solving the linear system directly."""
    adjacency = np.zeros((len(vertices), len(vertices)))
    for src, dst in edges:
        if src in vertices and dst in vertices:
            adjacency[vertices.index(dst), vertices.index(src)] += 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(vertices)) - (1 - reset_prob) * transition,
        np.full(len(vertices), reset_prob),
    )
    return dict(zip(vertices, ranks.tolist()))
