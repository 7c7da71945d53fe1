"""Geospatial helpers for ``lat`` and ``lon`` columns in decimal degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Region:
    """A bounding box with exclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self) -> Column:
        """Return a predicate for rows inside the region. Null and NaN coordinates are excluded."""
        lat, lon = col("lat"), col("lon")
        return (
            (lat > self.south)
            & (lat < self.north)
            & (lon > self.west)
            & (lon < self.east)
        )


def squared_distance_sql(point_a: tuple[str, str], point_b: tuple[str, str]) -> str:
    """Build SQL for the squared Euclidean distance between two (lat, lon) pairs of SQL expressions.

    Callers combine dozens of these, and sending one SQL string to the JVM is much faster than building each Column.
    """
    lat_diff, lon_diff = (f"({a} - {b})" for a, b in zip(point_a, point_b))
    return f"({lat_diff} * {lat_diff} + {lon_diff} * {lon_diff})"


def point_sql(lat: float, lon: float) -> tuple[str, str]:
    """Format a point as SQL double literals without losing precision."""
    return f"{lat!r}D", f"{lon!r}D"
