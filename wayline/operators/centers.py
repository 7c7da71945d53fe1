"""Cluster model represented as a list of centers with IDs, and nearest-center assignment."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from wayline.execution import create_local_df, ship_library, with_struct_fields
from wayline.functions.geo import point_sql, squared_distance_sql
from wayline.functions.numeric import is_finite
from wayline.operators import point_math
from wayline.operators.mllib_models import is_mllib_model, load_kmeans
from wayline.storage import join_path, new_version, latest_version

# The model is serialized with every task that uses it, so its size is capped.
MAX_CENTERS = 100_000
# Above this limit the generated Java method is too large for the JIT compiler, and NumPy is faster.
MAX_COMPILED_CENTERS = 32

_CENTER_SCHEMA = "cid bigint, clat double, clon double"
_SAVED_TABLE = "centers"


class Center(NamedTuple):
    """A cluster ID and the coordinates of its center."""

    cid: int
    clat: float
    clon: float


class Centers:
    """A model's centers, sorted by ``cid``. ``version`` is its version number in the folder it was loaded from."""

    def __init__(
        self, centers: Iterable[tuple[int, float, float]], version: int = 1
    ) -> None:
        self.rows = sorted(
            Center(int(cid), float(lat), float(lon)) for cid, lat, lon in centers
        )
        self.version = version
        if len(self.rows) > MAX_CENTERS:
            raise ValueError(f"a cluster model may have at most {MAX_CENTERS} centres")
        if len({center.cid for center in self.rows}) < len(self.rows):
            raise ValueError("cluster numbers must be unique")
        if not all(
            math.isfinite(center.clat) and math.isfinite(center.clon)
            for center in self.rows
        ):
            raise ValueError("centres must have finite coordinates")

    def __len__(self) -> int:
        return len(self.rows)

    @classmethod
    def from_table(cls, df: DataFrame) -> Centers:
        """Build a model from a DataFrame with ``cid``, ``clat`` and ``clon`` columns."""
        return cls(df.select(*Center._fields).take(MAX_CENTERS + 1))

    @classmethod
    def from_mllib(cls, model: KMeansModel) -> Centers:
        """Convert an MLlib model fitted on ``(lat, lon)`` vectors, preserving its cluster IDs."""
        centers = model.clusterCenters()
        if any(len(center) != 2 for center in centers):
            raise ValueError("the model's centres must have exactly two coordinates")
        return cls((cid, *center) for cid, center in enumerate(centers))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Centers:
        """Load the latest complete version in ``folder``, falling back to an MLlib ``KMeansModel`` saved there."""
        if latest := latest_version(spark, join_path(folder, _SAVED_TABLE)):
            centers_df = spark.read.schema(_CENTER_SCHEMA).parquet(
                join_path(latest.path, _SAVED_TABLE)
            )
            return cls(centers_df.take(MAX_CENTERS + 1), latest.number)
        if is_mllib_model(spark, folder):
            return cls.from_mllib(load_kmeans(spark, folder))
        raise FileNotFoundError(f"there is no saved cluster model in {folder}")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version to ``folder``. The previous version stays current until the write completes."""
        with new_version(spark, join_path(folder, _SAVED_TABLE)) as path:
            self.table(spark).coalesce(1).write.parquet(join_path(path, _SAVED_TABLE))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame."""
        return create_local_df(spark, self.rows, _CENTER_SCHEMA)

    def coordinates(self) -> np.ndarray:
        """Return an array with two rows: latitudes and longitudes."""
        return np.array(
            [
                [center.clat for center in self.rows],
                [center.clon for center in self.rows],
            ]
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cid``, ``clat``, ``clon`` and ``sq_dist`` for the nearest center, breaking ties by lowest cid.

        Rows without a finite ``lat`` and ``lon`` are dropped. No join or shuffle is needed, so this also works on
        streaming DataFrames and is unaffected by spatial skew.
        """
        if not self.rows:
            return Centers([(0, 0.0, 0.0)]).assign(points.filter(lit(False)))
        search = (
            self._search_in_jvm
            if len(self) <= MAX_COMPILED_CENTERS
            else self._search_in_numpy
        )
        assigned = search(points.filter(is_finite("lat", "lon"))).select(
            *points.columns, *Center._fields
        )
        return assigned.withColumn(
            "sq_dist", expr(squared_distance_sql(("lat", "lon"), ("clat", "clon")))
        )

    def _search_in_jvm(self, points: DataFrame) -> DataFrame:
        distance_cols = [f"_distance{i}" for i in range(len(self))]
        distance_exprs, when_clauses = [], []
        for name, center in zip(distance_cols, self.rows):
            clat, clon = point_sql(center.clat, center.clon)
            distance_exprs.append(
                f"{squared_distance_sql(('_lat', '_lon'), (clat, clon))} AS {name}"
            )
            when_clauses.append(
                f"WHEN {name} THEN struct({center.cid}L AS cid, {clat} AS clat, {clon} AS clon)"
            )
        with_distances = (
            # Non-nullable columns let the generated code skip a null check in every operation.
            points.selectExpr("*", "nvl(lat, 0) AS _lat", "nvl(lon, 0) AS _lon")
            .selectExpr("*", *distance_exprs)
            .selectExpr(
                "*", f"least(double('inf'), {', '.join(distance_cols)}) AS _least"
            )
        )
        return with_struct_fields(
            with_distances, expr(f"CASE _least {' '.join(when_clauses)} END")
        )

    def _search_in_numpy(self, points: DataFrame) -> DataFrame:
        coordinates = self.coordinates()
        structs = pa.array([center._asdict() for center in self.rows])

        @arrow_udf(_CENTER_SCHEMA)
        def nearest_center(lat: pa.Array, lon: pa.Array) -> pa.Array:
            return structs.take(
                point_math.nearest_center_indices(
                    np.array([np.asarray(lat), np.asarray(lon)], float), coordinates
                )
            )

        ship_library(points.sparkSession)
        return with_struct_fields(points, nearest_center("lat", "lon"))
