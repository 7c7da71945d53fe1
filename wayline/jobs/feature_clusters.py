"""Batch job that runs k-means on selected numeric columns of any table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, struct
from pyspark.sql.types import NumericType

from wayline.functions.numeric import is_finite
from wayline.operators import point_math
from wayline.operators.kmeans import fit_kmeans
from wayline.operators.mllib_models import as_kmeans_model
from wayline.operators.summaries import filter_counts
from wayline.sources.schemas import SchemaMismatch
from wayline.storage import join_path, write_tables


def cluster_by_columns(
    spark: SparkSession,
    input_table: str,
    model_folder: str,
    output_folder: str,
    columns: Sequence[str],
    k: int = 20,
    seed: int = 1,
    max_iterations: int = 20,
) -> dict[str, DataFrame]:
    """Fit k-means to the unscaled ``columns`` of a Parquet table, using every row in which they are all finite.

    Writes and returns the ``labelled`` rows with their ``features``, ``cid`` and ``center``, the ``centers`` with
    one field per input column, and the ``row_counts`` of included and excluded rows. Overwrites
    ``model_folder/pipeline`` with a ``PipelineModel`` holding the column list and centers, unless no rows are valid.
    """
    df = spark.read.parquet(input_table)
    _require_numeric(df, columns)
    fit = fit_kmeans(df, k, max_iterations, seed, columns)
    is_valid = is_finite(*columns)
    if fit.cids:
        assembler = VectorAssembler(
            inputCols=list(columns), outputCol="features", handleInvalid="skip"
        )
        pipeline = PipelineModel([assembler, as_kmeans_model(spark, fit.coordinates.T)])
        pipeline.write().overwrite().save(join_path(model_folder, "pipeline"))

    axes = [f"x{axis}" for axis in range(len(columns))]
    center = struct(
        *[col(axis).alias(name) for axis, name in zip(axes, columns)]
    ).alias("center")
    outputs = {
        "labelled": _assign_clusters(df.filter(is_valid), columns, fit.coordinates),
        "centers": fit.table(spark, axes)
        .select("cid", center, "n", "cost")
        .coalesce(1),
        "row_counts": filter_counts(df, is_valid),
    }
    return write_tables(outputs, output_folder)


def _require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    if not columns or len(set(columns)) < len(columns):
        raise ValueError("choose at least one column, and none twice")
    types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} is {types[name].simpleString()}, not a number"
            if name in types
            else f"{name} is missing"
        )
        for name in columns
        if not isinstance(types.get(name), NumericType)
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centers: np.ndarray
) -> DataFrame:
    clusters = pa.array(
        [
            {"cid": cid, "center": center}
            for cid, center in enumerate(centers.T.tolist())
        ]
    )

    @arrow_udf("cid bigint, center array<double>")
    def nearest_cluster(features: pa.Array) -> pa.Array:
        return clusters.take(
            point_math.nearest_center_indices(
                features.flatten().to_numpy().reshape(-1, len(centers)).T, centers
            )
        )

    with_features = df.withColumn(
        "features", array(*[col(f"`{name}`").cast("double") for name in columns])
    )
    cluster = nearest_cluster("features")
    return with_features.withColumns({"cid": cluster.cid, "center": cluster.center})
