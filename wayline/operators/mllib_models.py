"""Import and export models using MLlib's native persistence format."""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, struct, when, zeroifnull

from wayline.execution import create_local_df
from wayline.operators.evaluation import predicted_label
from wayline.operators.forest import Features, ranked_importances
from wayline.storage import join_path, exists, create_scratch_folder

_METADATA = "metadata"


def is_mllib_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a saved MLlib model of any type."""
    return exists(spark, join_path(folder, _METADATA))


def load_kmeans(spark: SparkSession, folder: str) -> KMeansModel:
    """Load the k-means model from ``folder``, raising an error if it is missing or of another type."""
    _require_model_class(spark, folder, KMeansModel)
    return KMeansModel.load(folder)


def as_kmeans_model(spark: SparkSession, centers: np.ndarray) -> KMeansModel:
    """Build an MLlib model with exactly the given centers, one per row.

    MLlib has no API for setting centers, so the model is written to a scratch folder and loaded back.
    """
    folder = create_scratch_folder(spark, "kmeans")
    metadata = {
        "class": "org.apache.spark.ml.clustering.KMeansModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "KMeans_given_centers",
        "paramMap": {"k": max(len(centers), 2), "predictionCol": "cid"},
        "defaultParamMap": {},
    }
    create_local_df(spark, [[json.dumps(metadata)]], "value string").write.text(
        join_path(folder, _METADATA)
    )
    centers_df = create_local_df(
        spark,
        enumerate(centers.tolist()),
        "clusterIdx int, clusterCenter array<double>",
    )
    vectors_df = centers_df.withColumn(
        "clusterCenter", array_to_vector(F.col("clusterCenter"))
    )
    vectors_df.coalesce(1).write.parquet(join_path(folder, "data"))
    return KMeansModel.load(folder)


class TunedForest:
    """A cross-validated MLlib pipeline of string indexers, a vector assembler and a random forest.

    Stages that do not contribute to the features, such as the one that produced the label, are skipped.
    """

    def __init__(self, model: CrossValidatorModel) -> None:
        stages = (
            model.bestModel.stages
            if isinstance(model.bestModel, PipelineModel)
            else [model.bestModel]
        )
        assemblers = [stage for stage in stages if isinstance(stage, VectorAssembler)]
        if (
            not isinstance(stages[-1], RandomForestClassificationModel)
            or len(assemblers) != 1
        ):
            raise ValueError(
                "the tuned model is no pipeline of one vector assembler and a random forest classifier"
            )
        self._model = model
        self._assembler = assemblers[0]
        self._trees = stages[-1]
        inputs = self._assembler.getInputCols()
        indexers = [s for s in stages if isinstance(s, StringIndexerModel)]
        self._indexers = [
            indexer for indexer in indexers if _codings(indexer).keys() & set(inputs)
        ]
        self._codings = {
            col: enc
            for stage in self._indexers
            for col, enc in _codings(stage).items()
            if col in inputs
        }
        self._names = [
            self._codings[name][0] if name in self._codings else name for name in inputs
        ]
        numeric_cols = tuple(name for name in inputs if name not in self._codings)
        self.features = Features(
            tuple(name for name, _ in self._codings.values()), numeric_cols
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TunedForest:
        """Load the model from ``folder``, raising an error if it is missing or of another type."""
        _require_model_class(spark, folder, CrossValidatorModel)
        return cls(CrossValidatorModel.load(folder))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status`` ('scored', 'incomplete' or 'unseen'), plus ``score`` and ``prediction`` for scored rows."""
        feature_stages = [
            stage.copy({stage.handleInvalid: "keep"})
            for stage in (*self._indexers, self._assembler)
        ]
        inputs = df.select(
            struct("*").alias("_row"),
            *[F.col(name).alias(name) for name in set(self._names)],
        )
        predictions = PipelineModel([*feature_stages, self._trees]).transform(inputs)
        is_unseen = reduce(
            or_,
            [F.col(col) >= size for col, (_, size) in self._codings.items()],
            lit(False),
        )
        status = (
            when(~self.features.are_filled(), "incomplete")
            .when(is_unseen, "unseen")
            .otherwise("scored")
        )
        score = when(
            status == "scored",
            zeroifnull(get(vector_to_array(self._trees.getProbabilityCol()), 1)),
        )
        scored = predictions.select(
            "_row.*", status.alias("status"), score.alias("score")
        )
        return scored.withColumn("prediction", predicted_label())

    def tuning(self, spark: SparkSession) -> DataFrame:
        """Return each hyperparameter combination (``settings``) with the evaluator's ``metric`` averaged over folds."""
        evaluator = self._model.getEvaluator()
        avg_metrics = self._model.avgMetrics
        best_index = (
            np.argmax(avg_metrics)
            if evaluator.isLargerBetter()
            else np.argmin(avg_metrics)
        )
        grid = [
            {param.name: value for param, value in params.items()}
            for params in self._model.getEstimatorParamMaps()
        ]
        rows = [
            (
                json.dumps(params, sort_keys=True),
                evaluator.getMetricName(),
                avg_metric,
                bool(i == best_index),
            )
            for i, (params, avg_metric) in enumerate(zip(grid, avg_metrics))
        ]
        return create_local_df(
            spark, rows, "settings string, metric string, mean double, is_best boolean"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the best model's feature importances in descending order, labeled by input column name."""
        return ranked_importances(spark, self._names, self._trees)


def _codings(indexer: StringIndexerModel) -> dict[str, tuple[str, int]]:
    """Map each output column of an indexer to its input column and number of known labels."""
    is_multi_column = indexer.isSet("inputCols")
    input_cols = indexer.getInputCols() if is_multi_column else [indexer.getInputCol()]
    output_cols = (
        indexer.getOutputCols() if is_multi_column else [indexer.getOutputCol()]
    )
    return dict(zip(output_cols, zip(input_cols, map(len, indexer.labelsArray))))


def _require_model_class(
    spark: SparkSession, folder: str, expected_class: type
) -> None:
    if not is_mllib_model(spark, folder):
        raise FileNotFoundError(f"there is no saved MLlib model in {folder}")
    class_name = DefaultParamsReader.loadMetadata(folder, spark)["class"].rpartition(
        "."
    )[2]
    if class_name != expected_class.__name__:
        raise ValueError(
            f"{folder} holds a {class_name}, not a {expected_class.__name__}"
        )
