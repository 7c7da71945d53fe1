"""Tests for importing models saved by Spark MLlib."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests.support import assert_same_rows
from wayline.execution import create_local_df
from wayline.jobs.clustering import score_with_mllib_centers
from wayline.operators.mllib_models import TunedForest, as_kmeans_model

FLIGHT_SCHEMA = "carrier string, dofw int, dist double, depdelay double"


def test_import_preserves_center_order_and_duplicates(spark, tmp_path):
    as_kmeans_model(spark, np.array([[9, 9], [1 / 3, 2], [1 / 3, 2]])).save(
        f"{tmp_path}/model"
    )
    create_local_df(
        spark, [(0.0, 2.0), (8.0, 8.0), (None, 1.0)], "lat double, lon double"
    ).write.parquet(f"{tmp_path}/in")
    tables = score_with_mllib_centers(
        spark, f"{tmp_path}/model", f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert sorted(tables["cluster_centers"].collect()) == [
        (0, 9, 9),
        (1, 1 / 3, 2),
        (2, 1 / 3, 2),
    ]
    assert_same_rows(tables["assigned"].select("lat", "cid"), [(0.0, 1), (8.0, 0)])


def test_rejects_missing_and_incompatible_models(spark, tmp_path):
    as_kmeans_model(spark, np.eye(3)).save(f"{tmp_path}/solid")
    with pytest.raises(ValueError, match="exactly two coordinates"):
        score_with_mllib_centers(spark, f"{tmp_path}/solid", "unread", "unwritten")
    with pytest.raises(
        ValueError, match="holds a KMeansModel, not a CrossValidatorModel"
    ):
        TunedForest.load(spark, f"{tmp_path}/solid")
    with pytest.raises(FileNotFoundError):
        TunedForest.load(spark, f"{tmp_path}/nothing")


def test_tuned_pipeline_handles_invalid_labels_unseen_categories_and_nulls(
    spark, tmp_path
):
    flights = [
        (carrier, n % 7, n * 1.0, 60.0 * (carrier == "late"))
        for n in range(40)
        for carrier in ("late", "good")
    ]
    forest = RandomForestClassifier(numTrees=2, featureSubsetStrategy="all", seed=1)
    stages = [
        *[
            StringIndexer(inputCol=name, outputCol=f"{name}_code")
            for name in ("carrier", "dofw")
        ],
        Bucketizer(splits=[0, 40, math.inf], inputCol="depdelay", outputCol="label"),
        VectorAssembler(
            inputCols=["dist", "carrier_code", "dofw_code"], outputCol="features"
        ),
        forest,
    ]
    grid = ParamGridBuilder().addGrid(forest.maxDepth, [0, 1]).build()
    evaluator = BinaryClassificationEvaluator()
    cv = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
    )
    cv.setSeed(1).setParallelism(2).fit(
        create_local_df(spark, flights, FLIGHT_SCHEMA).coalesce(1)
    ).save(f"{tmp_path}/model")

    model = TunedForest.load(spark, f"{tmp_path}/model")
    rows = [
        ("late", 1, 5.0, -3.0),
        ("good", 1, 5.0, None),
        ("new", 1, 5.0, 0.0),
        ("new", 1, None, 0.0),
    ]
    expected_scores = [
        ("scored", 1.0, 1),
        ("scored", 0.0, 0),
        ("unseen", None, None),
        ("incomplete", None, None),
    ]
    assert_same_rows(
        model.score(create_local_df(spark, rows, FLIGHT_SCHEMA)),
        zip(rows, expected_scores),
    )
    expected_tuning = [
        ('{"maxDepth": 0}', "areaUnderROC", 0.5, False),
        ('{"maxDepth": 1}', "areaUnderROC", 1.0, True),
    ]
    assert_same_rows(model.tuning(spark), expected_tuning)
    assert model.importances(spark).first() == ("carrier", 1.0, 1)
