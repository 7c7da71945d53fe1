"""Batch jobs that prepare flight data and tune, evaluate and save a delay classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wayline.domain import delays
from wayline.jobs.ingest import ingest_files
from wayline.operators.categories import category_index
from wayline.operators.evaluation import confusion_metrics, roc_area
from wayline.operators.forest import ForestSettings
from wayline.operators.sampling import TEST, TRAIN, number_copies, with_draw, with_side
from wayline.operators.tuning import cross_validate
from wayline.sources.feeds import FLIGHT_FEED
from wayline.storage import join_path, materialize, write_table, write_tables

UNSAMPLED = "unsampled"


def train_delay_classifier(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    grid: Sequence[ForestSettings] = delays.FOREST_GRID,
) -> dict[str, DataFrame]:
    """Profile the flights in a folder of JSON Lines files, then tune, evaluate and save a random forest delay model.

    Registers the complete flights as the temp view ``flights`` and saves the model to ``output_folder/model``.
    Writes all other results to ``output_folder`` and returns them keyed by name.
    """
    tables = ingest_files(spark, FLIGHT_FEED, input_folder, output_folder)
    records = delays.with_route(tables["records"])
    flights = delays.with_delay_classes(records.filter(delays.is_usable())).drop(
        "file_name"
    )
    flights.createOrReplaceTempView("flights")

    split = _sample_and_split(flights)
    train_df = split.filter(col("side") == TRAIN)
    cv_result = cross_validate(
        train_df, delays.SCHEDULE_FEATURES, grid, delays.FOLDS, delays.FOREST_SEED
    )
    forest = delays.fit_delay_forest(train_df, cv_result.best)
    forest.save(join_path(output_folder, "model"))

    test_predictions = materialize(
        forest.score(split.filter(col("side") == TEST)), "tested"
    )
    unscored_df = split.filter(col("side") != TEST)
    reports = {
        "incomplete_flights": records.filter(~delays.is_usable()),
        "flight_counts": delays.summarize_completeness(records),
        "top_delayed_routes": delays.get_most_delayed_routes(flights),
        "summary": delays.summarize_measures(flights),
        "class_counts": delays.class_counts(split),
        "grid_search": cv_result.table(spark),
        "feature_importances": forest.importances(spark),
        "test_roc_area": roc_area(test_predictions),
        "test_confusion": confusion_metrics(test_predictions, positive=0),
        "predictions": test_predictions.unionByName(
            unscored_df, allowMissingColumns=True
        ).drop("is_drawn"),
    }
    return tables | write_tables(reports, output_folder)


def balance_classes(
    spark: SparkSession, flight_table: str, output_folder: str
) -> dict[str, DataFrame]:
    """Deterministically downsample a Parquet table of flights, keeping all delayed flights and 13% of the rest.

    Writes and returns the ``sample`` and the ``class_counts`` before and after sampling.
    """
    sample, class_counts = delays.sample_balanced_classes(
        spark.read.parquet(flight_table)
    )
    return write_tables({"sample": sample, "class_counts": class_counts}, output_folder)


def build_feature_vectors(
    spark: SparkSession, flight_table: str, output_folder: str
) -> dict[str, DataFrame]:
    """Convert the complete flights in a Parquet table to labeled, model-agnostic feature vectors.

    Writes and returns the ``vectors``, the ``category_index`` used to encode them, and the ``flight_counts`` of
    complete and excluded flights.
    """
    flights = spark.read.parquet(flight_table)
    usable = delays.filter_usable_flights(flights)
    index = write_table(
        category_index(usable, delays.SCHEDULE_FEATURES.categories),
        output_folder,
        "category_index",
    )
    outputs = {
        "vectors": delays.feature_vectors(usable, index),
        "flight_counts": delays.summarize_completeness(flights),
    }
    return {"category_index": index} | write_tables(outputs, output_folder)


def _sample_and_split(flights: DataFrame) -> DataFrame:
    """Add ``side``: 'train' or 'test' for flights in the balanced sample, 'unsampled' for the rest."""
    flagged = with_side(
        with_draw(
            number_copies(flights), delays.sampling_probability(), delays.SAMPLE_SEED
        )
    )
    split = flagged.withColumn(
        "side", when(col("is_drawn"), col("side")).otherwise(UNSAMPLED)
    )
    return materialize(split.drop("copy"), "split")
