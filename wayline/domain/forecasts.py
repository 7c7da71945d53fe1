"""Evaluation of logged delay forecasts, with columns ``_id`` (flight), ``model``, ``score`` and actual ``depdelay``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number

from wayline.domain.delays import with_delay_classes
from wayline.functions.numeric import is_finite
from wayline.operators.evaluation import roc_area
from wayline.operators.joins import salted_join


def label_forecasts(log: DataFrame) -> DataFrame:
    """Return the forecasts that have a finite score and delay, with their ground-truth ``label``."""
    return with_delay_classes(log.filter(is_finite("score", "depdelay"))).select(
        "_id", "model", "score", "label"
    )


def compare_models_by_carrier(forecasts: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute ROC AUC per carrier and model, and flag each carrier's best model with ``is_best``.

    Flights are deduplicated by ``_id``, keeping the minimum carrier code.
    """
    carriers = (
        flights.dropna(subset=["_id", "carrier"])
        .groupBy("_id")
        .agg(F.min("carrier").alias("carrier"))
    )
    metrics = roc_area(
        salted_join(forecasts.dropna(subset="_id"), carriers, "_id"),
        ["carrier", "model"],
    )
    rank = row_number().over(
        Window.partitionBy("carrier").orderBy(desc_nulls_last("auc"), "model")
    )
    is_best = (rank == 1) & col("auc").isNotNull()
    return metrics.select(
        "carrier", "model", expr("ones + zeros AS n"), "auc", is_best.alias("is_best")
    )
