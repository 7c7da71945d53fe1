"""Classifier evaluation from logged predictions. A flight is late if it is delayed by at least 40 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.domain.forecasts import label_forecasts, compare_models_by_carrier
from wayline.operators import evaluation
from wayline.sources.tables import read_table


def delay_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's normalized confusion matrix, precision, recall, F1 and accuracy; "not late" is positive."""
    forecasts = _load_forecasts(spark, data_dir).withColumn(
        "prediction", evaluation.predicted_label()
    )
    return evaluation.confusion_metrics(forecasts, ["model"], positive=0)


def delay_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, giving tied scores half credit."""
    auc_by_model = evaluation.roc_area(_load_forecasts(spark, data_dir), ["model"])
    return auc_by_model.withColumnsRenamed({"ones": "late", "zeros": "not_late"})


def delay_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.005 in a single pass that shuffles only sketches."""
    return evaluation.approximate_roc_area(
        _load_forecasts(spark, data_dir), ["model"], max_error=0.005
    )


def delay_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positives at every threshold to help choose an alert threshold."""
    return evaluation.roc_curve(_load_forecasts(spark, data_dir), ["model"])


def delay_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximizes Youden's J (TPR - FPR) for each model."""
    return evaluation.best_thresholds(_load_forecasts(spark, data_dir), ["model"])


def delay_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed late rate in ten equal-width score bins."""
    return evaluation.calibration(_load_forecasts(spark, data_dir), ["model"], bands=10)


def best_model_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per carrier and model, and flag the best model for each carrier."""
    return compare_models_by_carrier(
        _load_forecasts(spark, data_dir), read_table(spark, data_dir, "flights")
    )


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_forecasts(read_table(spark, data_dir, "delay_scores"))
