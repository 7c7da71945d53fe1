"""SparkSession setup for command-line jobs. Library functions use the session passed in by the caller."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "wayline") -> SparkSession:
    """Get or make a session. The cluster, its size and ``spark.checkpoint.dir`` come from ``spark-submit``.

    Spark is told to remove checkpoints that are no longer referenced, so a stream can run for months.
    """
    settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )
