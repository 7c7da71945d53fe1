"""Update pickup cluster centers online using mini-batch k-means (Sculley, 2010) with exponential decay."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wayline.operators.centers import Centers
from wayline.sources.messages import decode_messages
from wayline.storage import join_path
from wayline.streaming.inputs import StreamSource
from wayline.streaming.pickups import process_messages
from wayline.streaming.runner import Batch, StopCondition
from wayline.streaming.tables import AppendTable, keep_latest_by_key


@dataclass(frozen=True)
class LearningConfig:
    """Hyperparameters for online center updates.

    Each deployed center has an initial weight of ``start_weight`` pickups, and all weights halve every
    ``half_life`` messages. By default, every message updates its nearest center. If ``reach`` is set, messages more
    than that many degrees away are only counted as outliers (``strays``), so that a coordinate such as (0, 0)
    cannot skew a center.
    """

    start_weight: float = 100.0
    half_life: float = 100_000.0
    reach: float = math.inf


def center_history(target: str) -> AppendTable:
    """Return the table of centers after each batch, with their weights and cumulative pickup and outlier counts."""
    schema = "cid bigint, clat double, clon double, weight double, pickups bigint, strays bigint, batches bigint"
    return AppendTable(join_path(target, "center_history"), schema, exclusive=True)


def latest_centers(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest history record for each center."""
    return keep_latest_by_key(["cid"], ["batches"])(center_history(target).read(spark))


def follow_demand(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
    learning: LearningConfig = LearningConfig(),
) -> None:
    """Update the deployed centers on each micro-batch and save them to ``target/model`` for scoring.

    Each batch starts from the previous batch's persisted result, so retries are idempotent.
    """
    deployed_centers = Centers.load(spark, model_folder)
    history_table = center_history(target)
    initial_df = deployed_centers.table(spark).selectExpr(
        "*", f"{learning.start_weight}D AS weight", "0 pickups", "0 strays"
    )

    def update_model(messages: DataFrame, batch: Batch) -> None:
        previous_df = (
            history_table.read(spark).filter(col("batches") == batch.number)
            if batch.number
            else initial_df
        )
        history_table.append(
            _update_centers(previous_df, messages, learning).withColumn(
                "batches", lit(batch.number + 1)
            ),
            batch,
        )
        updated_df = history_table.read(spark).filter(
            col("batches") == batch.number + 1
        )
        Centers.from_table(updated_df).save(spark, join_path(target, "model"))

    process_messages(
        decode_messages(source.stream(spark)), update_model, target, checkpoint, until
    )


def _update_centers(
    centers_df: DataFrame, messages: DataFrame, learning: LearningConfig
) -> DataFrame:
    """Recompute each center as the weighted mean of its previous position and its newly assigned pickups."""
    assigned_df = Centers.from_table(centers_df).assign(messages)
    is_inlier = col("sq_dist") <= learning.reach**2
    cluster_stats_df = assigned_df.groupBy("cid").agg(
        count_if(is_inlier).alias("near"),
        count_if(~is_inlier).alias("far"),
        F.sum(when(is_inlier, col("lat") - col("clat"))).alias("north"),
        F.sum(when(is_inlier, col("lon") - col("clon"))).alias("east"),
    )
    decay = 0.5 ** (messages.count() / learning.half_life)
    joined_df = cluster_stats_df.join(centers_df, "cid", "right").fillna(
        0, ["near", "far", "north", "east"]
    )
    return joined_df.withColumn(
        "weight", col("weight") * decay + col("near")
    ).selectExpr(
        "cid",
        "clat + north / greatest(weight, 1) AS clat",
        "clon + east / greatest(weight, 1) AS clon",
        "weight",
        "pickups + near AS pickups",
        "strays + far AS strays",
    )
