"""Departure delay labels, prediction features and standard reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
)

from wayline.functions.numeric import bucketize, finite, is_finite
from wayline.operators.categories import encode_categories
from wayline.operators.forest import Features, Forest, ForestSettings
from wayline.operators.ranking import top_rows
from wayline.operators.sampling import (
    number_copies,
    stratum_chance,
    with_draw,
    with_side,
)
from wayline.operators.summaries import numeric_summary
from wayline.operators.tuning import settings_grid

# Inclusive thresholds for "delayed" (the sampling stratum) and "late" (the prediction label).
DELAYED_MINUTES, LATE_MINUTES = 15, 40
# Stratified sampling fractions for non-delayed (0) and delayed (1) flights.
SAMPLE_FRACTIONS = {0: 0.13, 1: 1.0}
SAMPLE_SEED = 36
SCHEDULE_FEATURES = Features(
    categories=("carrier", "dest", "origin", "dofw", "orig_dest"),
    numbers=("crsdephour", "crsdeptime", "crsarrtime", "crselapsedtime", "dist"),
)
# Hyperparameter grid for tuning the random forest.
MAX_BINS_VALUES = (100, 200)
FOREST_GRID = settings_grid(
    MAX_BINS_VALUES,
    max_depth=(2, 4, 10),
    num_trees=(5, 20),
    impurity=("entropy", "gini"),
)
FOLDS, FOREST_SEED = 3, 1


def with_route(flights: DataFrame) -> DataFrame:
    """Add ``orig_dest``: the origin and destination codes joined by '_', or null if either is null."""
    return flights.withColumn("orig_dest", concat("origin", lit("_"), "dest"))


def with_delay_classes(flights: DataFrame) -> DataFrame:
    """Add 0/1 columns ``delayed`` (>= 15 minutes) and ``label`` (>= 40 minutes), null unless the delay is finite."""
    thresholds = {"delayed": DELAYED_MINUTES, "label": LATE_MINUTES}
    return flights.withColumns(
        {
            name: bucketize("depdelay", [0, minutes, math.inf], outside="clamp")
            for name, minutes in thresholds.items()
        }
    )


def is_heavily_delayed() -> Column:
    """Return a predicate for departure delays over 40 minutes. Unlike the label, this excludes exactly 40."""
    return (col("depdelay") > LATE_MINUTES) & is_finite("depdelay")


def is_usable() -> Column:
    """Return a predicate for flights with all features and a finite delay. Requires ``orig_dest``."""
    return SCHEDULE_FEATURES.are_filled() & finite("depdelay").isNotNull()


def filter_usable_flights(flights: DataFrame) -> DataFrame:
    """Return the flights usable for training, with route and delay class columns added."""
    return with_delay_classes(with_route(flights).filter(is_usable()))


def summarize_completeness(flights: DataFrame) -> DataFrame:
    """Return one row counting the flights usable for training (``complete``) and those excluded (``left_out``)."""
    counts = count_if(is_usable()).alias("complete"), count_if(~is_usable()).alias(
        "left_out"
    )
    return with_route(flights).agg(*counts)


def sampling_probability() -> Column:
    """Return each flight's sampling probability: 1 if it is ``delayed``, 0.13 if it is not."""
    return stratum_chance("delayed", SAMPLE_FRACTIONS)


def sample_balanced_classes(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a deterministic sample stratified by ``delayed``, and class counts ``before`` and ``after`` sampling."""
    labeled = with_delay_classes(flights.filter(is_finite("depdelay"))).drop("label")
    flagged = with_draw(number_copies(labeled), sampling_probability(), SAMPLE_SEED)
    return flagged.filter("is_drawn").select(*labeled.columns), class_counts(flagged)


def class_counts(flights: DataFrame) -> DataFrame:
    """Count the rows in each ``delayed`` class ``before`` and ``after`` sampling, using the ``is_drawn`` flag."""
    return flights.groupBy("delayed").agg(
        count("*").alias("before"), count_if("is_drawn").alias("after")
    )


def split_flights(flights: DataFrame) -> DataFrame:
    """Add ``side``, a 70/30 'train'/'test' split. Each assignment is independent of other existing or new flights."""
    return with_side(number_copies(flights)).drop("copy")


def feature_vectors(usable_flights: DataFrame, index: DataFrame) -> DataFrame:
    """Return each flight's ``_id``, ``label`` and ten ``features``, encoding categories with a ``category_index``."""
    encoded = encode_categories(usable_flights, index, SCHEDULE_FEATURES.categories)
    return encoded.select(
        "_id",
        "label",
        array(*SCHEDULE_FEATURES.names).cast("array<double>").alias("features"),
    )


def fit_delay_forest(
    usable_flights: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a random forest that predicts late departures from schedule features only."""
    return Forest.fit(usable_flights, SCHEDULE_FEATURES, settings, FOREST_SEED)


def get_most_delayed_routes(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` routes by number of heavily delayed flights."""
    delayed = with_route(flights.filter(is_heavily_delayed()))
    routes = delayed.groupBy("orig_dest").agg(count("*").alias("delayed_flights"))
    return top_rows(routes, [desc("delayed_flights"), asc_nulls_last("orig_dest")], k)


def summarize_measures(flights: DataFrame) -> DataFrame:
    """Compute summary statistics for distance, delays and scheduled duration."""
    return numeric_summary(flights, ["dist", "depdelay", "arrdelay", "crselapsedtime"])
