"""Document quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The unlabelled corpus is a mixture of positive (good) and negative (bad) documents. Given the class prior, the negative
risk is the risk on the corpus minus the prior times the risk on trusted positives. This unbiased estimate only drops
below zero when the model overfits, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

These functions take the output of ``with_text_statistics`` and do not need the text column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    log2,
    stddev_pop,
    tanh,
)

from wayline.execution import create_local_df
from wayline.llm.columns import bounded_sample
from wayline.llm.descent import minimise, sigmoid
from wayline.llm.text_statistics import STATISTIC_COLUMNS
from wayline.storage import materialize

# Pseudocounts smooth the ratios towards typical values, so very short texts do not produce extreme features.
FEATURES = (
    "ln(1 + n_words)",
    "ln((word_chars + 50) / (n_words + 10))",
    "(n_short_words + 3) / (n_words + 10)",
    "sqrt(n_symbols / (word_chars + 5))",
    "n_stops / (word_chars + 20)",
    "n_other_signs / (word_chars + 5)",
    "n_capitals / (word_chars + 10)",
    "n_digits / (word_chars + 20)",
    "n_dup_lines / (n_lines + 1)",
    "n_repeat_words / (n_words + 2)",
    "n_echo_words / (n_words + 2)",
)
_WEIGHT_DECAY, _BINS_PER_DOUBLING = 1e-3, 32
# This many feature rows take 22 MB. Collecting them gives the same sums faster than running a Spark job per step.
MAX_FETCHED_ROWS = 250_000

# Maps weights to the mean sigmoid loss of a set of rows labelled as negative, and its gradient.
AcceptanceLoss = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Logistic model whose log-odds are ``bias`` minus linear penalties for features outside ``[low, high]``."""

    prior: float
    bias: float
    low: np.ndarray
    high: np.ndarray
    costs_below: np.ndarray
    costs_above: np.ndarray

    def score(self) -> Column:
        """Return a document's quality score from its statistics, from 0 (bad) to 1 (good)."""
        return (1 + tanh((self.bias - self.cost()) / 2)) / 2

    def cost(self) -> Column:
        """Return the total penalty subtracted from ``bias`` to get a document's log-odds."""
        terms = [
            f"{below}D * greatest({low}D - {feature}, 0) + {above}D * greatest({feature} - {high}D, 0)"
            for feature, low, high, below, above in zip(
                FEATURES, self.low, self.high, self.costs_below, self.costs_above
            )
        ]
        return expr(" + ".join(terms))


def fit_quality_model(
    doc_stats: DataFrame,
    trusted: Column,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a PU classifier, using the documents where ``trusted`` is true as positives.

    Training uses at most ``max_examples`` positives and the whole corpus as unlabelled data. If omitted, ``prior``
    is estimated from all documents. Documents are deduplicated on their statistics so that duplicates do not bias
    the fit. If there are no trusted documents, every score is 0.5.
    """
    is_trusted = bool_or(trusted.eqNullSafe(True)).alias("trusted")
    distinct_stats = materialize(
        doc_stats.groupBy(*STATISTIC_COLUMNS).agg(is_trusted), "document-kinds"
    )
    positives = _collect_sorted(
        _select_features(
            bounded_sample(
                distinct_stats.filter("trusted"), max_examples, *STATISTIC_COLUMNS
            )
        )
    )
    if not len(positives):
        return QualityModel(0.5, 0.0, *np.zeros((4, len(FEATURES))))
    unlabelled = (
        _collect_sorted(_select_features(distinct_stats))
        if distinct_stats.count() <= MAX_FETCHED_ROWS
        else _select_features(distinct_stats)
    )
    if prior is None:
        # A model fitted with an underestimated prior still ranks well enough to estimate the true prior.
        prior = _estimate_prior(
            distinct_stats, _minimise_risk(positives, unlabelled, prior=0.5)
        )
    return _minimise_risk(positives, unlabelled, prior)


def with_quality_score(
    doc_stats: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns, where ``predicted`` is 1 if ``score >= threshold``.

    All rows, including duplicates, are preserved and scored independently, so empty input gives empty output. Null
    and empty texts are scored like any text with no words. Very long texts are scored without truncation.
    """
    scored = doc_stats.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_features(doc_stats: DataFrame) -> DataFrame:
    return doc_stats.selectExpr(
        *(f"{feature} AS feature_{i}" for i, feature in enumerate(FEATURES))
    )


def _collect_sorted(features: DataFrame) -> np.ndarray:
    """Collect the features to the driver, sorted so that floating-point sums do not depend on partitioning."""
    table = features.toArrow().sort_by(
        [(name, "ascending") for name in features.columns]
    )
    return np.column_stack([column.to_numpy() for column in table.columns])


def _compute_stddevs(features: np.ndarray | DataFrame) -> np.ndarray:
    if isinstance(features, np.ndarray):
        return features.std(axis=0)
    return np.array(features.agg(*map(stddev_pop, features.columns)).first())


def _make_acceptance_loss(
    features: np.ndarray | DataFrame,
    low: np.ndarray,
    high: np.ndarray,
    scale: np.ndarray,
) -> AcceptanceLoss:
    """Build the full-batch loss function. For a DataFrame, each evaluation runs one aggregation."""

    def compute_local_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(design @ weights)
        return scores.mean(), (scores * (1 - scores)) @ design / len(design)

    def compute_distributed_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # Broadcast the weights: literals would be inlined in the generated code and force a recompile at every step.
        schema = ", ".join(f"weight_of_{name} double" for name in design.columns)
        weighted = design.crossJoin(
            broadcast(create_local_df(design.sparkSession, [weights], schema))
        )
        log_odds = " + ".join(f"weight_of_{name} * {name}" for name in design.columns)
        scored = weighted.withColumn("score", expr(f"(1 + tanh(({log_odds}) / 2)) / 2"))
        grad_exprs = [f"avg(score * (1 - score) * {name})" for name in design.columns]
        loss, *grad = scored.selectExpr("avg(score)", *grad_exprs).first()
        return loss, np.array(grad)

    if isinstance(features, np.ndarray):
        excess = np.maximum(np.hstack([low - features, features - high]), 0) / scale
        design = np.column_stack([np.ones(len(features)), -excess])
        return compute_local_loss
    distance_exprs = [
        f"{bound}D - {name}" for bound, name in zip(low, features.columns)
    ]
    distance_exprs += [
        f"{name} - {bound}D" for bound, name in zip(high, features.columns)
    ]
    terms = [
        "1D",
        *(
            f"-greatest({distance}, 0) / {divisor}D"
            for distance, divisor in zip(distance_exprs, scale)
        ),
    ]
    design = features.selectExpr(
        *(f"{term} AS term_{i}" for i, term in enumerate(terms))
    )
    return compute_distributed_loss


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray | DataFrame, prior: float
) -> QualityModel:
    (low, high), scale = np.quantile(positives, [0.05, 0.95], axis=0), np.tile(
        _compute_stddevs(unlabelled) + 0.01, 2
    )
    pos_loss_fn, unlabelled_loss_fn = (
        _make_acceptance_loss(features, low, high, scale)
        for features in (positives, unlabelled)
    )
    is_cost = np.arange(1 + len(scale)) > 0

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (pos_loss, pos_grad), (unlabelled_loss, unlabelled_grad) = pos_loss_fn(
            weights
        ), unlabelled_loss_fn(weights)
        neg_risk = unlabelled_loss - prior * pos_loss
        neg_grad = unlabelled_grad - prior * pos_grad
        return (
            -prior * pos_grad
            + (neg_risk > 0) * neg_grad
            + _WEIGHT_DECAY * weights * is_cost
        )

    initial_weights = np.where(is_cost, 0.1, 0.0)
    weights = minimise(
        compute_gradient,
        initial_weights,
        steps=400,
        rate=0.05,
        lowest=np.where(is_cost, 0, -np.inf),
    )
    return QualityModel(
        prior, float(weights[0]), low, high, *np.split(weights[1:] / scale, 2)
    )


def _estimate_prior(distinct_stats: DataFrame, model: QualityModel) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Assumes all documents above a high enough score are positive, so the corpus fraction above it is the prior times
    the trusted fraction. Picks the threshold that minimises this ratio plus a margin for sampling error.
    """
    bins = distinct_stats.groupBy(
        floor(log2(1 + model.cost()) * _BINS_PER_DOUBLING).alias("bin")
    )
    counts = sorted(bins.agg(count_if("trusted"), count("*")).collect())
    cum_trusted, cum_total = np.array(counts)[:, 1:].cumsum(axis=0).T
    margin = np.sqrt(np.log(40) / 2) * (cum_trusted[-1] ** -0.5 + cum_total[-1] ** -0.5)
    trusted_cdf = (cum_trusted / cum_trusted[-1])[cum_trusted > 0]
    total_cdf = (cum_total / cum_total[-1])[cum_trusted > 0]
    best_bin = np.argmin((total_cdf + margin) / trusted_cdf)
    return float(min(total_cdf[best_bin] / trusted_cdf[best_bin], 1.0))
