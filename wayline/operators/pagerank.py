"""PageRank with either a fixed iteration count or a guaranteed error bound.

All ranks are initialized to 1. In each iteration, a vertex distributes its rank across its outgoing edges in
proportion to their positive weights, and its new rank is ``reset + (1 - reset) * sum(incoming contributions)``.
Dangling vertices contribute nothing, ranks are not normalized, and edges with an unknown endpoint are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wayline.operators.graph import Graph
from wayline.operators.joins import prepare_lookup_table
from wayline.operators.supersteps import SendMessages, sending_along
from wayline.storage import checkpoint

STEPS_PER_EXTRAPOLATION = 8


def pagerank_steps(
    graph: Graph, weight: Column, steps: int = 1, reset: float = 0.15
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after ``steps`` iterations. ``steps`` must be at least 1."""
    if steps < 1:
        raise ValueError(f"PageRank takes at least one step, not {steps}")
    transitions = _transition_weights(graph, weight)
    ranks = transitions.groupBy(col("dst").alias("id")).agg(_next_rank("1", reset))
    if steps > 1:
        with sending_along(transitions) as send_messages:
            for _ in range(steps - 1):
                ranks = _run_step(send_messages, ranks, reset)
    return graph.vertices.join(ranks, "id")


def pagerank(
    graph: Graph, weight: Column, reset: float = 0.15, relative_error: float = 1e-4
) -> DataFrame:
    """Return each ``id`` with its ``pagerank``, within ``relative_error`` of the fixed point of ``pagerank_steps``.

    The error bound holds once an iteration changes no rank by more than ``relative_error * reset``. Power iteration
    alone can take dozens of passes over the edges, so the checkpointed ranks are pivoted and extrapolated every few
    iterations to accelerate convergence.
    """
    rank_cols = [f"rank{step}" for step in range(STEPS_PER_EXTRAPOLATION + 1)]
    ranks = graph.vertices.selectExpr("id", "1D AS pagerank")
    with sending_along(_transition_weights(graph, weight)) as send_messages:
        while True:
            history = [ranks]
            for _ in range(STEPS_PER_EXTRAPOLATION):
                history.append(_run_step(send_messages, history[-1], reset))
            step_dfs = [
                df.withColumn("step", lit(name)) for df, name in zip(history, rank_cols)
            ]
            pivoted = checkpoint(
                reduce(DataFrame.union, step_dfs)
                .groupBy("id")
                .pivot("step", rank_cols)
                .max("pagerank")
            )
            estimate_sql, max_delta = _extrapolate_ranks(pivoted, rank_cols)
            ranks = pivoted.selectExpr("id", f"{estimate_sql} AS pagerank")
            if max_delta <= relative_error * reset:
                return ranks


def _transition_weights(graph: Graph, weight: Column) -> DataFrame:
    """Normalize edge weights per source as ``share``. Zero-weight self-loops keep every vertex in each iteration."""
    edges = checkpoint(
        graph.without_loose_edges().edges.select("src", "dst", weight.alias("weight"))
    )
    totals = prepare_lookup_table(
        edges.groupBy("src").agg(F.sum("weight").alias("total"))
    )
    transitions = edges.join(totals, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )
    return transitions.union(graph.vertices.selectExpr("id", "id", "0D"))


def _run_step(send_messages: SendMessages, ranks: DataFrame, reset: float) -> DataFrame:
    return checkpoint(
        send_messages(ranks).groupBy("id").agg(_next_rank("pagerank", reset))
    )


def _next_rank(rank_sql: str, reset: float) -> Column:
    if not 0 < reset <= 1:
        raise ValueError(
            f"the reset probability must be above 0 and at most 1, not {reset}"
        )
    return expr(f"{reset}D + (1 - {reset}D) * sum({rank_sql} * share) AS pagerank")


def _extrapolate_ranks(ranks: DataFrame, rank_cols: Sequence[str]) -> tuple[str, float]:
    """Return the SQL expression for the best rank estimate and the maximum delta of the iteration producing it.

    The update is affine, so the delta of a weighted combination of ranks is the same combination of their deltas.
    Extrapolation is used only if its L1 delta is smaller than the last iteration's, so it never slows convergence.
    """
    deltas = [f"({curr} - {prev})" for prev, curr in pairwise(rank_cols)]
    weights = _extrapolation_weights(ranks, deltas)

    def build_weighted_sum(terms: Sequence[str]) -> str:
        return " + ".join(
            f"{weight!r}D * {term}" for weight, term in zip(weights, terms)
        )

    last_col = rank_cols[-1]
    # Combine offsets from the last rank so that large weights do not amplify rounding errors.
    extrapolated_sql = f"{last_col} + " + build_weighted_sum(
        [f"({name} - {last_col})" for name in rank_cols[1:]]
    )
    delta_by_estimate = {
        last_col: deltas[-1],
        extrapolated_sql: build_weighted_sum(deltas),
    }
    norms = [
        f"array(nvl(sum(abs({delta})), 0), nvl(max(abs({delta})), 0))"
        for delta in delta_by_estimate.values()
    ]
    (_, max_delta), estimate_sql = min(
        zip(ranks.selectExpr(*norms).first(), delta_by_estimate)
    )
    return estimate_sql, max_delta


def _extrapolation_weights(ranks: DataFrame, deltas: Sequence[str]) -> list[float]:
    """Return weights that sum to 1 and minimize the squared delta, using reduced rank extrapolation (Eddy, 1979)."""
    index_pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    dot_products = ranks.selectExpr(
        *[f"nvl(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in index_pairs]
    ).first()
    gram = np.zeros((len(deltas), len(deltas)))
    for (i, j), dot_product in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product
    ridge = 1e-14 * np.eye(len(deltas))
    weights = np.linalg.solve(
        gram / (np.trace(gram) or 1.0) + ridge, np.ones(len(deltas))
    )
    return (weights / weights.sum()).tolist()
