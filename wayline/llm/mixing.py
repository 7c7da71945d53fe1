"""Temperature mixing: upsample small sources within a token budget, using only built-in Spark functions.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps
the original distribution and 0 makes it uniform. A document has one token per word plus an end-of-document token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wayline.llm.columns import WORD_PATTERN, coalesce_empty, unique_column_name
from wayline.operators.joins import prepare_lookup_table
from wayline.operators.ranking import with_running_sums
from wayline.storage import checkpoint, materialize

# Each pass over the sources evaluates every midpoint reachable in the next few bisection steps.
_HALVINGS, _HALVINGS_PER_PASS = 21, 7
_MAX_DRAW = 2**63 - 1


@dataclass(frozen=True)
class MixingTarget:
    """Size and balance targets for a data mix.

    ``budget_share`` is the token budget as a multiple of the corpus size. ``entropy`` is the entropy of the source
    weights relative to a uniform distribution. ``max_epochs`` caps repetitions per source and overrides both.
    """

    budget_share: float = 0.8
    entropy: float = 0.98
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if self.budget_share <= 0 or self.max_epochs <= 0 or not 0 <= self.entropy <= 1:
            raise ValueError(
                f"budget and epochs must be positive and the entropy within 0 to 1: {self}"
            )


def mix_sources(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    seed: int = 0,
    block_tokens: int = 65_536,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row each time a document is sampled, with its ``epoch``, ``progress`` and source ``weight``.

    Each source is hashed into blocks of about ``block_tokens`` tokens, which are permuted independently per epoch.
    Sampling stops before the first document that would exceed the source's quota, so sample counts within a source
    differ by at most one. Epochs start at 0. Sorting by ``progress`` (0 to 1) interleaves the sources by weight.

    A null source is treated as a separate source, and null or empty text counts as one token. Documents are never
    truncated, so any longer than the quota are excluded. Rows with the same id (including null) and text are
    included or excluded together. Empty input gives empty output. Existing columns named like the added ones are
    overwritten.
    """
    # Use 64-bit hashes as source and block join keys: Spark builds much smaller hash tables for them than other keys.
    source_key = xxhash64(source)
    doc_hash = xxhash64(lit(seed), doc_id, text)
    sizes_df = materialize(
        docs.select(source_key, doc_hash, token_count(text)).toDF(
            "source", "draw", "tokens"
        ),
        "token-counts",
    )
    weights_df = compute_source_weights(sizes_df, target).withColumn(
        "blocks", ceil(col("tokens") / block_tokens)
    )
    sources_df = prepare_lookup_table(
        weights_df.select("source", "weight", "quota", "epochs", "blocks")
    )
    schedule_df = prepare_lookup_table(
        _schedule_blocks(sizes_df.join(sources_df, "source"), seed)
    )

    stats_col = unique_column_name(docs, "of_source")
    schedule_col = unique_column_name(docs, "visit")
    joined_df = docs.join(
        sources_df.select(struct("*").alias(stats_col)),
        source_key == col(stats_col).source,
    )
    in_block = (
        _block_id(source_key, doc_hash, col(stats_col).blocks)
        == col(schedule_col).block
    )
    sampled_df = joined_df.join(
        schedule_df.select(struct("*").alias(schedule_col)),
        in_block & (doc_hash <= col(schedule_col).last_draw),
    )
    new_cols = {
        "epoch": col(schedule_col).epoch,
        "progress": col(schedule_col).progress,
        "weight": col(stats_col).weight,
    }
    return sampled_df.withColumns(new_cols).drop(stats_col, schedule_col)


def token_count(text: str) -> Column:
    """Return a document's token count: its words plus an end-of-document token."""
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("long") + 1


def compute_source_weights(
    sizes_df: DataFrame, target: MixingTarget = MixingTarget()
) -> DataFrame:
    """Compute each source's total ``tokens``, ``weight``, ``quota`` and ``epochs``.

    Input rows need a ``source`` and positive ``tokens``. ``exponent`` is the lowest value at which the mix exceeds
    neither the target entropy nor the epoch limit. It is 1 if the original distribution is already uniform enough.
    """
    totals_df = checkpoint(
        sizes_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    budget_share = min(target.budget_share, target.max_epochs)
    exponent = _bisect_exponent(totals_df, budget_share, target)
    raw_weight = F.pow("tokens", exponent)
    total_tokens, norm = totals_df.agg(F.sum("tokens"), F.sum(raw_weight)).first()
    weight = raw_weight / lit(norm).cast("double")
    quota = least(
        F.round(weight * budget_share * (total_tokens or 0)),
        floor(col("tokens") * target.max_epochs),
    )
    weights_df = totals_df.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )
    return weights_df.withColumn("epochs", col("quota") / col("tokens"))


def _bisect_exponent(
    totals_df: DataFrame, budget_share: float, target: MixingTarget
) -> float:
    """Find the lowest exponent that satisfies the entropy and epoch limits.

    Bisection works because both the entropy and the smallest source's epochs decrease as the exponent increases.
    """
    tokens = col("tokens")
    exponent = col("exponent")
    norm = F.sum(tokens**exponent)
    entropy = log(norm) - exponent * F.sum(tokens**exponent * log(tokens)) / norm
    peak_epochs = budget_share * F.sum(tokens) * F.min(tokens) ** (exponent - 1) / norm
    exceeds_limits = (entropy > target.entropy * log(count("*")) + 1e-12) | (
        peak_epochs > target.max_epochs
    )
    low, width, num_intervals = 0.0, 1.0, 2**_HALVINGS_PER_PASS
    for _ in range(_HALVINGS // _HALVINGS_PER_PASS):
        width /= num_intervals
        midpoints = transform(
            sequence(lit(1), lit(num_intervals - 1)), lambda i: low + i * width
        )
        results = (
            totals_df.withColumn("exponent", explode(midpoints))
            .groupBy("exponent")
            .agg(exceeds_limits)
            .collect()
        )
        low = max([low, *[midpoint for midpoint, is_too_low in results if is_too_low]])
    return low + width


def _schedule_blocks(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, with ``last_draw`` as the inclusive document hash cutoff."""
    docs_df = sizes_df.withColumn(
        "block", _block_id(sizes_df.source, sizes_df.draw, sizes_df.blocks)
    )
    blocks_df = docs_df.groupBy("source", "block", "quota", "epochs").agg(
        F.sum("tokens").alias("tokens")
    )
    epochs = sequence(lit(0), floor("epochs").cast("int"))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    permuted_df = blocks_df.withColumn("epoch", explode(epochs)).withColumn(
        "place", sort_key
    )
    cumulative_df = with_running_sums(
        permuted_df, ["tokens"], ["epoch", "place", "block"], by=["source"]
    )
    eligible_df = cumulative_df.withColumn(
        "room", expr("quota - (running_tokens - tokens)")
    ).filter("room > 0")
    schedule_df = checkpoint(
        eligible_df.selectExpr(
            "source", "block", "epoch", "1 - room / quota AS progress", "room", "tokens"
        )
    )

    full_blocks_df = (
        schedule_df.filter("room >= tokens")
        .drop("room", "tokens")
        .withColumn("last_draw", lit(_MAX_DRAW))
    )
    partial_blocks_df = schedule_df.filter("room < tokens").drop("tokens")
    candidates_df = docs_df.join(
        prepare_lookup_table(partial_blocks_df.drop("source")), "block"
    )
    hash_totals_df = candidates_df.groupBy(*partial_blocks_df.columns, "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    # Each source has at most one partial block, so a window partition covers about ``block_tokens`` tokens.
    running_totals_df = hash_totals_df.withColumn(
        "filled", F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
    )
    within_quota = running_totals_df.filter("filled <= room").groupBy(
        "source", "block", "epoch", "progress"
    )
    return full_blocks_df.unionByName(
        within_quota.agg(F.max("draw").alias("last_draw"))
    )


def _block_id(source_key: Column, doc_hash: Column, num_blocks: Column) -> Column:
    return xxhash64(source_key, pmod(doc_hash, num_blocks))
