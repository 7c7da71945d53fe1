"""Quality rules with thresholds derived from the quartiles of each language and source instead of fixed cutoffs.

Long words are normal in German and symbols are normal in code, so each document is compared with its own group.
These functions take the output of ``with_text_statistics`` and do not need the text column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from wayline.llm import quantile_sketch
from wayline.llm.columns import unique_column_name
from wayline.operators.joins import prepare_lookup_table
from wayline.storage import checkpoint

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
GROUP = ("lang", "source")


@dataclass(frozen=True)
class QualityRule:
    """Per-group outlier check on a SQL ratio of text statistics. Flags high values, and low ones too if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range (IQR) for low-variance groups, such as a group of duplicates.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        least_spread=0.4,
        two_sided=True,
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", least_spread=0.02),
    QualityRule(
        "signs", "try_divide(n_stops + n_other_signs, word_chars)", least_spread=0.02
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", least_spread=0.04),
    QualityRule("digits", "try_divide(n_digits, word_chars)", least_spread=0.04),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", least_spread=0.1
    ),
    QualityRule("echoed_words", "try_divide(n_echo_words, n_words)", least_spread=0.03),
)


def apply_quality_rules(
    doc_stats: DataFrame,
    group_cols: Sequence[str] = GROUP,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (rule names) and ``kept``, which is true if all checks pass.

    The base check fails texts with fewer than ten words, including null and empty texts, or with over 20% repeated
    words. A rule fails if its ratio is more than ``iqr_multiplier`` IQRs outside the quartiles of the document's
    group; a ratio exactly at the threshold passes. Ratios are noisier for short texts, so below the group's median
    length the margin is scaled by ``sqrt(median length / length)``.

    Quartiles are computed from all of ``doc_stats``, counting duplicates, or from ``sketches`` that include it. Null
    is a valid group value. All rows are preserved, empty input gives empty output, and existing columns with the
    output names are replaced.
    """
    sketches = sketch_ratios(doc_stats, group_cols) if sketches is None else sketches
    baseline_col = unique_column_name(doc_stats, "norms")
    baselines = prepare_lookup_table(
        compute_group_quartiles(sketches, min_documents)
    ).select(struct("*").alias(baseline_col))
    joined = doc_stats.join(
        baselines, _group_key(group_cols) == col(baseline_col)["group"], "left"
    )

    quartiles = col(baseline_col)["quartiles"]
    n_words = col("n_words")
    multiplier = iqr_multiplier * sqrt(
        greatest(try_divide(quartiles["n_words"].median, n_words), lit(1.0))
    )
    failures = [
        when(_is_outlier(rule, quartiles[rule.name], multiplier), rule.name)
        for rule in QUALITY_RULES
    ]
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    results = joined.withColumns(
        {"base_failed": base_failed, "failed_rules": array_compact(array(*failures))}
    )
    return results.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    ).drop(baseline_col)


def sketch_ratios(doc_stats: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``measure``. Union the sketches of several batches to cover them all."""
    ratios = {"n_words": "double(n_words)"} | {
        rule.name: rule.ratio for rule in QUALITY_RULES
    }
    entries = [
        struct(lit(name).alias("measure"), expr(ratio).alias("value"))
        for name, ratio in ratios.items()
    ]
    unpivoted = doc_stats.select(
        _group_key(group_cols).alias("group"), inline(array(*entries))
    )
    return quantile_sketch.sketch(unpivoted, ["group", "measure"], "value")


def compute_group_quartiles(sketches: DataFrame, min_documents: int = 30) -> DataFrame:
    """Return one row per ``group`` with a ``quartiles`` map keyed by measure.

    Groups smaller than ``min_documents`` fall back to the merged sketches of their language, then of the whole corpus.
    """
    rollup_keys = explode(
        expr("transform(sequence(0, size(group)), n -> slice(group, 1, n))")
    ).alias("pool")
    sketches = checkpoint(sketches)
    pooled = quantile_sketch.merge(
        sketches.select("*", rollup_keys), ["pool", "measure"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        pooled, ["pool", "measure"], {"low": 0.25, "median": 0.5, "high": 0.75}
    )
    quartile_map = map_from_entries(
        collect_list(struct("measure", struct("low", "median", "high")))
    )
    pools = quartiles.groupBy("pool").agg(
        F.max("n").alias("documents"), quartile_map.alias("quartiles")
    )
    eligible_pools = prepare_lookup_table(
        pools.filter((col("documents") >= min_documents) | (size("pool") == 0))
    )
    candidates = (
        sketches.select("group")
        .distinct()
        .select("group", rollup_keys)
        .join(eligible_pools, "pool")
    )
    return candidates.groupBy("group").agg(
        max_by("quartiles", size("pool")).alias("quartiles")
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    return array(*[col(name).cast("string") for name in group_cols]).cast(
        "array<string>"
    )


def _is_outlier(rule: QualityRule, quartiles: Column, multiplier: Column) -> Column:
    ratio = expr(rule.ratio)
    margin = multiplier * greatest(
        quartiles.high - quartiles.low, lit(rule.least_spread)
    )
    return (ratio > quartiles.high + margin) | (
        lit(rule.two_sided) & (ratio < quartiles.low - margin)
    )
