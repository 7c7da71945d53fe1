"""Plans that run each corpus operator with production settings on the ``documents`` table of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
    zeroifnull,
)

from wayline.llm import byte_bpe, secret_scan, toxicity
from wayline.llm.columns import in_fold
from wayline.llm.language import fit_language_models, identify_languages
from wayline.llm.mixing import mix_sources, token_count
from wayline.llm.ngram_model import fit_ngram_model, score_texts
from wayline.llm.quality_classifier import fit_quality_model, with_quality_score
from wayline.llm.quality_rules import apply_quality_rules
from wayline.llm.simhash import find_near_duplicate_groups
from wayline.llm.syncmers import with_fingerprints
from wayline.llm.text_statistics import with_text_statistics
from wayline.sources.tables import table_path
from wayline.storage import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Assumes a false negative costs three times as much as a false positive.
MIN_TOXIC_PROBABILITY = 0.25


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels for the annotated subset of documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(table_path(data_dir, "labels"))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,256-token byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return byte_bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's closed syncmers with their positions, and a digest of them."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint", "anchors"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample to 80% of the corpus size with near-uniform sources and at most 4 epochs, one row per occurrence."""
    mixed = mix_sources(read_documents(spark, data_dir))
    return mixed.select(
        "doc_id",
        "source",
        "weight",
        token_count("text").alias("n_tokens"),
        "epoch",
        "progress",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on two thirds of the corpus and marking the rest ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 3, 1)
    )
    predictions = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    shares = transform(
        "languages", lambda entry: format_string("%s:%.3f", entry.lang, entry.share)
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join(shares, ",").alias("languages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id", format_string("%016x", "simhash").alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, covered character count, and digests of its token ids and decoded bytes."""
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir),
        load_standard_vocabulary(),
        offsets=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("token_ends", lit(-1))).alias("covered_chars"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positives in four fifths of the labels."""
    doc_stats = _materialize_document_stats(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 5, 0)
    )
    labelled = doc_stats.join(read_labels(spark, data_dir), "doc_id", "left")
    model = fit_quality_model(labelled, trusted=expr("quality = 1 AND NOT held_out"))
    return with_quality_score(doc_stats, model, threshold=0.3).select(
        "doc_id", "held_out", "score", "predicted"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's severity from 0 (clean) to 3. The binary labels are converted to grades first."""
    docs = read_documents(spark, data_dir)
    examples = toxicity.labelled_examples(
        docs, read_labels(spark, data_dir), grade="toxic"
    )
    scored = toxicity.with_severity(
        docs, toxicity.fit_severity(toxicity.grade_by_intensity(examples))
    )
    is_toxic = col("toxic_chance") >= MIN_TOXIC_PROBABILITY
    return scored.select(
        "doc_id", is_toxic.alias("toxic"), "toxic_chance", "severity", "grade"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of those that match a known pattern."""
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.find_secrets(
        docs, secret_scan.fit_secret_models(secret_scan.generate_labelled_tokens(docs))
    )
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_spans, known_kinds),
        sha2(secret_scan.format_spans(filter_spans(*known_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    results = apply_quality_rules(_materialize_document_stats(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 7, 2)
    )
    model = fit_ngram_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model, keep=("doc_id", "held_out"))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _materialize_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the statistics without the text column, so fitting and scoring share one scan of the corpus."""
    return materialize(
        with_text_statistics(read_documents(spark, data_dir)).drop("text"),
        "text-statistics",
    )


PLANS = (
    document_fingerprints,
    temperature_mix,
    document_languages,
    simhash_groups,
    token_round_trip,
    quality_scores,
    toxicity_grades,
    secret_spans,
    quality_verdicts,
    language_model_scores,
)
