"""Corpus preprocessing pipeline: language ID, near-deduplication, secret redaction, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. It reads the
``documents`` columns and drops any extra columns, regardless of name. Every stage returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from wayline.llm import byte_bpe, secret_scan
from wayline.llm.blocks import sanitize_text
from wayline.llm.language import fit_language_models, identify_languages
from wayline.llm.mixing import mix_sources
from wayline.llm.plans import read_documents, load_standard_vocabulary
from wayline.llm.simhash import drop_near_duplicates
from wayline.session import build_session
from wayline.storage import materialize, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages, and set ``lang`` to the prediction.

    Documents with null text or no letters are dropped. If no document has a language label, the result is empty.
    """
    predictions_df = identify_languages(
        docs.select(*COLUMNS), fit_language_models(docs)
    )
    accepted_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicates, identical rows and blank texts, keeping the row with the lowest ID per group."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    models = secret_scan.fit_secret_models(secret_scan.generate_labelled_tokens(docs))
    scanned_df = secret_scan.find_secrets(docs.select(*COLUMNS), models)
    n_chars = when(size("secrets") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    return scanned_df.withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    ).select(*COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, with one row per sampled copy. Null counts as a source."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null or empty text) and flag whether it round-trips losslessly."""
    hashed_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(sanitize_text("text"), 256).alias("text_sha256"),
    )
    tokenized_df = byte_bpe.encode(
        hashed_df, load_standard_vocabulary(), round_trip=True
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    is_lossless = (sha2("decoded_bytes", 256) == col("text_sha256")).alias(
        "decodes_to_text"
    )
    return tokenized_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "text_sha256", is_lossless
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output_folder", help="where the table 'tokens' is written")
    chosen = parser.parse_args()
    write_table(
        run(build_session("wayline corpus pipeline"), chosen.data_dir),
        chosen.output_folder,
        "tokens",
    )
