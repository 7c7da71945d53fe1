"""Tests for the corpus plans, run against the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from statistics import fmean

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.corpora import sort_by_id
from tests.support import assert_same_rows
from wayline.llm import plans, plans_sql
from wayline.llm.__main__ import main
from wayline.sources.tables import table_path


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return sort_by_id(
        plans.read_documents(spark, sample_dir).join(
            plans.read_labels(spark, sample_dir), "doc_id", "left"
        )
    )


@pytest.fixture
def beside_docs(spark, sample_dir, docs):
    """Return a function that runs a plan and pairs each document with its single output row."""
    return lambda plan: list(
        zip(docs, sort_by_id(plan(spark, sample_dir)), strict=True)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def test_cli_writes_syncmers_for_every_document(spark, sample_dir, docs, tmp_path):
    main(["document_fingerprints", sample_dir, str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/document_fingerprints").drop(
        "fingerprint"
    )
    assert_same_rows(
        output_df,
        [(doc["doc_id"], brute_force.find_syncmers(doc["text"])) for doc in docs],
    )


def test_temperature_mix_nearly_fills_token_budget(spark, sample_dir, docs):
    token_counts = {
        doc["doc_id"]: len(brute_force.words(doc["text"])) + 1 for doc in docs
    }
    sampled_tokens = sum(
        token_counts[row.doc_id]
        for row in plans.temperature_mix(spark, sample_dir).collect()
    )
    assert 0.5 < sampled_tokens / sum(token_counts.values()) <= 0.8


def test_predicts_language_of_held_out_documents(beside_docs):
    pairs = beside_docs(plans.document_languages)
    assert all(row["held_out"] == (get_fold(doc, 3) == 1) for doc, row in pairs)
    assert (
        fmean(doc["lang"] == row["lang_pred"] for doc, row in pairs if row["held_out"])
        > 0.97
    )


def test_simhash_groups_match_all_pairs_reference(beside_docs, docs):
    fingerprints = {doc["doc_id"]: brute_force.simhash(doc["text"]) for doc in docs}
    component_ids = brute_force.find_connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows([row for _, row in beside_docs(plans.simhash_groups)], expected)


def test_token_digests_match_reference_encoder(beside_docs):
    encoding = brute_force.load_reference_encoding()
    for doc, row in beside_docs(plans.token_round_trip):
        ids = encoding.encode_ordinary(doc["text"])
        text = doc["text"]
        assert list(row.values())[1:] == [
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text),
            len(text),
        ]


def test_predicts_quality_of_held_out_documents(beside_docs):
    pairs = beside_docs(plans.quality_scores)
    assert all(row["held_out"] == (get_fold(doc, 5) == 0) for doc, row in pairs)
    eval_pairs = [
        (doc, row)
        for doc, row in pairs
        if doc["quality"] == 0 or (doc["quality"] == 1 and row["held_out"])
    ]
    assert fmean(doc["quality"] == row["predicted"] for doc, row in eval_pairs) > 0.9


def test_toxic_documents_have_higher_severity_than_clean_documents(beside_docs):
    pairs = beside_docs(plans.toxicity_grades)
    clean_mean, toxic_mean = (
        fmean(row["severity"] for doc, row in pairs if doc["toxic"] == label)
        for label in (0, 1)
    )
    assert clean_mean < 0.1 and toxic_mean > 0.5


def test_secret_digests_match_regex_reference(beside_docs):
    for doc, row in beside_docs(plans.secret_spans):
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_known_secrets(doc["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(spans)) and set(spans) <= set(
            row["spans"].split(",")
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)


def test_base_quality_counts_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
        expected = conn.sql(plans_sql.BASE_QUALITY_COUNTS)
        assert_same_rows(
            plans.quality_verdicts(spark, sample_dir).select(*expected.columns),
            expected.fetchall(),
        )


def test_language_model_excludes_held_out_documents_from_training(beside_docs, docs):
    model = brute_force.TrigramModel(
        doc["text"] for doc in docs if get_fold(doc, 7) != 2
    )
    for doc, row in beside_docs(plans.language_model_scores):
        expected = model.scores(doc["text"]) | {
            "train_tokens": model.tokens,
            "held_out": get_fold(doc, 7) == 2,
        }
        assert row["score"] == pytest.approx(
            expected.pop("score"), abs=row["n_tokens"] / 128
        )
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
