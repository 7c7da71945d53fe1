"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records
from wayline.execution import create_local_df
from wayline.llm.plans import DOCUMENT_SCHEMA

# Dummy credential for testing only.
FAKE_SECRET = "password = made-up-Pa55word"


@pytest.fixture(scope="module")
def clashing_docs(odd_docs):
    return with_conflicting_columns(
        odd_docs, "score", "lang_pred", "simhash", "secrets", "epoch", "token_ids"
    )


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    web_rows = [(n, prose(n), "aa", "web") for n in range(100)]
    book_rows = [(100 + n, prose(n, lang="bb"), "bb", "books") for n in range(10)]
    dirty_rows = [
        (200, "12345 !!!", "bb", "books"),
        (201, "γλώσσα άγνωστη εντελώς", None, "books"),
        (202, book_rows[0][1], "bb", "books"),
        (203, book_rows[1][1].replace("\n", "  "), "bb", "books"),
        (204, f"{prose(204, lang='bb')} {FAKE_SECRET}", None, "books"),
    ]
    rows = [(*row, len(row[1])) for row in web_rows + book_rows + dirty_rows]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = records(corpus_pipeline.run(spark, str(tmp_path)))
    encoding = brute_force.load_reference_encoding()

    doc_counts = Counter(row["doc_id"] for row in result)
    texts_by_id = {row[0]: row[1] for row in rows}
    assert {doc_id for doc_id in doc_counts if doc_id >= 100} == {*range(100, 110), 204}
    assert (
        min(doc_counts[doc_id] for doc_id in range(100, 110)) > 1
        and 30 < len(doc_counts.keys() & range(100)) < 70
    )
    for row in result:
        assert encoding.decode(row["token_ids"]) == texts_by_id[row["doc_id"]].replace(
            FAKE_SECRET, "password = [REDACTED]"
        )
        assert row["decodes_to_text"] and row["lang"] == (
            "aa" if row["source"] == "web" else "bb"
        )


def test_language_stage_keeps_edge_case_documents_containing_prose(
    spark, clashing_docs
):
    result = records(corpus_pipeline.keep_known_languages(spark, clashing_docs, ""))
    expected = Counter(
        text for _, text, *_ in make_edge_case_rows() if text and text.endswith(".")
    )
    assert (
        expected <= Counter(row["text"] for row in result)
        and tuple(result[0]) == corpus_pipeline.COLUMNS
    )
    assert all(any(map(str.isalpha, row["text"])) and row["lang"] for row in result)


def test_dedup_stage_removes_duplicate_edge_case_documents(spark, clashing_docs):
    expected = {
        row for row in make_edge_case_rows() if brute_force.words(row[1]) or row[0] == 0
    }
    assert_same_rows(
        corpus_pipeline.keep_one_of_each_group(spark, clashing_docs, ""), expected
    )


def test_redaction_stage_leaves_edge_case_documents_unchanged(spark, clashing_docs):
    assert_same_rows(
        corpus_pipeline.redact_secrets(spark, clashing_docs, ""), make_edge_case_rows()
    )


def test_mixing_stage_upsamples_small_edge_case_sources(spark, clashing_docs):
    row_counts = Counter(
        map(
            tuple,
            corpus_pipeline.mix_to_target_weights(spark, clashing_docs, "").collect(),
        )
    )
    assert (
        row_counts.keys() <= set(make_edge_case_rows()) and row_counts[(None,) * 5] == 4
    )
    assert LONG_TEXT not in [text for _, text, *_ in row_counts]


def test_tokenization_stage_encodes_all_edge_case_documents(spark, clashing_docs):
    encoding = brute_force.load_reference_encoding()
    tokens_df = corpus_pipeline.tokenize(spark, clashing_docs, "")
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or "")), True)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        tokens_df.select("doc_id", "n_tokens", "decodes_to_text"), expected
    )


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
