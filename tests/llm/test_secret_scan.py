"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import string
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import records
from wayline.execution import create_local_df
from wayline.llm.secret_scan import (
    find_secrets,
    fit_secret_models,
    generate_labelled_tokens,
)

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SECRET_KEYWORDS = ["token", "Api_Key", "PASSWD", "ſecret", "to\u212aen"]
TEXT_FRAGMENTS = [
    *SECRET_KEYWORDS,
    *"=: \"'\né😀",
    " = ",
    "abc",
    "x1/y2.",
    HEX[:12],
    ACCESS_KEY,
]
IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "get_user_account_settings",
    "MAXIMUM_CONNECTION_TIMEOUT",
    "src/main/resources/application",
    "internationalization",
    "content-security-policy",
    "4111111111111111",
    "--------------------",
]


@pytest.fixture(scope="module")
def models(odd_docs):
    return fit_secret_models(
        generate_labelled_tokens(
            with_conflicting_columns(odd_docs, "words", "token", "seed")
        )
    )


def test_known_secret_patterns_match_brute_force(spark, models):
    texts = [
        "".join(Random(seed).choices(TEXT_FRAGMENTS, k=40)) for seed in range(500)
    ] + [f"{LONG_TEXT} token={HEX}"]
    kinds = set()
    for row in sort_by_id(find_secrets(documents(spark, texts), models)):
        matches = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] != "random"
        ]
        assert matches == brute_force.find_known_secrets(row["text"])
        kinds |= {kind for kind, *_ in matches}
    assert kinds == {"assign", "access", "hex"}


def test_detects_random_strings_and_ignores_identifiers(spark, models):
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ] + ["0123456789ABCDEF"]
    keys = [
        "".join(Random(seed).choices(alphabets[seed % 4], k=32)) for seed in range(200)
    ]
    snake_case_names = [
        "_".join(prose(seed, 6).rstrip(".").split()) for seed in range(300, 400)
    ]
    rows = sort_by_id(
        find_secrets(
            documents(
                spark,
                [f"é {token}." for token in keys + IDENTIFIERS + snake_case_names],
            ),
            models,
        )
    )
    expected = [{"kind": "random", "start": 2, "end": 34, "value_start": 2}]
    assert sum(row["secrets"] == expected for row in rows[:200]) >= 196
    assert [row["text"] for row in rows[200:] if row["secrets"]] == []


def test_detects_short_random_passwords(spark, models):
    passwords = [
        "".join(Random(seed).choices(string.ascii_letters + string.digits, k=14))
        for seed in range(200)
    ]
    rows = sort_by_id(
        find_secrets(
            documents(spark, [f"é {password}." for password in passwords]), models
        )
    )
    assert sum(row["redacted_text"] == "é [REDACTED]." for row in rows) >= 160


def test_ignores_short_words_unseen_in_training(spark, models):
    text = "All rights reserved. Copyright 2024-01-15, HTTPS sha256 utf-8 x86_64 rhythm knights awkward Zurich"
    assert (
        sort_by_id(find_secrets(documents(spark, [text]), models))[0]["redacted_text"]
        == text
    )


def test_detects_keys_embedded_in_long_paths_and_identifiers(spark, models):
    first_key = "q7ZxK2vB9mWj4TfR8yHc"
    second_key = "Xw3Jp6Lz0QgV5nYk1FdM"
    path = "/".join(IDENTIFIERS[1:6])
    texts = [
        f"é {path}{sep}{first_key}{sep}{path}{sep}{second_key}"
        for sep in ("/", "_", "-", "")
    ]
    for row in sort_by_id(find_secrets(documents(spark, texts), models)):
        matches = [row["text"][span["start"] : span["end"]] for span in row["secrets"]]
        assert (
            len(matches) == 2 and first_key in matches[0] and second_key in matches[1]
        )
        assert row["redacted_text"].count("/".join(IDENTIFIERS[2:5])) == 2


def test_redaction_replaces_only_values_and_merges_overlapping_spans(spark, models):
    (row,) = sort_by_id(
        find_secrets(
            documents(spark, [f'😀 token = "{HEX}", {ACCESS_KEY} passwd: short']),
            models,
        )
    )
    assert [span["kind"] for span in row["secrets"]] == ["assign", "hex", "access"]
    assert row["redacted_text"] == '😀 token = "[REDACTED]", [REDACTED] passwd: short'


def test_edge_case_documents_are_unchanged(odd_docs, models):
    rows = records(
        find_secrets(
            with_conflicting_columns(odd_docs, "secrets", "redacted_text"), models
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    assert [
        row["doc_id"]
        for row in rows
        if row["secrets"] or row["redacted_text"] != row["text"]
    ] == []


def test_training_accepts_empty_corpus_but_rejects_single_class(spark, no_docs):
    assert find_secrets(
        no_docs, fit_secret_models(generate_labelled_tokens(no_docs))
    ).isEmpty()
    with pytest.raises(ValueError, match="both"):
        fit_secret_models(
            create_local_df(
                spark,
                [("name", False), ("other", None)],
                "token string, is_secret boolean",
            )
        )
