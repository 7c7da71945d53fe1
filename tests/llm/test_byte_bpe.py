"""Tests for byte-level BPE, using reference tokenizers and round-trip checks."""

from __future__ import annotations

import os
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import records
from wayline.execution import create_local_df
from wayline.llm import byte_bpe
from wayline.llm.plans import load_standard_vocabulary

# Fragments for building fuzz inputs, chosen to cover every branch of the split pattern.
WHITESPACE_CHARS = " " * 9 + "\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"'!.7٣é漢😀—¿\u0301", "'s", "'ll", "the", "Ab"]
FUZZ_TEXTS = [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40)) for seed in range(2000)
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def assert_round_trips(rows: list[dict]) -> None:
    encoding = brute_force.load_reference_encoding()
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_edge_case_documents_round_trip(odd_docs, vocabulary):
    docs = with_conflicting_columns(odd_docs, "token_ids", "decoded_text", "computed")
    rows = records(byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary))
    assert len(rows) == len(make_edge_case_rows())
    assert_round_trips(rows)


def test_chunking_does_not_change_tokens(spark, vocabulary):
    assert_round_trips(
        records(
            byte_bpe.decode(
                byte_bpe.encode(documents(spark, FUZZ_TEXTS), vocabulary), vocabulary
            )
        )
    )


def test_offsets_match_unchunked_encoding(spark, vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    for row in sort_by_id(
        byte_bpe.encode(
            documents(spark, [*EDGE_CASE_TEXTS, *FUZZ_TEXTS[:300]]),
            vocabulary,
            offsets=True,
        )
    ):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"] or "").offsets
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary
):
    token_ids = brute_force.load_reference_encoding().encode_ordinary("a😀")
    tokens_df = create_local_df(
        spark,
        zip([token_ids, token_ids[:-1], [-1, None, 10**6], [], None]),
        "token_ids array<long>",
    )
    assert len(token_ids) == 3
    decoded = [
        row.decoded_text for row in byte_bpe.decode(tokens_df, vocabulary).collect()
    ]
    assert decoded == ["a😀", "a\ufffd", "\ufffd" * 3, "", ""]


def test_empty_input_returns_empty_output(no_docs, vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(no_docs, vocabulary, offsets=True), vocabulary
    ).isEmpty()


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [("YQ== 0\nYg== 2\n", "without gaps"), ("YQ== 0\n", "single bytes")],
)
def test_rejects_incomplete_vocabulary(tmp_path, lines, complaint):
    (tmp_path / "ranks").write_text(lines)
    with pytest.raises(ValueError, match=complaint):
        byte_bpe.read_vocabulary(str(tmp_path / "ranks"))
