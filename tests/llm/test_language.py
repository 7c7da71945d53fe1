"""Tests for language identification, including mixed-language documents."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import (
    WORDS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import records
from wayline.execution import create_local_df
from wayline.llm import markov
from wayline.llm.language import fit_language_models, identify_languages


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (prose(seed, 200, lang), lang) for lang in WORDS for seed in range(100, 110)
    ]
    return fit_language_models(
        create_local_df(spark, rows, "text string, lang string").coalesce(2)
    )


def get_language_shares(row: dict) -> dict[str, float]:
    return {entry["lang"]: entry["share"] for entry in row["languages"]}


def test_identifies_held_out_monolingual_texts(spark, models):
    expected_langs = [lang for lang in WORDS for _ in range(20)]
    texts = [prose(seed, 4 + seed, lang) for seed, lang in enumerate(expected_langs)]
    rows = sort_by_id(identify_languages(documents(spark, texts), models))
    assert [get_language_shares(row) for row in rows] == [
        {lang: 1.0} for lang in expected_langs
    ]
    assert [row["lang_pred"] for row in rows] == expected_langs and min(
        row["score"] for row in rows
    ) > 0.99


def test_estimates_language_shares_in_mixed_texts(spark, models):
    mixes = [{"bb": 140, "aa": 60}, {"cc": 100, "aa": 60, "bb": 40}]
    texts = [
        " ".join(prose(1, count, lang) for lang, count in mix.items()) for mix in mixes
    ]
    for row, mix in zip(
        sort_by_id(identify_languages(documents(spark, texts), models)), mixes
    ):
        assert get_language_shares(row) == pytest.approx(
            {lang: count / 200 for lang, count in mix.items()}, abs=0.01
        )
        assert list(get_language_shares(row)) == list(mix) and row[
            "score"
        ] == pytest.approx(get_language_shares(row)[row["lang_pred"]])


def test_detects_mix_of_four_known_languages_and_one_unknown(spark):
    def generate_text(seed: int, n_words: int, lang: str) -> str:
        to_armenian = str.maketrans("katomisuneryhw", "աբգդեզէըթժիլխծ")
        return (
            prose(seed, n_words, lang)
            if lang in WORDS
            else prose(seed, n_words).lower().translate(to_armenian)
        )

    mix = {"aa": 70, "bb": 50, "cc": 40, "dd": 25}
    rows = [(generate_text(100, 2_000, lang), lang) for lang in mix]
    language_models = fit_language_models(
        create_local_df(spark, rows, "text string, lang string")
    )
    text = " ".join(
        [
            *(generate_text(1, count, lang) for lang, count in mix.items()),
            *["γλώσσα"] * 15,
        ]
    )
    (row,) = sort_by_id(identify_languages(documents(spark, [text]), language_models))
    assert get_language_shares(row) == pytest.approx(
        {lang: count / 200 for lang, count in (mix | {"und": 15}).items()}, abs=0.01
    )
    assert row["score"] == pytest.approx(70 / 200, abs=0.01)


def test_penalty_suppresses_weakly_supported_language(spark, models):
    docs = documents(spark, [f"{prose(1)} schungkeit"])
    (strict,), (lenient,) = (
        sort_by_id(identify_languages(docs, models, penalty=penalty))
        for penalty in (12.0, 0.0)
    )
    assert (list(get_language_shares(strict)), list(get_language_shares(lenient))) == (
        ["aa"],
        ["aa", "bb"],
    )


def test_unknown_script_scores_zero(spark, models):
    (row,) = sort_by_id(
        identify_languages(documents(spark, ["γλώσσα άγνωστη εντελώς"]), models)
    )
    assert (
        row["lang_pred"] in WORDS
        and row["score"] == 0
        and get_language_shares(row) == {"und": 1.0}
    )


def test_unknown_script_is_not_assigned_to_high_cardinality_language(spark):
    # Synthetic text of random Han characters yields about a million distinct n-grams.
    han_chars = [chr(code_point) for code_point in range(0x4E00, 0x9FFF)]
    rows = [
        ("".join(Random(seed).choices(han_chars, k=4_000)), "zh") for seed in range(100)
    ] + [(prose(1), "aa")]
    language_models = fit_language_models(
        create_local_df(spark, rows, "text string, lang string").coalesce(2)
    )
    texts = [
        "γλώσσα άγνωστη εντελώς",
        "전혀 알려지지 않은 언어입니다",
        "ภาษาที่ไม่รู้จัก",
        rows[0][0][:50],
        prose(2),
    ]
    shares = [
        get_language_shares(row)
        for row in sort_by_id(
            identify_languages(documents(spark, texts), language_models)
        )
    ]
    assert shares == [{"und": 1.0}] * 3 + [{"zh": 1.0}, {"aa": 1.0}]


def test_results_are_unchanged_when_counts_exceed_broadcast_limit(
    odd_docs, no_docs, monkeypatch
):
    docs = with_conflicting_columns(
        odd_docs, "score", "row", "row_id", "computed", "block"
    )
    broadcast_rows = records(identify_languages(docs, fit_language_models(docs)))
    monkeypatch.setattr(markov, "MAX_BROADCAST_COUNTS", 10)
    stored_models = fit_language_models(docs)
    assert not isinstance(stored_models.counts, markov.Counts)
    assert sorted(records(identify_languages(docs, stored_models)), key=repr) == sorted(
        broadcast_rows, key=repr
    )
    assert identify_languages(no_docs, stored_models).isEmpty()


def test_breaks_ties_alphabetically(spark):
    tied_models = fit_language_models(
        create_local_df(
            spark, [(prose(1), "zz"), (prose(1), "yy")], "text string, lang string"
        )
    )
    (row,) = sort_by_id(identify_languages(documents(spark, [prose(1)]), tied_models))
    assert (row["lang_pred"], row["score"]) == ("yy", pytest.approx(0.5))


def test_fits_and_predicts_on_edge_case_documents(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "LANG_PRED", "computed", "label")
    rows = records(identify_languages(docs, fit_language_models(docs)))
    assert len(rows) == len(make_edge_case_rows()) and {
        row["computed"] for row in rows
    } == {"clash"}
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (("aa", "bb") if has_letter else ("und",))
            and 0 <= row["score"] <= has_letter
        )
    assert {row["lang_pred"] for row in rows if row["doc_id"] == 51} == {"bb"}


def test_handles_empty_input_and_empty_training_set(spark, no_docs, models):
    assert identify_languages(no_docs, models).isEmpty()
    assert identify_languages(
        documents(spark, ["kato"]), fit_language_models(no_docs)
    ).first()[-3:] == ("und", 0.0, [])


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        fit_language_models(spark.range(300).selectExpr("'kato' AS text", "id AS lang"))
