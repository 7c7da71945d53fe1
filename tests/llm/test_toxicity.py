"""Tests for toxicity severity grading with ordinal regression."""

from __future__ import annotations

from itertools import pairwise
from random import Random
from statistics import fmean

import numpy as np
import pytest

from tests.llm.corpora import (
    WORDS,
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records
from wayline.execution import create_local_df
from wayline.llm import toxicity

# Synthetic insults, and the number appended to a 100-word text for each grade.
INSULTS = ["grobnik", "Zlurb!", "“vexil”", "DRANG"]
INSULTS_BY_GRADE = [0, 2, 4, 12]
EXAMPLE_SCHEMA = "text string, grade int"


def make_graded_text(seed: int, grade: int) -> str:
    """Generate a text of the given severity grade. The base prose depends only on the seed."""
    return " ".join(
        [prose(seed, 100), *Random(seed).sample(INSULTS * 3, INSULTS_BY_GRADE[grade])]
    )


def test_predicts_grades_for_held_out_texts(spark):
    examples_df = create_local_df(
        spark,
        [(make_graded_text(n, n % 4), n % 4) for n in range(1000, 1400)],
        EXAMPLE_SCHEMA,
    )
    model = toxicity.fit_severity(examples_df.coalesce(2), max_examples=300)
    rows = sort_by_id(
        toxicity.with_severity(
            documents(spark, [make_graded_text(n, n % 4) for n in range(200)]), model
        )
    )
    assert (
        all(lower < higher for lower, higher in pairwise(model.thresholds))
        and len(model.thresholds) == 3
    )
    assert all((row["toxic_chance"] > 0.5) == (row["doc_id"] % 4 > 0) for row in rows)
    assert sum(row["grade"] == row["doc_id"] % 4 for row in rows) >= 190
    assert [
        fmean(row["severity"] for row in rows[grade::4]) for grade in range(4)
    ] == pytest.approx(range(4), abs=0.15)


def test_detects_unseen_inflections_of_insult(spark):
    def make_inflected_text(seed: int) -> str:
        return prose(seed, 100) + (" Gröbnik" + WORDS["cc"][seed]) * (seed % 2)

    model = toxicity.fit_severity(
        create_local_df(
            spark,
            [(make_inflected_text(n), n % 2) for n in range(100, 300)],
            EXAMPLE_SCHEMA,
        )
    )
    rows = sort_by_id(
        toxicity.with_severity(
            documents(spark, [*map(make_inflected_text, range(40)), "gröbste Sorte"]),
            model,
        )
    )
    assert model.terms[0] == "gröbnik-" and all(
        row["grade"] == row["doc_id"] % 2 for row in rows
    )


def test_word_matches_only_its_highest_ranked_term(spark):
    model = toxicity.SeverityModel(
        ["grobnik", "grob-"], np.array([2.0, 2 + np.log(3)]), np.array([2.0])
    )
    texts = ["ka " * 49 + word for word in ("grobnik", "grobniks", "grob", "gro")]
    probabilities = [
        row["toxic_chance"]
        for row in sort_by_id(toxicity.with_severity(documents(spark, texts), model))
    ]
    assert probabilities == pytest.approx([0.5, 0.75, 0.75, 1 / (1 + np.exp(2))])


def test_severity_is_sum_of_grade_exceedance_probabilities(spark):
    model = toxicity.SeverityModel(
        ["grobnik"], np.array([2.0]), np.array([2 - np.log(3), 2.0, 2 + np.log(4)])
    )
    (row,) = sort_by_id(
        toxicity.with_severity(documents(spark, ["ka " * 49 + "grobnik"]), model)
    )
    assert (row["severity"], row["grade"], row["toxic_chance"]) == pytest.approx(
        (0.75 + 0.5 + 0.2, 1, 0.75)
    )


def test_converts_binary_labels_to_grades_by_abusive_word_count(spark):
    graded = [
        (make_graded_text(seed, grade), grade)
        for seed in range(50)
        for grade in range(4)
    ]
    binary_df = create_local_df(
        spark, [(text, min(grade, 1)) for text, grade in graded], EXAMPLE_SCHEMA
    )
    assert_same_rows(
        toxicity.grade_by_intensity(binary_df.coalesce(2), cuts=(2, 4)), graded
    )


def test_training_and_scoring_handle_edge_case_documents(spark, odd_docs):
    docs = with_conflicting_columns(odd_docs, "grade", "severity", "id", "words")
    label_rows = [(0, 0), (1, 1), (9, 0), (50, 0), (51, 1), (3, None), (None, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    examples_df = toxicity.labelled_examples(docs, labels_df, "toxic")
    assert sorted(row.grade for row in examples_df.select("grade").collect()) == [
        0,
        0,
        1,
        1,
        1,
    ]
    rows = records(
        toxicity.with_severity(
            docs, toxicity.fit_severity(toxicity.grade_by_intensity(examples_df))
        )
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row["toxic_chance"] <= row["severity"] <= 3 for row in rows
    )


def test_severity_is_zero_without_training_examples(spark, odd_docs, no_docs):
    model = toxicity.fit_severity(
        toxicity.grade_by_intensity(create_local_df(spark, [], EXAMPLE_SCHEMA))
    )
    assert toxicity.with_severity(odd_docs, model).select(
        "severity", "grade"
    ).distinct().collect() == [(0.0, 0)]
    assert toxicity.with_severity(no_docs, model).isEmpty()
