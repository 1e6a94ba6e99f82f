"""Tests for language identification on held-out documents. The languages are synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import sorted_tuples
from tests.llm.corpus import create_df, generate_text, read_sample_rows
from tillbook.llm import language, queries

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Two related languages that differ by one syllable, one from another family, and a language isolate.
SYLLABLES = {
    "es": "la do ra mi co ta es ña",
    "pt": "la do ra mi co ta es ão",
    "de": "sch ei ung keit ver ge",
    "xx": "ку ма ри то",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [rows[0]] * 200 + [
        (None, None, "fr"),
        (1, "123", "fr"),
        (2, "unlabelled", None),
    ]
    return language.train(create_df(spark, rows, LABELLED_SCHEMA), sample_size=20)


def test_classifies_by_family_then_by_language(spark, model):
    assert dict(
        zip(model.families.classes, (classifier.classes for classifier in model.within))
    ) == {
        "germanic": ["de"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    rows = [
        (n, generate_text(n, 15, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(50, 70)
    ]
    predictions_df = language.identify_language(
        create_df(spark, rows, LABELLED_SCHEMA), model
    )
    assert predictions_df.filter(
        "lang != lang_pred OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mostly_german = generate_text(1, 2000, SYLLABLES["es"]) + generate_text(
        2, 400_000, SYLLABLES["de"]
    )
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "12 + ½ 🙂", "x"),
        (None, mostly_german, "x"),
    ]
    predictions_df = language.identify_language(
        create_df(spark, rows, "doc_id long, text string, score string"), model
    )
    (_, long_text_lang, _), *non_alphabetic_rows = sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert long_text_lang == "de"
    assert non_alphabetic_rows == [(doc_id, "und", 0) for doc_id in (1, 2, 3)]


def test_filter_returns_passing_rows_unchanged(spark, model):
    valid_row = (1, generate_text(99, 30, SYLLABLES["pt"]), "own")
    docs_df = create_df(
        spark,
        [valid_row, valid_row, (2, "42", "own")],
        "doc_id long, text string, score string",
    )
    assert sorted_tuples(language.filter_by_language_score(docs_df, model)) == [
        valid_row,
        valid_row,
    ]


@pytest.mark.parametrize(
    ("label", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_trains_with_single_language_or_no_labels(spark, label, expected):
    docs_df = create_df(spark, [(1, "word", label)], LABELLED_SCHEMA)
    trained_model = language.train(docs_df)
    assert sorted_tuples(
        language.identify_language(docs_df, trained_model), "lang_pred", "score"
    ) == [expected]
    assert language.filter_by_language_score(docs_df, trained_model).count() == 1
    assert language.identify_language(docs_df.limit(0), trained_model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(sample_dir("sf0.01"), "documents")
    }
    held_out_rows = (
        queries.languages(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    assert len(held_out_rows) > 150
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
