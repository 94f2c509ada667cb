"""Test language identification accuracy on held-out data and rejection of unsupported text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from registry_lake.llm import queries
from registry_lake.llm.language_id import (
    SampleLimits,
    select_threshold,
    fit_language_identifier,
    identify_languages,
)
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import SYLLABLES, generate_text

LABELLED = [
    (generate_text(seed, 60, language), language)
    for seed in range(30)
    for language in SYLLABLES
]
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(create_literal_df(spark, LABELLED, SCHEMA))


def test_held_out_accuracy_and_texts_without_letters(
    spark, corpus_dir, documents, texts
):
    actual = {
        row.doc_id: row
        for row in queries.predict_document_languages(spark, corpus_dir).collect()
    }
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[doc_id] or ""))
        )
        assert 0 <= row.score <= 1
    held_out = [
        (actual[row[0]], row[2])
        for row in documents
        if row[0] >= 0 and actual[row[0]].held_out
    ]
    assert (
        np.mean(
            [row.accepted and row.lang_pred == language for row, language in held_out]
        )
        >= 0.95
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(identifier):
    unsupported_texts = [
        "これは日本語の文章です",
        "Αυτό είναι ένα ελληνικό κείμενο",
        "12 + 3 = 15",
        "",
    ]
    assert (
        identifier.predict(pa.array(unsupported_texts)).field("accepted").to_pylist()
        == [False] * 4
    )


def test_prediction_uses_full_text_not_just_prefix(identifier):
    text = generate_text(100, 3000, "en") + " " + generate_text(101, 30_000, "de")
    assert identifier.predict(pa.array([text])).field("lang_pred").to_pylist() == ["de"]


def test_fit_ignores_row_order_duplicates_and_invalid_rows(spark, identifier):
    rows = [
        *LABELLED[::-1],
        *LABELLED[:1] * 200,
        (None, "xx"),
        ("123", "xx"),
        ("no label", None),
    ]
    refitted = fit_language_identifier(
        create_literal_df(spark, rows, SCHEMA).repartition(5)
    )
    assert refitted.languages == ["de", "en", "ru"]
    assert np.array_equal(refitted.classifier.weights, identifier.classifier.weights)


def test_small_sample_covers_every_language(spark):
    rows = [*LABELLED[1:3], *((generate_text(seed, 60), "en") for seed in range(400))]
    model = fit_language_identifier(
        create_literal_df(spark, rows, SCHEMA), bounds=SampleLimits(texts=9)
    )
    inputs = pa.array([generate_text(999, 60, language) for language in SYLLABLES])
    assert model.predict(inputs).field("lang_pred").to_pylist() == list(SYLLABLES)


def test_threshold_increases_only_when_it_reduces_cost():
    scores = np.array([0.6, 0.7, 0.8, 0.9, 0.91, 0.92, 0.95])
    is_correct = np.array([0, 0, 1, 1, 1, 0, 1], bool)
    assert 0.7 < select_threshold(scores, is_correct, 0.5, error_cost=2) < 0.71
    assert 0.92 < select_threshold(scores, is_correct, 0.5, error_cost=10) < 0.93
    assert select_threshold(scores, np.ones(7, bool), 0.5, error_cost=10) == 0.5


def test_handles_duplicate_rows_and_column_name_collisions(spark, identifier):
    rows = [(generate_text(200, 40, "ru"), "x", "y")] * 2 + [(None, "x", "y")]
    result = identify_languages(
        create_literal_df(spark, rows, "text string, SCORE string, row string"),
        identifier,
    )
    assert result.columns == ["text", "row", "lang_pred", "score", "accepted"]
    predictions = sorted((row.lang_pred, row.accepted) for row in result.collect())
    assert predictions == [("ru", True)] * 2 + [("und", False)]


def test_handles_empty_training_set(spark, empty_dir):
    assert queries.predict_document_languages(spark, empty_dir).collect() == []
    docs = create_literal_df(spark, [("some words", None)], SCHEMA)
    predictions = identify_languages(docs, fit_language_identifier(docs))
    assert predictions.first()[2:] == ("und", 0.0, False)
