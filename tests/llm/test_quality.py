"""Test metrics against plain Python, the label model on simulated votes, and filtering on labels."""

import random
from collections import Counter

import pytest

from registry_lake.llm import queries
from registry_lake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from registry_lake.llm.quality import assess_quality, drop_low_quality
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import generate_text, read_rows, split_words


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_and_predictions_match_labels(
    spark, folder, corpus_dir, texts
):
    actual = {
        row.doc_id: row
        for row in queries.assess_document_quality(spark, corpus_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in actual.values())
    labelled = [
        (actual[x["doc_id"]], x["quality"])
        for x in read_rows(folder("sf0.001"), "labels")
    ]
    confusion_counts = Counter(
        (row.kept, quality) for row, quality in labelled if not row.base_failed
    )
    assert confusion_counts.keys() == {(True, 1), (False, 0)}


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(3)
    accuracy_on_good = (0.97, 0.95, 0.9, 0.75, 0.98)
    accuracy_on_bad = (0.9, 0.8, 0.7, 0.3, 0.5)

    def simulate_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.65 else (BAD, accuracy_on_bad)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return ([ABSTAIN if rng.random() < 0.2 else vote for vote in votes],)

    model = fit_label_model(
        create_literal_df(
            spark, [simulate_votes() for _ in range(20_000)], "votes array<int>"
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.65, abs=0.04)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.08)


def test_clean_corpus_is_kept_despite_single_negative_vote(spark):
    with_number = generate_text(0, 80) + " " + "1234567890" * 15
    rows = [
        (0, with_number),
        *((seed, generate_text(seed, 60 + seed)) for seed in range(1, 80)),
    ]
    assessed = assess_quality(
        create_literal_df(spark, rows, "doc_id long, text string")
    ).rows.collect()
    assert BAD in min(assessed).votes
    assert all(row.kept for row in assessed)


def test_drop_low_quality_preserves_columns_despite_name_collisions(spark):
    # Synthetic low-quality text.
    low_quality_texts = [
        generate_text(1).replace(" ", "### "),
        generate_text(2).upper().replace(" ", "!! "),
        "spam " * 99,
        "",
        None,
    ]
    clean_rows = [(None, generate_text(3), "a", "b", "c")] * 2
    clean_rows += [(n, generate_text(n), None, "b", "c") for n in range(4, 20)]
    rows = clean_rows + [(None, text, "a", "b", "c") for text in low_quality_texts]
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, kept string, words string, row string"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.collect()) == Counter(clean_rows)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.assess_document_quality(spark, empty_dir).collect() == []
