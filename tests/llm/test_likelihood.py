"""Test lattice and word scores against exhaustive segmentation and reference word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_lake.llm import queries
from registry_lake.llm.lattice import Lattice, PieceTrie
from registry_lake.llm.likelihood import SubwordModel, add_lattice_scores
from registry_lake.llm.vocabularies import SCORED_PIECES, vocabulary_path
from registry_lake.llm.word_counts import score_with_laplace_smoothing, count_words
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import split_words

WEIGHTS = {
    b"a": 5,
    b"b": 3,
    b" ": 2,
    b" a": 4,
    b"aa": 2,
    b"ab": 6,
    b"bab": 1,
    "é".encode(): 0.5,
    b"a b": 9,
}
MODEL = SubwordModel.from_weights(WEIGHTS, end=0.1)
PROBABILITY = dict(zip(MODEL.pieces, MODEL.probabilities))


def segmentations(data):
    if not data:
        yield ()
    for length in range(1, len(data) + 1):
        if data[:length] in PROBABILITY:
            yield from ((data[:length], *rest) for rest in segmentations(data[length:]))


def weight(pieces):
    return math.prod(PROBABILITY[piece] for piece in pieces)


def tokenize(text):
    return [*split_words(text, lower=True), None]


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n", max_size=9), min_size=1, max_size=4))
def test_forward_algorithm_sums_over_all_segmentations(samples):
    normalized_bytes = (
        "".join(f" {word}" for word in split_words(text, lower=True)).encode()
        for text in samples
    )
    expected = [
        math.log10(0.1 * sum(map(weight, segmentations(data))))
        for data in normalized_bytes
    ]
    assert MODEL.log10_probabilities(pa.array(samples)).to_pylist() == pytest.approx(
        expected
    )


def test_expected_counts_weight_segmentations_by_posterior():
    counts = {"abab": 3, "aaaé": 1, "z": 2}
    expected = Counter()
    for word, count in counts.items():
        paths = list(segmentations(f" {word}".encode()))
        for path in paths:
            for piece in path:
                expected[piece] += count * weight(path) / sum(map(weight, paths))
    lattice = Lattice(
        pa.array(list(counts)),
        PieceTrie(MODEL.pieces),
        np.log(MODEL.probabilities[:-1]),
    )
    actual = lattice.expected_counts(np.array(list(counts.values())))
    assert actual.tolist() == pytest.approx([expected[piece] for piece in MODEL.pieces])


def test_document_scores_match_reference_and_improve_with_adaptation(
    spark, corpus_dir, texts
):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    actual = {
        row.doc_id: row
        for row in queries.score_document_likelihoods(spark, corpus_dir).collect()
    }
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        frequencies = [counts[token] for token in tokenize(texts[doc_id])]
        assert row[1:5] == (
            doc_id in held_out,
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
        )
        base_score = np.log10(
            (np.array(frequencies) + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0

    unadapted = SubwordModel.from_sentencepiece(vocabulary_path(SCORED_PIECES))
    assert unadapted.probabilities.sum() == pytest.approx(1)
    unadapted_scores = unadapted.log10_probabilities(
        pa.array([texts[doc_id] or "" for doc_id in held_out])
    )
    assert sum(actual[doc_id].score for doc_id in held_out) > 0.85 * sum(
        unadapted_scores.to_pylist()
    )


def test_scores_frequent_and_rare_words_with_duplicates_and_column_name_collisions(
    spark,
):
    rows = [(None, "a a a a B", 0)] * 2 + [(1, "c", 0), (1, None, 0)]
    docs = create_literal_df(spark, rows, "doc_id long, text string, n_known int")
    counts = count_words(docs.filter("doc_id IS NULL"))
    assert (counts.n_texts, counts.n_tokens, counts.n_distinct) == (2, 12, 3)
    scored = score_with_laplace_smoothing(
        add_lattice_scores(docs, MODEL),
        counts,
        docs.columns + ["score"],
        frequent_words=2,
    )
    actual = sorted(
        (row.n_tokens, row.n_known, 10**row.base_score) for row in scored.collect()
    )
    all_known = (6, 6, pytest.approx(9**4 * 3 * 3 / 16**6))
    assert actual == [
        (1, 1, pytest.approx(3 / 16)),
        (2, 1, pytest.approx(3 / 16**2)),
        all_known,
        all_known,
    ]


def test_empty_training_set_leaves_model_unchanged(spark):
    docs = create_literal_df(spark, [(1, "ab")], "doc_id long, text string")
    counts = count_words(docs.filter("doc_id = 0"))
    assert MODEL.adapted(counts).probabilities == pytest.approx(MODEL.probabilities)
    assert score_with_laplace_smoothing(docs, counts).collect() == [(1, 2, 0, 0.0)]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.score_document_likelihoods(spark, empty_dir).collect() == []
