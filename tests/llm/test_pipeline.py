"""Test that every stage is reflected in the packed output. Documents and secrets are synthetic."""

import struct

from tokenizers import Tokenizer

import corpus_pipeline
from registry_lake.llm.queries import read_table
from registry_lake.llm.vocabularies import WORD_BPE, vocabulary_path
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize
from tests.llm.corpus import SYLLABLES, generate_text, write_table

GREEK = str.maketrans("thingeroawslydTHINGEROAWSLYD", "τηινγεροαωσλυδΤΗΙΝΓΕΡΟΑΩΣΛΥΔ")


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tmp_path):
    languages = list(SYLLABLES) * 12
    clean = [
        (n, generate_text(n, 150, language), language)
        for n, language in enumerate(languages)
    ]
    clean += [(40, generate_text(40, 20_000), None), (None, generate_text(41), "en")]
    with_secret = (
        50,
        f'{generate_text(50)} token = "{"0f3a9c27" * 4}" {generate_text(51)}',
        "en",
    )
    low_quality = [
        (60, None, "en"),
        (61, "", None),
        (62, generate_text(62).replace(" ", "$$$ "), "en"),
    ]
    unknown_language = (70, generate_text(70).translate(GREEK), None)
    duplicates = [(80, clean[0][1], "en"), clean[1]]
    data_dir = write_table(
        tmp_path,
        "documents",
        [*clean, with_secret, *low_quality, unknown_language, *duplicates],
    )

    colliding_columns = [
        "row",
        "score",
        "accepted",
        "fingerprint",
        "ids",
        "secrets",
        "`a.b`",
    ]
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", *(f"1 AS {column}" for column in colliding_columns)
    )
    expected_dtypes = docs.dtypes
    expected_ids = [row.doc_id for row in docs.collect()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[60, 61, 62], [70], [80, 1], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    expected = {row[0]: row[1] for row in clean} | {
        50: f'{generate_text(50)} token = "[SECRET]" {generate_text(51)}'
    }
    actual = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert actual == {key: (text, len(text)) for key, text in expected.items()}

    hf_tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_BPE)))
    ids_by_doc = {key: [] for key in expected}
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        ids_by_doc[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    assert ids_by_doc == {
        key: [*hf_tokenizer.encode(text).ids, 2] for key, text in expected.items()
    }


def test_unlabelled_documents_pass_the_language_stage(spark):
    docs = create_literal_df(
        spark, [(1, generate_text(1), None)], "doc_id long, text string, lang string"
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
