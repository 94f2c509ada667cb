"""Tests for byte-pair encoding against the tokenizers library and a naive merge implementation."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registry_lake.llm import bpe, queries
from registry_lake.llm.batches import lengths_to_offsets
from registry_lake.llm.pair_index import Merges
from registry_lake.llm.vocabularies import BYTE_BPE, WORD_BPE, vocabulary_path
from registry_lake.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(vocabulary_path(BYTE_BPE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(vocabulary_path(BYTE_BPE)))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_document_token_ids_match_reference_tokenizer(
    spark, corpus_dir, texts, library
):
    def build_expected_row(doc_id):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)
        )
        return doc_id, len(ids), *digests

    actual = queries.round_trip_documents(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(map(build_expected_row, texts))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("ast' \n1.<|>"), min_size=1, max_size=5))
def test_encoding_matches_reference_and_round_trips(codec, library, samples):
    encoded = codec.encode(pa.array(samples))
    assert encoded.to_pylist() == [
        pack_token_ids(library.encode(text).ids) for text in samples
    ]
    assert codec.decode(encoded).to_pylist() == samples


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 60_000), max_size=12))
def test_decoding_invalid_bytes_and_unknown_ids_matches_reference(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([pack_token_ids(ids)])).to_pylist() == [expected]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=20), max_size=5))
def test_pair_index_merges_leftmost_lowest_rank_pair_first(words):
    rules = [
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (3, 3, 5),
        (1, 2, 6),
        (2, 0, 7),
        (5, 3, 8),
        (4, 4, 9),
    ]

    def merge_naively(word):
        for left, right, merged_id in rules:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return merge_naively([*word[:i], merged_id, *word[i + 2 :]])
        return word

    ids, offsets = Merges(rules).apply(
        np.array(sum(words, []), int), lengths_to_offsets(list(map(len, words)))
    )
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(merge_naively, words)
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, codec):
    rows = [(None, "hi there", 7, 8)] * 2 + [(1, None, 7, 8)]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, ids int, DECODED int"
    )
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    assert result_df.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted(row.decoded for row in result_df.collect()) == [
        "",
        "hi there",
        "hi there",
    ]


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert queries.round_trip_documents(spark, empty_dir).collect() == []


def test_rejects_unsupported_vocabulary_and_out_of_order_merges():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BytePairCodec(vocabulary_path(WORD_BPE))
    with pytest.raises(ValueError, match="after the merges"):
        Merges([(2, 0, 3), (0, 1, 2)])
