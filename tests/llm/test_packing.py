"""Test that packed sequences contain every token of every document exactly once, with no gaps."""

import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from registry_lake.llm import queries, word_tokens
from registry_lake.llm.packing import assemble_sequences, pack_documents
from registry_lake.llm.vocabularies import BYTE_BPE, WORD_BPE, vocabulary_path
from registry_lake.llm.word_tokens import WordTokenizer
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture
def read_numbers():
    return lambda texts: pa.array(
        [
            b"".join(struct.pack("<I", int(n)) for n in text.split())
            for text in texts.to_pylist()
        ]
    )


def test_chunks_cover_documents_and_sequences_contiguously(spark, corpus_dir, texts):
    hf_tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_BPE)))
    ids_by_doc = {
        doc_id: [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    chunks = queries.pack_corpus(spark, corpus_dir).collect()

    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.offset) == (
            doc_offsets[chunk.doc_id],
            sequence_offsets[chunk.sequence_id],
        )
        assert chunk.length > 0 and chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[chunk.start : chunk.start + chunk.length])
        )
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    n_full, remainder = divmod(sum(doc_offsets.values()), 4096)
    assert sequence_offsets == dict(
        enumerate([4096] * n_full + [remainder] * (remainder > 0))
    )


@pytest.mark.parametrize(("last", "padded"), [("5", [5, 2]), ("5 6", [5, 6, 2, 0, 0])])
def test_assembles_sequences_with_document_boundaries(
    spark, read_numbers, last, padded
):
    rows = [(1, "7 8 9", 0), (1, "7 8 9", 0), (None, None, 0), (3, "", 0), (4, last, 0)]
    docs = create_literal_df(spark, rows, "doc_id long, text string, offset int")
    sequences = sorted(
        assemble_sequences(
            pack_documents(docs, read_numbers, 5, end_id=2), 5, pad_id=0
        ).collect()
    )
    assert [row.input_ids for row in sequences] == [
        [7, 8, 9, 2, 7],
        [8, 9, 2, 2, 2],
        padded,
    ]
    assert sequences[1].boundaries == [(0, 3, 1, 1), (3, 1, None, 0), (4, 1, 3, 0)]


def test_offsets_accumulate_across_batches_within_a_partition(spark, read_numbers):
    docs = spark.range(0, 25_000, 1, 2).selectExpr("id AS doc_id", "'1' AS text")
    packed_df = pack_documents(docs, read_numbers, 10, end_id=2)
    assert packed_df.filter("sequence_id * 10 + offset = 2 * doc_id").count() == 25_000


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.pack_corpus(spark, empty_dir).collect() == []


@pytest.mark.parametrize("memory_bytes", [0, 1 << 20])
def test_word_cache_preserves_token_ids(monkeypatch, memory_bytes):
    monkeypatch.setattr(word_tokens, "MEMORY_BYTES", memory_bytes)
    path = vocabulary_path(WORD_BPE)
    tokenizer = WordTokenizer(path)
    hf_tokenizer = Tokenizer.from_file(str(path))
    for text in EDGE_CASE_TEXTS[1:]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(hf_tokenizer.encode(text).ids)
        ]


@pytest.mark.parametrize("keeps_case", [False, True])
def test_reusing_word_encodings_preserves_token_ids(tmp_path, keeps_case):
    hf_tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_BPE)))
    if keeps_case:
        hf_tokenizer.normalizer = normalizers.NFC()
    hf_tokenizer.save(str(tmp_path / "tokenizer.json"))
    tokenizer = WordTokenizer(tmp_path / "tokenizer.json")

    # Includes letters that decompose under normalization, a combining accent and non-ASCII spaces.
    parts = [
        *"aZÉßÿ×Σ字7.,!'  \n",
        "\u0130",
        "\u0958",
        "\u0301",
        "\xa0",
        "\x85",
        "'S",
        "The",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    rng = random.Random(4)
    for n_texts in [1] * 500 + [2000]:
        lengths = rng.choices(range(9), k=n_texts)
        texts = ["".join(rng.choices(parts, k=length)) for length in lengths]
        expected = [pack_token_ids(hf_tokenizer.encode(text).ids) for text in texts]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(vocabulary_path(BYTE_BPE)).encode(pa.array(["a"]))
