"""Byte-level BPE encoding and decoding that matches the token ids of the ``tokenizers`` library.

Each partition is processed in chunks, and :mod:`pair_index` applies the merges to the distinct
words of each chunk. Token ids use the training shard format: a binary value of little-endian
unsigned 32-bit integers. No shuffle is required.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from registry_lake.llm.batches import (
    Words,
    to_binary_array,
    flatten_bytes,
    map_chunks,
    text_or_empty,
)
from registry_lake.llm.pair_index import Merges
from registry_lake.llm.vocabularies import ID_TYPE

# Byte-level pre-tokenization regex, with placeholders for the members of three character classes.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

# Bytes that map to their own code point in a vocabulary. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairCodec:
    """The byte-level BPE model of a ``tokenizer.json``. Truncation and padding are not applied."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        # The extra last entry is empty, so that out-of-range ids decode to no bytes.
        self._spelling = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a sequence of token ids."""
        words = Words.of(self._split(texts.to_pylist()))
        data, offsets = flatten_bytes(words.distinct)
        ids, offsets = self._merges.apply(self._byte_ids[data], offsets)

        added_ids = np.array(list(self._added.values()), ID_TYPE)
        added_index = pc.index_in(
            words.distinct, pa.array(list(self._added), pa.string())
        )
        encoded_added = to_binary_array(added_ids, np.arange(len(added_ids) + 1)).take(
            added_index
        )
        return words.join(
            pc.coalesce(encoded_added, to_binary_array(ids.astype(ID_TYPE), offsets))
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        data, offsets = flatten_bytes(encoded)
        ids = np.minimum(data.view(ID_TYPE), len(self._spelling) - 1)
        token_bytes, token_offsets = flatten_bytes(self._spelling.take(ids))
        texts = to_binary_array(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _split(self, texts: list[str]) -> pa.ListArray:
        """Pre-tokenize each text into added tokens and the words between them."""
        longest_first = sorted(self._added, key=len, reverse=True)
        added_regex = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        word_regex = _word_pattern("".join(texts))

        def pre_tokenize(text: str) -> list[str]:
            first, *rest = added_regex.split(text)
            words = word_regex.findall(first)
            for token, following in zip(rest[::2], rest[1::2]):
                words += [token, *word_regex.findall(following)]
            return words

        return pa.concat_arrays(
            [pa.array([pre_tokenize(x)], pa.list_(pa.string())) for x in texts]
        )


def encode(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Null or empty text has no ids.

    Added tokens, such as ``<|endoftext|>``, are encoded as their ids wherever they occur.
    """
    return docs.withColumn(
        "ids", map_chunks(text_or_empty(text), codec.encode, "binary")
    )


def decode(docs: DataFrame, codec: BytePairCodec, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including added tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids_or_empty = F.coalesce(ids, F.lit(b""))
    return docs.withColumn("decoded", map_chunks(ids_or_empty, codec.decode, "string"))


def _word_pattern(text: str) -> re.Pattern:
    """Compile the word regex, expanding each character class to its members found in ``text``.

    Regex engines support different Unicode versions. Classifying the characters with the
    tokenizer's own engine keeps the word splits identical to the tokenizer's on any Python version.
    """
    counts = np.bincount(np.frombuffer(f"a0 {text}".encode("utf-32-le"), "<u4"))
    distinct_chars = "".join(map(chr, counts.nonzero()[0]))
    class_members = {
        name: normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            distinct_chars
        )
        for name, pattern in CHARACTER_CLASSES.items()
    }
    return re.compile(WORD_PATTERN.format(**class_members))


def _byte_alphabet() -> list[str]:
    remapped = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
