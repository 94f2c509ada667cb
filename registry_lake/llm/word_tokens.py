"""Cached encoding with the ``tokenizers`` library, for tokenizers that discard whitespace.

These tokenizers encode a word the same way in any context, so a worker encodes each distinct word
once, which is several times cheaper than encoding full texts. If the tokenizer also ignores case
and splits off punctuation, then "Word", "word" and "word." share the cache entry for "word".
"""

from itertools import chain, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from registry_lake.llm.batches import Words, to_binary_array, lengths_to_offsets, chunks
from registry_lake.llm.vocabularies import ID_TYPE

# A worker clears its cache of words and token ids once it exceeds this size.
MEMORY_BYTES = 48 << 20

# The library's results use a lot of memory, so words are encoded in chunks of this many bytes.
CALL_BYTES = 8 << 10

# Latin-1 letters, which are stable across Unicode versions, and clause-ending punctuation.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
PUNCTUATION = ".,;:!?"


class WordTokenizer:
    """A ``tokenizer.json``, applied without truncation, padding or added special tokens.

    The file is read at once, but the model is built only where it is first used.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._model: _Model | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._model is None:
            self._model = _Model(self._definition)
        words = Words.split(texts.cast(pa.string()))
        parts = Words.split(self._model.folded(words.distinct))
        return words.join(parts.join(self._recall(parts.distinct)))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # It is cheaper to build the hash table on the chunk and probe it with the larger cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._model.encode(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


class _Model:
    """A wrapper around ``Tokenizer`` that encodes words in batches."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        if not self._reads_as(" one two\n\t3.\r\v\f", ["one", "two", "3."]):
            raise ValueError(
                "this tokenizer does not drop the white space between words"
            )
        self._folds = all(
            self._reads_as(letter + punct, [letter.lower(), punct])
            for letter, punct in product(LETTERS, PUNCTUATION)
        )

        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        vocabulary = self._library.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def folded(self, words: pa.Array) -> pa.Array:
        """Lowercase Latin-1 words and split off trailing punctuation, if this preserves the ids."""
        if not self._folds:
            return words
        is_foldable = pc.match_substring_regex(words, f"^[{LETTERS}]+[{PUNCTUATION}]*$")
        letters = pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION))
        punct = pc.utf8_ltrim(words, LETTERS)
        return pc.if_else(
            is_foldable, pc.binary_join_element_wise(letters, punct, " "), words
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. ``words`` must not be empty."""
        is_non_alpha = ~pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        encoded = [
            *map(
                self._encode_together, chunks([words.filter(~is_non_alpha)], CALL_BYTES)
            ),
            *map(self._encode_apart, chunks([words.filter(is_non_alpha)], CALL_BYTES)),
        ]
        return pa.concat_arrays(encoded).take(
            is_non_alpha.argsort(kind="stable").argsort()
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one string and split the ids at end-of-word tokens.

        Falls back to per-word encoding unless there is exactly one such token per word.
        """
        ids = np.array(self._ids_of(" ".join(words.to_pylist())), ID_TYPE)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_apart(words)
        return to_binary_array(ids, np.append(0, end_offsets))

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        ids_per_word = [self._ids_of(word) for word in words.to_pylist()]
        return to_binary_array(
            np.fromiter(chain(*ids_per_word), ID_TYPE),
            lengths_to_offsets(list(map(len, ids_per_word))),
        )

    def _reads_as(self, text: str, parts: list[str]) -> bool:
        return self._ids_of(text) == list(chain(*map(self._ids_of, parts)))

    def _ids_of(self, text: str) -> list[int]:
        # A batch size of one keeps the library from using more than the task's single core.
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
