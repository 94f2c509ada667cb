"""A text classifier that feeds averaged embeddings of hashed subwords to a linear softmax layer.

The architecture follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL
2017). Subwords are the byte n-grams of each word's lowercased letters, space-padded on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registry_lake.llm.batches import (
    Words,
    lengths_to_offsets,
    chunks,
    flatten_bytes,
    sum_rows,
)

NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16

# Chunk size for subword hashing, in bytes of input words.
HASHED_BYTES = 64 << 10

STEPS_PER_LABEL = 2500
LEARNING_RATE = 0.5

# Train on passages of up to this many words so that short texts are also classified well.
PASSAGE_WORDS = 64
CALIBRATION_PASSAGES = 2000


@dataclass(frozen=True)
class Examples:
    """Labelled texts to sample passages from. Hash buckets are stored once per distinct word."""

    labels: np.ndarray
    buckets_by_word: pa.ListArray
    words: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> "Examples":
        """Build examples from texts and their label indices. Every text must contain a letter."""
        words = Words.split(texts)
        hashed_chunks = map(subword_buckets, chunks([words.distinct], HASHED_BYTES))
        buckets = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, values)
                for values, offsets in hashed_chunks
            ]
        )
        has_letter = (buckets.value_lengths().to_numpy() > 0)[words.index]
        return cls(
            labels,
            buckets,
            words.index[has_letter],
            lengths_to_offsets(has_letter)[words.bounds],
        )

    def passages(
        self, n: int, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(buckets, label)`` for ``n`` random passages, sampling labels uniformly."""
        sample_weights = 1 / np.bincount(self.labels)[self.labels]
        text_indices = rng.choice(
            len(sample_weights), n, p=sample_weights / sample_weights.sum()
        )
        text_starts = self.text_bounds[text_indices]
        text_ends = self.text_bounds[text_indices + 1]
        lengths = np.minimum(
            (PASSAGE_WORDS ** rng.random(n)).round().astype(int),
            text_ends - text_starts,
        )
        starts = rng.integers(text_starts, text_ends - lengths, endpoint=True)
        for span, label in zip(
            map(slice, starts, starts + lengths), self.labels[text_indices]
        ):
            yield self.buckets_by_word.take(self.words[span]).values.to_numpy(), label


@dataclass(frozen=True)
class SubwordClassifier:
    """One embedding per hash bucket, plus the weights that map a mean embedding to logits."""

    embeddings: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, examples: Examples, n_labels: int, seed: int) -> "SubwordClassifier":
        """Minimise cross-entropy with SGD, one passage per step, with linear learning rate decay.

        Embeddings are initialised to zero, so unseen subwords do not favour any label.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        weights = rng.normal(size=(DIMENSIONS, n_labels)).astype(np.float32)
        n_steps = STEPS_PER_LABEL * n_labels
        for step, (buckets, label) in enumerate(examples.passages(n_steps, rng)):
            bucket_ids, counts = np.unique(buckets, return_counts=True)
            frequencies = counts.astype(np.float32) / len(buckets)
            mean_embedding = frequencies @ embeddings[bucket_ids]
            gradient = softmax(mean_embedding @ weights)
            gradient[label] -= 1
            gradient *= LEARNING_RATE * (1 - step / n_steps)
            embeddings[bucket_ids] -= np.outer(frequencies, weights @ gradient)
            weights -= np.outer(mean_embedding, gradient)
        return cls(embeddings, weights)

    def calibrated(self, examples: Examples, seed: int) -> "SubwordClassifier":
        """Return a temperature-scaled copy that minimises log loss on passages of held-out texts.

        Targets are smoothed as in Platt scaling to avoid overconfidence on small calibration sets.
        """
        passages = examples.passages(CALIBRATION_PASSAGES, np.random.default_rng(seed))
        averages, labels = zip(
            *((self.embeddings[x].mean(axis=0), label) for x, label in passages)
        )
        logits = np.array(averages) @ self.weights
        n_labels = self.weights.shape[1]
        smoothing = 1 / (len(examples.words) + 2)
        one_hot = np.eye(n_labels)[list(labels)]
        targets = one_hot * (1 - smoothing) + smoothing / n_labels

        def log_loss(temperature: float) -> float:
            scaled = logits / temperature
            return (
                np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
            ).sum()

        temperature = min(np.geomspace(1 / 4, 16, 49).tolist(), key=log_loss)
        return replace(self, weights=self.weights / temperature)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of label probabilities per full text, all zero if it has no letters."""
        # Averaging commutes with the linear projection, so sum whichever table is narrower.
        project_first = self.weights.shape[1] < DIMENSIONS
        table = self.embeddings @ self.weights if project_first else self.embeddings
        table = np.column_stack([table, np.ones(len(table), np.float32)])

        words = Words.split(texts)
        word_sums = [np.empty((0, table.shape[1]))]
        for chunk in chunks([words.distinct], HASHED_BYTES):
            word_sums.append(sum_rows(table, *subword_buckets(chunk)))
        sums, n_subwords = np.split(words.sum(np.concatenate(word_sums)), [-1], axis=1)
        averages = sums / np.maximum(n_subwords, 1)
        return softmax(averages if project_first else averages @ self.weights) * (
            n_subwords > 0
        )


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's subwords and return the flattened bucket ids with per-word offsets."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"\PL+", ""
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", letters, "", " "))
    lengths = np.diff(offsets)
    # Bytes from each position to the end of its word; none if the word is only padding.
    bytes_left = np.repeat(np.where(lengths > 2, offsets[1:], 0), lengths) - np.arange(
        len(data)
    )

    padded = np.append(data, np.zeros(3, np.uint8))
    byte_windows = np.ndarray(len(data), "<u4", padded, strides=1)
    ngrams = byte_windows[:, None] & np.array(
        [256**n - 1 for n in NGRAM_BYTES], np.uint32
    )
    in_bounds = bytes_left[:, None] >= NGRAM_BYTES
    buckets = (ngrams[in_bounds] * np.uint32(2_654_435_761)) >> (32 - BUCKET_BITS)
    n_subwords = sum(np.maximum(lengths - n + 1, 0) for n in NGRAM_BYTES) * (
        lengths > 2
    )
    return buckets, lengths_to_offsets(n_subwords)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
