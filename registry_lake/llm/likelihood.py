"""Document likelihood under a unigram subword model, marginalised over all segmentations.

The model samples pieces independently until it emits end-of-sequence (EOS). A document is the
concatenation of its words (see :mod:`word_counts`), each prefixed with one space, and its
probability is the sum over all piece sequences that produce it. Every byte is a piece, so every
text has non-zero probability.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import exp, log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from registry_lake.llm.batches import chunks, map_chunks, text_or_empty
from registry_lake.llm.lattice import Lattice, PieceTrie
from registry_lake.llm.word_counts import WordCounts, lower_case_words

# Chunk size in bytes of the words in one lattice. A lattice has several edges per input byte.
LATTICE_BYTES = 128 << 10

# EOS probability before the model is fitted to a corpus.
DEFAULT_END = 1e-3

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


class SubwordModel:
    """Unigram model over a fixed vocabulary, with one probability per piece and EOS last."""

    def __init__(
        self,
        pieces: list[bytes],
        probabilities: np.ndarray,
        trie: PieceTrie | None = None,
    ):
        self.pieces = pieces
        self.probabilities = probabilities
        self._trie = trie or PieceTrie(pieces)

    @classmethod
    def from_weights(
        cls, weights: Mapping[bytes, float], end: float = DEFAULT_END
    ) -> "SubwordModel":
        """Build a model by normalising positive weights. Missing bytes get the minimum weight.

        Pieces with whitespace other than one leading space can never match and are dropped.
        """
        weights = {bytes([byte]): min(weights.values()) for byte in range(256)} | dict(
            weights
        )
        pieces = [
            piece
            for piece in weights
            if piece.removeprefix(b" ") == b"".join(piece.split())
        ]
        piece_weights = np.array([weights[piece] for piece in pieces])
        return cls(
            pieces, np.append(piece_weights / piece_weights.sum() * (1 - end), end)
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "SubwordModel":
        """Load the pieces of a SentencePiece model, weighted by their scores.

        Unigram scores are log probabilities and are used as such. BPE scores are integers that
        only rank the pieces, so the piece with rank r gets weight 1 / r (Zipf's law).
        """
        sp = SentencePieceProcessor(model_file=str(path))
        non_text_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in non_text_checks)
        ]
        ids.sort(key=sp.get_score, reverse=True)
        scores_are_ranks = all(sp.get_score(i).is_integer() for i in ids)
        weights = Counter()
        for rank, i in enumerate(ids, 1):
            piece = sp.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            weights[piece] += 1 / rank if scores_are_ranks else exp(sp.get_score(i))
        return cls.from_weights(weights)

    def adapted(
        self, counts: WordCounts, steps: int = 2, prior: float = 1000.0
    ) -> "SubwordModel":
        """Return a model with the same pieces, fitted to a corpus by expectation-maximisation.

        Each step scans the distinct words once. The current model adds ``prior`` pseudo-counts in
        total, so unseen pieces keep a non-zero probability and an empty corpus changes nothing.
        """
        model = self
        for _ in range(steps):
            piece_counts = np.append(
                model._expected_counts(counts.words), counts.n_texts
            )
            piece_counts += prior * self.probabilities
            model = SubwordModel(
                self.pieces, piece_counts / piece_counts.sum(), self._trie
            )
        return model

    def log10_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the marginal log10 probability of each text, including EOS."""
        words = lower_case_words(texts)
        log_weights = np.log(self.probabilities)
        word_scores = [
            Lattice(chunk, self._trie, log_weights[:-1]).log_likelihoods()
            for chunk in chunks([words.distinct], LATTICE_BYTES)
        ]
        return pa.array(
            (words.sum(np.concatenate([[], *word_scores])) + log_weights[-1]) / log(10)
        )

    def _expected_counts(self, words: DataFrame) -> np.ndarray:
        trie = self._trie
        log_weights = np.log(self.probabilities[:-1])

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_counts = np.zeros(len(log_weights))
            for batch in batches:
                word_counts = batch["count"].to_numpy()
                for chunk in chunks([batch["word"]], LATTICE_BYTES):
                    counts, word_counts = np.split(word_counts, [len(chunk)])
                    partition_counts += Lattice(
                        chunk, trie, log_weights
                    ).expected_counts(counts)
            piece_ids = np.flatnonzero(partition_counts)
            yield pa.record_batch(
                {"piece": piece_ids, "expected": partition_counts[piece_ids]}
            )

        # The driver collects at most one row per piece, regardless of corpus size.
        totals = (
            words.mapInArrow(run_e_step, "piece bigint, expected double")
            .groupBy("piece")
            .agg(F.sum("expected").alias("expected"))
            .toArrow()
        )
        expected = np.zeros(len(log_weights))
        expected[totals["piece"].to_numpy()] = totals["expected"].to_numpy()
        return expected


def add_lattice_scores(
    docs: DataFrame, model: SubwordModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the log10 probability of each full text, without a shuffle.

    Null or blank text is scored as EOS alone. Identical texts get identical scores.
    """
    score = map_chunks(text_or_empty(text), model.log10_probabilities, "double")
    return docs.withColumn("score", score)
