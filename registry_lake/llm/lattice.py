"""Subword segmentation lattice, vectorised over a batch of words.

The words are concatenated as bytes, and each match of a vocabulary piece is an edge from its first
byte to the position after its last. A position that no edge crosses is a cut point shared by all
segmentations, so the lattice splits into independent spans. The forward and backward passes
advance all spans together, one position per step, in log space.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from registry_lake.llm.batches import flatten_bytes


class PieceTrie:
    """Trie of vocabulary pieces, with integer node ids and all transitions in one hash table."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match. ``data`` must not be empty."""
        matches = []
        start = end = np.arange(len(data), dtype=np.int32)
        node = np.zeros(len(data), np.int64)
        while len(start):
            node = self._steps.get_indexer(node * 256 + data[end]) + 1
            end = end + 1
            piece = self._piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            matches.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero((node > 0) & (end < len(data)))
            start = start[active]
            end = end[active]
            node = node[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """All segmentations of one or more words, each prefixed with a space.

    Every single byte must be a piece, and a piece may contain a space only as its first byte.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        data, self._word_bounds = flatten_bytes(prefixed_words)
        self._start, self._end, self._piece = trie.occurrences(data)
        self._n_pieces, self._weight = len(log_weights), log_weights[self._piece]
        n_positions = len(data) + 1
        edges_opened = np.bincount(self._start + 1, minlength=n_positions)
        self._is_cut = (
            np.cumsum(edges_opened - np.bincount(self._end, minlength=n_positions)) == 0
        )
        self._cuts = np.flatnonzero(self._is_cut)
        self._span = (np.cumsum(self._is_cut, dtype=np.int32) - 1)[self._start]

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's likelihood, summed over all its segmentations."""
        first_spans = self._cuts.searchsorted(self._word_bounds[:-1])
        return np.add.reduceat(self._forward()[self._cuts[1:]], first_spans)

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        forward = self._forward()
        backward = self._backward()
        log_normalizers = forward[self._cuts[1:]]
        forward[self._cuts] = backward[self._cuts] = 0
        edge_scores = forward[self._start] + self._weight + backward[self._end]
        span_counts = word_counts[self._word_bounds.searchsorted(self._cuts[1:]) - 1]
        edge_counts = (
            np.exp(edge_scores - log_normalizers[self._span]) * span_counts[self._span]
        )
        return np.bincount(self._piece, edge_counts, self._n_pieces)

    def _forward(self) -> np.ndarray:
        return self._sweep(self._start, self._end, self._end - self._cuts[self._span])

    def _backward(self) -> np.ndarray:
        return self._sweep(
            self._end, self._start, self._cuts[self._span + 1] - self._start
        )

    def _sweep(
        self, source: np.ndarray, target: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        """Return the log total weight of paths to each position from the sweep's previous cut."""
        order = step.astype(np.min_scalar_type(step.max())).argsort(kind="stable")
        # Paths leaving a cut point restart at log weight 0, stored in a trailing sentinel entry.
        scores = np.append(np.full(len(self._is_cut), -np.inf), 0.0)
        source = np.where(self._is_cut[source], -1, source)[order]
        target = target[order]
        weight = self._weight[order]
        step_offsets = np.cumsum(np.bincount(step)).tolist()
        for edges in map(slice, step_offsets, step_offsets[1:]):
            np.logaddexp.at(
                scores, target[edges], scores[source[edges]] + weight[edges]
            )
        return scores[:-1]
