"""Vectorized BPE merges over a batch of words, using an inverted index of pair positions.

All words are concatenated into one linked list of symbols. The index maps the rank of each
mergeable pair to the positions where it occurs. Each step applies the lowest active rank at all
of its positions and reindexes only the adjacent pairs. Entries are invalidated lazily: a position
whose pair has changed stays in its old list and is skipped when that list is popped.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from registry_lake.llm.batches import lengths_to_offsets

NONE = -1


class Merges:
    """BPE merge rules ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._key(left, right))
        rank_by_id = np.full(np.max(rules, initial=0) + 1, NONE)
        rank_by_id[self._merged] = ranks = np.arange(len(left))
        if (
            not self._pairs.is_unique
            or (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any()
        ):
            raise ValueError(
                "each pair must be listed once, after the merges that make its parts"
            )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within the non-empty words delimited by ``offsets``; return new ids and offsets."""
        # Links at word boundaries point to a trailing sentinel symbol that is never merged.
        sentinel = len(symbols)
        symbols = np.append(symbols, NONE).astype(np.int32)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
        rank_at = np.full(sentinel + 1, NONE, np.int32)
        index = _OccurrenceIndex()

        def index_pairs(positions: np.ndarray) -> None:
            pairs = self._key(symbols[positions], symbols[next_pos[positions]])
            rank_at[positions] = ranks = self._pairs.get_indexer(pairs)
            is_mergeable = ranks != NONE
            index.add(ranks[is_mergeable], positions[is_mergeable])

        index_pairs(np.arange(sentinel))
        while index:
            rank, left = index.pop_lowest()
            left = left[rank_at[left] == rank]
            if not len(left):
                continue
            if symbols[left[0]] == symbols[next_pos[left[0]]]:
                left = _leftmost_disjoint(np.sort(left), next_pos)
            right = next_pos[left]
            symbols[left] = self._merged[rank]
            symbols[right] = rank_at[right] = NONE
            next_pos[left] = following = next_pos[right]
            prev_pos[following] = left
            # Skip neighbours merged in this step, since they are already in ``left``.
            preceding = prev_pos[left]
            preceding = preceding[
                (preceding != sentinel) & (rank_at[preceding] != rank)
            ]
            index_pairs(np.concatenate([preceding, left]))

        remaining = symbols != NONE
        return symbols[remaining], lengths_to_offsets(remaining)[offsets]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # An odd multiplier larger than any id gives unique keys that spread across hash buckets.
        return left * np.int64(2_654_435_761) + right


class _OccurrenceIndex:
    """Inverted index from merge rank to positions, with a min-heap of the non-empty ranks."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.astype(np.min_scalar_type(ranks.max())).argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def _leftmost_disjoint(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs such as ``aaaa``, keeping the first, third and so on."""
    indices = np.arange(len(positions))
    continues_run = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_start) % 2 == 0]
