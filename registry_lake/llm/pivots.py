"""Link 64-bit fingerprints within a Hamming distance using pivot-based filtering.

A fingerprint's coordinates are its distances to a set of reference fingerprints, the pivots. By
the triangle inequality, the largest coordinate difference is a lower bound on a pair's distance.
This bound prunes candidate pairs, and only the remaining ones are compared bit by bit.

Pivot distances also provide the blocking keys. Pivots are grouped into families whose members
differ only within one region of bits. Flipping a bit outside that region shifts all distances to
the family equally, so their differences are unchanged and identify the fingerprint's cell. Any
set of ``radius`` bits lies outside at least one region, so two fingerprints within the radius
share a cell in at least one family. Oversized cells are split recursively with new pivots, with
no false negatives.
"""

import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from registry_lake.operators.components import min_connected_nodes
from registry_lake.sources.scratch import materialize

PIVOTS_PER_FAMILY = 16

# Maximum number of fingerprints compared within one cell.
CELL_SIZE = 256


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``(fingerprint, other)`` edges that connect near-duplicate fingerprints.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs. The edges form exactly
    the same connected components as all pairs within ``radius``, without listing every pair: each
    task links a fingerprint to one representative of its local component.
    """
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("cell"))
    leaf_cells = []
    for level in count():
        observation = Observation()
        cells = _split_cells(members, pivot_families(radius, seed=level))
        is_oversized = F.col("n_members") > max_cell_size
        cells = materialize(
            cells.observe(observation, F.count_if(is_oversized).alias("n_crowded"))
        )
        leaf_cells.append(cells.filter(~is_oversized))
        if not observation.get["n_crowded"]:
            break
        members = cells.filter(is_oversized)

    pivots = pivot_families(radius, seed=0).ravel()

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                yield _link_cells(batch["members"][start : start + 512], pivots, radius)

    return (
        reduce(DataFrame.unionByName, leaf_cells)
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .mapInArrow(link_partition, "fingerprint bigint, other bigint")
    )


def pivot_families(radius: int, seed: int) -> np.ndarray:
    """Generate one row of pivots for each way to exclude ``radius`` of ``radius + 2`` bit blocks.

    Within its region, a family's pivots follow the rows of a Hadamard matrix, which keeps their
    coordinates nearly independent. Outside the region, they are identical.
    """
    rng = random.Random(seed)
    bits = rng.sample(range(64), 64)
    n_blocks = radius + 2
    families = []
    for block_a, block_b in combinations(range(n_blocks), 2):
        region, centre = bits[block_a::n_blocks] + bits[
            block_b::n_blocks
        ], rng.getrandbits(64)
        flip_masks = (
            sum(
                ((row & column).bit_count() % 2) << bit
                for column, bit in enumerate(region)
            )
            for row in range(PIVOTS_PER_FAMILY)
        )
        families.append([centre ^ mask for mask in flip_masks])
    return np.array(families, np.uint64)


def _split_cells(members: DataFrame, families: np.ndarray) -> DataFrame:
    """Split cells by each pivot family, dropping new cells that have only one member."""

    def build_cell_expr(pivots: np.ndarray) -> str:
        first, *others = (f"bit_count(fingerprint ^ {pivot}L)" for pivot in pivots)
        return f"xxhash64(cell, {pivots[0]}L, {', '.join(f'{x} - {first}' for x in others)})"

    cell_exprs = ", ".join(map(build_cell_expr, families.view(np.int64)))
    exploded = members.selectExpr(
        "fingerprint", f"explode(array({cell_exprs})) AS cell"
    )
    # Materialize so both join inputs are plain shuffles, which lets Spark split skewed partitions.
    cell_sizes = materialize(
        exploded.groupBy("cell")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return exploded.join(cell_sizes, "cell")


def _link_cells(cells: pa.ListArray, pivots: np.ndarray, radius: int) -> pa.RecordBatch:
    distinct, member_idx = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    bits = distinct.view(np.uint64)
    distances = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)

    # Sort by cell and first-pivot distance so each member's candidates directly follow it.
    cell_idx = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    sort_key = cell_idx * 256 + distances[member_idx, 0]
    order = sort_key.argsort()
    sort_key = np.append(sort_key[order], np.iinfo(np.int64).max)
    member_idx = member_idx[order]

    edges = [np.empty((2, 0), np.int64)]
    left = np.arange(len(member_idx))
    for lag in count(1):
        left = left[sort_key[left + lag] - sort_key[left] <= radius]
        if not len(left):
            break
        pairs = np.stack([member_idx[left], member_idx[left + lag]])
        candidates = pairs[
            :, np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1) <= radius
        ]
        is_match = np.bitwise_count(bits[candidates[0]] ^ bits[candidates[1]]) <= radius
        edges.append(candidates[:, is_match])

    root = min_connected_nodes(len(distinct), *np.concatenate(edges, axis=1))
    non_root = root != np.arange(len(root))
    return pa.record_batch(
        {"fingerprint": distinct[non_root], "other": distinct[root[non_root]]}
    )
