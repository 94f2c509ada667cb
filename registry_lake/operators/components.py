"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a leader, the node with the lowest random priority that it is
known to be connected to, and rewrites the edges between leaders. The graph shrinks by a constant
factor per iteration in expectation, so the iteration count is logarithmic regardless of diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize, materialize_counted

# Number of edges that a task holds in memory at a time.
CHUNK_EDGES = 2_000_000


def shared_links(memberships: DataFrame) -> DataFrame:
    """Return the distinct ``(node, link)`` rows whose link is shared by multiple nodes.

    Each row gets the link's smallest node as its ``hub``. Node-to-hub edges give the same
    connectivity as all pairs within each link, with only one edge per membership.
    """
    memberships = materialize(memberships.distinct())
    hubs = materialize(
        memberships.groupBy("link")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    return memberships.join(hubs, "link")


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``(node, component)`` for each node in the two-column ``edges``, ignoring self-loops.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("node", "other").filter("node <> other")
    leader_mappings = []
    n_edges = None
    while n_edges != 0:
        leaders = materialize(_choose_leaders(edges, len(leader_mappings), chunk_edges))
        leader_mappings.append(leaders)
        edges, n_edges = materialize_counted(_contract_edges(edges, leaders))
    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def min_connected_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based ``(src, dst)`` edges."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _choose_leaders(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches, chunk_edges):
            yield _local_leaders(chunk)

    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Rebalancing co-locates each node's edges but splits high-degree nodes across tasks.
    return (
        symmetric_edges.hint("rebalance", "node")
        .selectExpr(
            "*",
            f"xxhash64(node, {seed}) AS priority",
            f"xxhash64(other, {seed}) AS other_priority",
        )
        .mapInArrow(
            contract_partition, f"node {node_type}, leader {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "priority").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("node", "one"), "node")
        .join(leaders.toDF("other", "two"), "other")
        .filter("one <> two")
        .select(
            F.least("one", "two").alias("node"), F.greatest("one", "two").alias("other")
        )
        .distinct()
    )


def row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``chunk_size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _local_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``node`` to the lowest-priority node connected to it within this chunk of edges."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[src] = edges["priority"].to_numpy()
    priority[dst] = edges["other_priority"].to_numpy()

    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)
    root = min_connected_nodes(len(rank), rank[src], rank[dst])

    unique_src = np.unique(src)
    leader = by_priority[root[rank[unique_src]]]
    return pa.record_batch(
        {
            "node": endpoints.dictionary.take(unique_src),
            "leader": endpoints.dictionary.take(leader),
            "priority": priority[leader],
        }
    )
