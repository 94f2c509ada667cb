"""Multi-source shortest paths, where nodes that share a link are adjacent.

Nodes and links form a bipartite graph whose edges are the memberships. Each vertex tracks the
minimum ``(steps, source)`` found so far. An iteration relaxes edges in bounded chunks until each
chunk converges, and iterations repeat until no vertex improves. Edges are partitioned by
component, so a path of any length that fits in a chunk is resolved in one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.components import (
    CHUNK_EDGES,
    connected_components,
    row_chunks,
    shared_links,
)
from registry_lake.sources.scratch import materialize, materialize_counted

_UNREACHED = np.iinfo(np.int64).max


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return ``(node, hops, source)`` for each source and each node reachable from one.

    ``memberships`` has columns ``(node, link)`` and ``sources`` has ``node``, all strings. Ties
    between equidistant sources go to the smallest.
    """

    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_relax_edges, row_chunks(batches, chunk_edges))

    members = shared_links(memberships)
    edges = materialize(
        members.join(
            connected_components(members.select("node", "hub")), "node"
        ).selectExpr("component", "'n' || node AS node", "'l' || link AS link")
    )
    distances = materialize(
        sources.selectExpr(
            "'n' || node AS vertex", "0L AS steps", "node AS source"
        ).distinct()
    )
    while True:
        # Rebalancing splits a component that is too large for one task.
        improved, n_improved = materialize_counted(
            edges.join(
                distances.toDF("node", "node_steps", "node_source"), "node", "left"
            )
            .join(distances.toDF("link", "link_steps", "link_source"), "link", "left")
            .hint("rebalance", "component")
            .sortWithinPartitions("component")
            .mapInArrow(relax_partition, "vertex string, steps bigint, source string")
        )
        if not n_improved:
            return distances.filter(F.col("vertex").startswith("n")).selectExpr(
                "substr(vertex, 2) AS node", "int(steps div 2) AS hops", "source"
            )
        distances = materialize(
            distances.unionByName(improved)
            .groupBy("vertex")
            .agg(F.min(F.struct("steps", "source")).alias("least"))
            .select("vertex", "least.*")
        )


def _relax_edges(edges: pa.Table) -> pa.RecordBatch:
    """Relax a chunk of edges and return the vertices whose ``(steps, source)`` decreased."""

    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            edges[f"node{suffix}"].chunks + edges[f"link{suffix}"].chunks
        )

    endpoints = concat_endpoints("").dictionary_encode()
    endpoint_sources = concat_endpoints("_source")
    tails = endpoints.indices.to_numpy()
    heads = np.roll(tails, len(edges))[tails.argsort()]
    degree = np.bincount(tails)
    end_offsets = degree.cumsum()

    # Encode (steps, source) as one order-preserving integer cost: steps * stride + source index.
    sources = endpoint_sources.drop_null().unique().sort()
    stride = max(len(sources), 1)
    encoded = pc.add(
        pc.multiply(concat_endpoints("_steps"), stride),
        pc.index_in(endpoint_sources, sources),
    )
    initial_costs = np.empty(len(degree), np.int64)
    initial_costs[tails] = encoded.fill_null(_UNREACHED).to_numpy()

    costs = initial_costs.copy()
    frontier = np.flatnonzero(initial_costs != _UNREACHED)
    while len(frontier):
        n_out = degree[frontier]
        neighbours = heads[
            np.repeat(end_offsets[frontier] - n_out.cumsum(), n_out)
            + np.arange(n_out.sum())
        ]
        candidate_costs = np.repeat(costs[frontier] + stride, n_out)
        is_lower = candidate_costs < costs[neighbours]
        np.minimum.at(costs, neighbours[is_lower], candidate_costs[is_lower])
        frontier = np.unique(neighbours[is_lower])

    improved = np.flatnonzero(costs < initial_costs)
    steps, source_idx = np.divmod(costs[improved], stride)
    return pa.record_batch(
        {
            "vertex": endpoints.dictionary.take(improved),
            "steps": steps,
            "source": sources.take(source_idx),
        }
    )
