"""Exact top-k inner product search with term-at-a-time scoring.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and each
(block, shard) pair forms a tile. A tile builds an inverted index of its shard. For each query term,
the postings are scaled by the query weight and added to a dense array of candidate scores. A
partial sort selects the tile's top k from that array, and the per-tile results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.batches import lengths_to_offsets
from registry_lake.sources.scratch import materialize_counted

# Target number of query and candidate terms per tile. A tile's compute scales with their product
# and its shuffle size with their sum, so set both as high as worker memory allows.
BLOCK_TERMS = 200_000
SHARD_TERMS = 400_000

# The shard rows that contain a term, as an index array or a slice, and their weights.
Postings = tuple[np.ndarray | slice, np.ndarray]


def quantize(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """Convert dense vectors to sparse ``(id, terms)`` rows with weights ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped. Empty vectors
    are kept, and vectors may differ in length: missing components are treated as zero.
    """

    def to_term(x: Column, position: Column) -> Column:
        weight = F.floor(x.cast("double") * scale)
        return F.struct(position.cast("long").alias("term"), weight.alias("weight"))

    # Spark orders NaN above infinity.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    terms = F.filter(F.transform(vector, to_term), lambda entry: entry.weight != 0)
    return vectors.filter(is_finite).select(
        F.col(id_column).alias("id"), terms.alias("terms")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_terms: int = BLOCK_TERMS,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, id, score``.

    Both inputs have an integer ``id`` and ``terms``, an array of integer ``(term, weight)``; other
    columns are ignored. Scores are exact as long as they fit in 64 bits, candidates that share no
    term score zero, and ties go to the smaller id. Rows with a null id or null terms are dropped,
    and the rest are deduplicated by id, keeping the maximum ``terms`` value.
    """
    queries, n_blocks = _materialize_and_count_partitions(queries, block_terms)
    candidates, n_shards = _materialize_and_count_partitions(candidates, shard_terms)

    def assign_partition(n_partitions: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id)

    blocks = queries.select(
        "*",
        assign_partition(n_blocks).alias("block"),
        replicate(n_shards).alias("shard"),
    )
    shards = candidates.select(
        "*",
        replicate(n_blocks).alias("block"),
        assign_partition(n_shards).alias("shard"),
    )
    # Tiles are small but compute-heavy, so aim for one task per tile.
    blocks, shards = (
        df.repartition(n_blocks * n_shards, "block", "shard").groupBy("block", "shard")
        for df in (blocks, shards)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        blocks.cogroup(shards)
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _materialize_and_count_partitions(
    rows: DataFrame, terms_per_partition: int
) -> tuple[DataFrame, int]:
    """Deduplicate by id and return the materialized rows and the number of partitions they need."""
    terms = F.filter(
        "terms", lambda entry: entry.term.isNotNull() & entry.weight.isNotNull()
    )
    deduplicated, n_rows = materialize_counted(
        rows.filter("id IS NOT NULL AND terms IS NOT NULL")
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.max(terms).alias("terms"))
    )
    n_terms = deduplicated.agg(F.sum(F.size("terms"))).first()[0] or 0
    return deduplicated, (n_rows + n_terms) // terms_per_partition + 1


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    postings = _build_postings(shard)
    query_rows, terms, weights = _to_coo(block)
    offsets = query_rows.searchsorted(np.arange(len(block) + 1))
    results = [np.empty((3, 0), np.int64)]
    for query_id, query_slice in zip(
        block["id"].to_numpy(), map(slice, offsets, offsets[1:])
    ):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(
            terms[query_slice].tolist(), weights[query_slice].tolist()
        ):
            if term in postings:
                rows, row_weights = postings[term]
                scores[rows] += row_weights * weight
        top_rows = _top_k_indices(scores, k + exclude_own_id)
        if exclude_own_id:
            top_rows = top_rows[ids[top_rows] != query_id]
        results.append(
            np.stack(
                [np.full(len(top_rows), query_id), ids[top_rows], scores[top_rows]]
            )
        )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _to_coo(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to COO arrays of row index, term and weight, ordered by row."""
    term_lists = table["terms"].combine_chunks()
    entries = term_lists.flatten()
    terms, weights = (
        entries.field(x).to_numpy().astype(np.int64) for x in ("term", "weight")
    )
    return (
        np.repeat(np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()),
        terms,
        weights,
    )


def _build_postings(shard: pa.Table) -> dict[int, Postings]:
    """Build an inverted index from each term to its distinct shard rows and summed weights."""
    rows, terms, weights = _to_coo(shard)
    entries = pa.table({"term": terms, "row": rows, "weight": weights})
    summed = entries.group_by(["term", "row"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    summed = summed.sort_by([("term", "ascending"), ("row", "ascending")])
    distinct_terms, counts = np.unique(summed["term"].to_numpy(), return_counts=True)
    split_points = lengths_to_offsets(counts)[1:-1]
    per_term = (
        np.split(summed[name].to_numpy(), split_points)
        for name in ("row", "weight_sum")
    )
    return dict(zip(distinct_terms.tolist(), map(_densify_postings, *per_term)))


def _densify_postings(rows: np.ndarray, weights: np.ndarray) -> Postings:
    """Zero-fill gaps in mostly contiguous postings, since a slice is faster than an index array."""
    span = rows[-1] + 1 - rows[0]
    if span > 2 * len(rows):
        return rows, weights
    dense_weights = np.zeros(span, np.int64)
    dense_weights[rows - rows[0]] = weights
    return slice(rows[0], rows[-1] + 1), dense_weights


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    tied = np.flatnonzero(scores == threshold)
    return np.concatenate([above, tied[: k - len(above)]])
