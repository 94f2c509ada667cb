"""Near-duplicate detection with SimHash: group fingerprints within a small Hamming distance.

Fingerprints are deduplicated before any comparison, :mod:`pivots` finds the edges between distinct
fingerprints, and the groups are the connected components of the resulting graph.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.batches import map_chunks, text_or_empty
from registry_lake.llm.frames import join_hot_keys, unpack_rows, pack_row
from registry_lake.llm.pivots import find_near_duplicate_edges
from registry_lake.operators.components import connected_components
from registry_lake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and ASCII-lowercased. Shingles are space-joined and weighted by frequency. A
    text with fewer than ``shingle_words`` words forms a single shingle, and a null text or one
    without words has fingerprint zero.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(map(fingerprint_text, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(buffer, np.int64))

    return map_chunks(text_or_empty(text), fingerprint_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a
    connected component. Duplicate rows are preserved, and ``component_id`` is null only if every id
    in the group is null. Texts are read once and never shuffled; other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    groups = materialize(
        _group_representatives(fingerprints, F.col("id"), max_distance)
    )
    return join_hot_keys(fingerprints, groups, "fingerprint").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash and
    then by input order.
    """
    doc_id = F.col(id_column)
    hashed_docs = materialize(
        docs.select(
            pack_row(),
            simhash(text, shingle_words).alias("fingerprint"),
            F.struct(
                doc_id.isNull().alias("unnamed"),
                doc_id.alias("id"),
                F.xxhash64(text).alias("text_hash"),
                F.monotonically_increasing_id().alias("row_number"),
            ).alias("precedence"),
        )
    )
    groups = _group_representatives(hashed_docs, F.col("precedence"), max_distance)
    retained_ids = materialize(groups.select("first.row_number").distinct())
    rows = hashed_docs.select("row", "precedence.row_number")
    # Retained ids grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    return unpack_rows(
        rows.join(retained_ids.hint("shuffle_hash"), "row_number", "left_semi"), []
    )


def _group_representatives(
    df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's ``n_rows`` and ``first``, its group's minimum sort key."""
    vertices = materialize(
        df.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min(sort_key).alias("own")
        )
    )
    edges = materialize(find_near_duplicate_edges(vertices, max_distance))
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )
    min_keys = materialize(
        components.join(vertices, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("first"))
    )
    return vertices.join(
        components.join(min_keys, "component"), "fingerprint", "left"
    ).select("fingerprint", "n_rows", F.coalesce("first", "own").alias("first"))
