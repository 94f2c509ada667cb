"""Test the tiled top-k search against a brute-force search."""

import math
import random

from registry_lake.llm import queries
from registry_lake.llm.top_k import quantize, top_k
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import read_rows, write_table

SPARSE_SCHEMA = "id long, terms array<struct<term: long, weight: long>>, block string"


def brute_force(query_ids, vectors, k):
    def dot_product(left_id, right_id):
        return sum(
            weight * vectors[right_id].get(term, 0)
            for term, weight in vectors[left_id].items()
        )

    return sorted(
        (query_id, rank, neighbour_id, dot_product(query_id, neighbour_id))
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            sorted(
                set(vectors) - {query_id}, key=lambda x: (-dot_product(query_id, x), x)
            )[:k],
            1,
        )
    )


def test_neighbours_of_every_fiftieth_embedding_match_brute_force(
    spark, folder, tmp_path
):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(folder("sf0.001"), "embeddings")
    ]
    valid_rows = rows + [
        (-50, [0.0] * 64),
        (1000, []),
        (1001, [-0.5, 1e6]),
        (1002, rows[0][1]),
        (1003, rows[0][1]),
    ]
    invalid_rows = [
        (1050, None),
        (1100, [1.0, None]),
        (1150, [math.nan]),
        (1151, [-math.inf, 9.0]),
    ]
    vectors = {
        vec_id: dict(enumerate(math.floor(256 * x) for x in vector))
        for vec_id, vector in valid_rows
    }

    data_dir = write_table(tmp_path, "embeddings", valid_rows + invalid_rows)
    actual = queries.find_nearest_embeddings(spark, data_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert sorted(actual.collect()) == brute_force(query_ids, vectors, 5)


def test_sparse_vectors_with_ties_across_tiles_match_brute_force(spark):
    rng = random.Random(5)
    vectors = {
        vec_id: {
            term * 10**12: rng.choice([-1, 1, 2])
            for term in rng.sample(range(12), vec_id % 4)
        }
        for vec_id in range(60)
    }
    rows = [(vec_id, list(terms.items()), "clash") for vec_id, terms in vectors.items()]
    vectors_df = create_literal_df(
        spark, [*rows, *rows[:9], (None, [(0, 5)], ""), (99, None, "")], SPARSE_SCHEMA
    )
    actual = top_k(vectors_df, vectors_df, 7, block_terms=50, shard_terms=30)
    assert sorted(actual.collect()) == brute_force(vectors, vectors, 7)


def test_handles_fewer_than_k_candidates_including_self_match(spark):
    dense = create_literal_df(
        spark,
        [(1, [1.0], 0), (2, [-0.25], 0)],
        "key long, vector array<double>, terms int",
    )
    vectors = quantize(dense, "key", "vector", scale=2)
    actual = top_k(vectors.filter("id = 1"), vectors, 5, exclude_own_id=False)
    assert sorted(actual.collect()) == [(1, 1, 1, 4), (1, 2, 2, -2)]


def test_sums_weights_of_duplicate_common_and_rare_terms(spark):
    rows = [(vec_id, [(0, 1), (0, vec_id)], "") for vec_id in range(1, 9)]
    rows += [(vec_id, [(0, 1), (7, 2), (7, 3)], "") for vec_id in (0, 9)]
    vectors_df = create_literal_df(spark, rows, SPARSE_SCHEMA)
    actual = top_k(vectors_df.filter("id = 0"), vectors_df, 2)
    assert sorted(actual.collect()) == [(0, 1, 9, 26), (0, 2, 8, 9)]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.find_nearest_embeddings(spark, empty_dir).collect() == []
