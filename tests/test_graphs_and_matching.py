"""Tests comparing graph, similarity and itemset operators with brute-force implementations."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from registry_lake.operators import similarity
from registry_lake.operators.components import CHUNK_EDGES, connected_components
from registry_lake.operators.distances import nearest_sources
from registry_lake.operators.itemsets import frequent_itemsets
from registry_lake.operators.pagerank import page_rank
from registry_lake.operators.ranking import with_rank
from registry_lake.sources.literals import create_literal_df
from tests.compare import to_sorted_tuples


def shortest_path_lengths(source, edges):
    hops, frontier = {}, {source}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        frontier = {
            node for edge in edges if frontier & set(edge) for node in edge
        } - hops.keys()
    return hops


def solve_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(nodes), 1 - damping) / len(nodes)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, teleport).tolist(), strict=True)
    )


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize("chunk_edges", [CHUNK_EDGES, 7])
def test_connected_components_on_chain_star_and_random_edges(spark, chunk_edges):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(80)] * 2
    edges_df = create_literal_df(
        spark, [*edges, (999, 999), (None, 1)], "one bigint, other bigint"
    )
    components = defaultdict(set)
    for node, component in connected_components(edges_df, chunk_edges).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(shortest_path_lengths(node, edges))
        for node in {edge[0] for edge in edges}
    }


@pytest.mark.parametrize("chunk_edges", [CHUNK_EDGES, 6])
def test_nearest_sources_breaks_ties_by_smallest_source(spark, chunk_edges):
    rng = random.Random(2)
    links = [[str(node) for node in rng.sample(range(90), 3)] for _ in range(30)]
    links += [["a", "b"], ["b", "c"], ["x", "y"]]
    sources = ["1", "10", "2", "33", "50", "a", "c", "alone"]
    expected = {}
    for source in sources:
        for node, hops in shortest_path_lengths(source, links).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    memberships = [
        (node, str(link_id)) for link_id, link in enumerate(links) for node in link
    ] * 2
    result_df = nearest_sources(
        create_literal_df(spark, memberships, "node string, link string"),
        create_literal_df(spark, zip(sources * 2), "node string"),
        chunk_edges,
    )
    assert sorted(to_sorted_tuples(result_df)) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_sources_on_long_chain_attached_to_large_core(spark):
    core = [(f"core{n}", "hub") for n in range(900)]
    chain = [
        (f"chain{n}", f"link{n + offset}") for n in range(300) for offset in (0, 1)
    ]
    result_df = nearest_sources(
        create_literal_df(
            spark, [*core, ("core1", "link0"), *chain], "node string, link string"
        ),
        create_literal_df(spark, [("core0",)], "node string"),
        chunk_edges=1500,
    )
    assert sorted(to_sorted_tuples(result_df, "node", "hops")) == sorted(
        [(f"core{n}", min(n, 1)) for n in range(900)]
        + [(f"chain{n}", n + 2) for n in range(300)]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (2, 1, 1), (2, 3, 5), (1, 3, 1), (4, 1, 2), (4, 5, 2), (4, 4, 1)],
        [(0, leaf, 1) for leaf in range(1, 50)],
    ],
    ids=["cycles", "dead ends"],
)
def test_page_rank_matches_linear_system_solution(spark, edges):
    edges_df = create_literal_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    assert dict(page_rank(edges_df).collect()) == pytest.approx(
        solve_pagerank(edges), rel=1e-10
    )


@pytest.mark.parametrize("pieces", similarity.PIECES_BY_CROWD.values())
def test_near_matches_finds_all_pairs_within_edit_distance_two(
    spark, monkeypatch, pieces
):
    monkeypatch.setattr(similarity, "PIECES_BY_CROWD", {1: pieces})
    rng = random.Random(pieces)

    def misspell(name):
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(name))
            char = rng.choice(["", "A", "Ç", "𝄞"])
            name = name[:index] + char + name[index + rng.randint(0, 1) :]
        return name

    base_names = [
        "".join(rng.choices("ABÇ ", k=length)) for length in (1, 3, 6, 7, 9, 12, 20)
    ]
    left, right = (
        {(rng.choice("12"), misspell(name)) for name in base_names for _ in range(16)}
        for _ in "lr"
    )
    input_dfs = (
        create_literal_df(spark, rows, "place string, name string")
        for rows in (left, right)
    )
    actual = similarity.near_matches(*input_dfs, ["place"], "name").collect()
    assert sorted(actual) == sorted(
        (left_row, right_row, edits(left_row[1], right_row[1]))
        for left_row in left
        for right_row in right
        if left_row[0] == right_row[0] and edits(left_row[1], right_row[1]) <= 2
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 7))) for _ in range(60)]
    baskets.append(range(25))
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_itemsets(
        create_literal_df(spark, basket_items, "basket int, item int"), 4, 4
    ).collect()
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        entry for entry in counts.items() if entry[1] >= 4
    )


def test_ties_share_a_rank(spark):
    scores_df = create_literal_df(spark, zip([5, 9, 5, 1]), "score int")
    assert to_sorted_tuples(with_rank(scores_df, "score", "rank")) == [
        (1, 4),
        (5, 2),
        (5, 2),
        (9, 1),
    ]
