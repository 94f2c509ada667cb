"""Test fingerprints against a reference SimHash and duplicate groups against an all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from registry_lake.llm import queries
from registry_lake.llm.pivots import find_near_duplicate_edges, pivot_families
from registry_lake.llm.simhash import drop_near_duplicates
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import generate_text, split_words, write_table


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_radius(radius, fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_document_fingerprints_and_groups_match_reference(spark, texts, tmp_path):
    extended_texts = {
        10_000 + n: f"{generate_text(7, 1500)} {generate_text(8, 3 * n)}"
        for n in range(25)
    }
    texts = texts | extended_texts
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(
        fingerprints, find_pairs_within_radius(2, fingerprints)
    )
    assert len({fingerprints[doc_id] for doc_id in extended_texts}) > len(
        {groups[doc_id] for doc_id in extended_texts}
    )

    actual = queries.find_near_duplicate_documents(
        spark, write_table(tmp_path, "documents", list(texts.items()))
    )
    assert sorted(actual.collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(("radius", "cell_size"), [(2, 12), (3, 256), (0, 256)])
def test_edges_preserve_connected_components_in_dense_cells(spark, radius, cell_size):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)] + [0, 2**63]
    clustered_hashes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres
        for _ in range(150)
    }
    fingerprints = {
        x: x
        for x in np.array(list(clustered_hashes), np.uint64).view(np.int64).tolist()
    }
    edges = find_near_duplicate_edges(
        create_literal_df(spark, zip(fingerprints), "fingerprint long"),
        radius,
        cell_size,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(radius, fingerprints)
    )


@pytest.mark.parametrize("seed", range(3))
def test_every_bit_pair_is_outside_some_pivot_family_mask(seed):
    families = pivot_families(2, seed)
    masks = np.bitwise_or.reduce(families ^ families[:, :1], axis=1).tolist()
    for bit_a, bit_b in combinations(range(64), 2):
        assert any(mask & (1 << bit_a | 1 << bit_b) == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(1), "later"),
        (3, generate_text(1).upper(), "stays"),
        (None, generate_text(1), "unnamed"),
        (3, generate_text(2), "stays"),
        (3, generate_text(2), "stays"),
        (None, generate_text(3), "stays"),
        (8, None, "stays"),
        (9, " ", "later"),
    ]
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, fingerprint string"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in rows if row[2] == "stays"}
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.find_near_duplicate_documents(spark, empty_dir).collect() == []
