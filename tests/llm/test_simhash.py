"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartilha.llm import simhash
from cartilha.llm.bk_trees import BkForest, build_trees
from cartilha.llm.components import contract_to_stars, find_component_roots
from cartilha.llm.queries import simhash_components
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    random_text,
    read_stored_rows,
    table,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_roots(fingerprints, radius=4):
    return reference_component_roots(
        fingerprints,
        [
            pair
            for pair in combinations(set(fingerprints), 2)
            if distance(*pair) <= radius
        ],
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_near_duplicate_roots([value for _, value in fingerprints])

    def min_doc_id(root):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if roots[value] == root and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, min_doc_id(roots[value])) for doc_id, value in fingerprints]


def clustered_fingerprints(count):
    """Generate fingerprints by random walks that flip 1-6 bits per step, producing edges, near misses and long chains."""
    random, fingerprints = Random(1), []
    for _ in range(count):
        base = (
            random.choice(fingerprints[-20:])
            if fingerprints and random.random() < 0.97
            else random.getrandbits(64)
        )
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in random.sample(range(64), random.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_sample_documents_match_reference(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(read_stored_rows(sample_dir))
    ]
    assert_rows_equal(simhash_components(spark, sample_dir), expected)


def test_groups_edge_cases_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[
            (20 + copy, f"{random_text(9, 900)} {random_text(copy, 2)}")
            for copy in range(12)
        ],
        (40, "A b"),
    ]
    expected = reference_groups(rows)
    assert len({value for _, value, group_id in expected if group_id == 20}) > 1
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows_equal(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups],
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected_rows = [
        EDGE_CASE_DOCUMENTS[index] for index in (0, 2, 4, 6, 9, 10, 11, 12)
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS)),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 4, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.append(clustered_fingerprints(200), [0, -1])
    tree_sizes = np.array([1, 120, len(fingerprints) - 121])
    forest = BkForest(fingerprints, build_trees(fingerprints, tree_sizes), tree_sizes)
    matches = np.hstack(
        list(
            forest.search(
                np.tile(fingerprints, 3), np.full(3, len(fingerprints)), radius
            )
        )
    )
    pairs = [
        (probe, node)
        for probe in fingerprints.tolist()
        for node in fingerprints.tolist()
    ]
    assert_rows_equal(
        matches.T.tolist(), [pair for pair in pairs if 0 < distance(*pair) <= radius]
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_share_a_shard_at_any_corpus_size(count):
    masks = simhash.build_shard_masks(count, 4)
    random = Random(count)
    assert count <= simhash.FINGERPRINTS_PER_SHARD << (
        min(distance(mask, 0) for mask in masks) + 1
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in random.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_oversized_shards_preserve_components_without_broadcast(
    spark, monkeypatch, plan_of
):
    fingerprints = clustered_fingerprints(400).tolist()
    monkeypatch.setattr(simhash, "TREE_NODES", 4)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", 1000)
    edges_df = simhash.find_near_duplicate_edges(
        table(spark, "fingerprint long", zip(fingerprints))
    )
    assert "Broadcast" not in plan_of(edges_df)
    assert reference_component_roots(
        fingerprints, edges_df.collect()
    ) == reference_near_duplicate_roots(fingerprints)


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    chain = Random(3).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(
        find_component_roots(table(spark, "one long, other long", edges)), expected
    )
    assert_rows_equal(
        np.transpose(contract_to_stars(*np.transpose(edges))).tolist(), expected
    )
