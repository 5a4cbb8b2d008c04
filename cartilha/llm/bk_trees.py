"""BK-trees over 64-bit fingerprints, with multiple trees stored contiguously in flat arrays.

A node's children are keyed by their Hamming distance to it, and a child's whole subtree lies at that same distance.
A query at distance ``d`` from a node can therefore match only under the edges ``d - radius`` to ``d + radius``.

A tree is stored as its distinct fingerprints, root first, along with the index of each one's parent within the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cartilha.llm.vectors import lengths_to_offsets, concat_ranges

BITS = 64

# Entry d is the bitmask that selects edges 1 to d.
_EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(BITS + 1)], np.uint64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two fingerprint arrays."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a tree from each run of ``sizes`` fingerprints and return the parent indices; a root is its own parent.

    All trees are built level by level: the first fingerprint to reach an unused edge becomes its child node, and the
    others descend into that child.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while len(pending):
        edges = parents[pending] * (BITS + 1) + hamming_distance(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][inverse]
        descends = edge_children != pending
        pending = pending[descends]
        parents[pending] = edge_children[descends]
    return parents - roots


class BkForest:
    """A search index over the BK-trees produced by ``build_trees``."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._roots = lengths_to_offsets(sizes)[:-1]
        parents = parents + np.repeat(self._roots, sizes)
        children = np.flatnonzero(parents != np.arange(len(parents)))
        parents = parents[children]
        distances = hamming_distance(fingerprints[children], fingerprints[parents])
        # Each node's children are contiguous and sorted by distance; a bitmask records which distances have a child.
        self._children = children[np.lexsort((distances, parents))]
        self._first_child = lengths_to_offsets(
            np.bincount(parents, minlength=len(fingerprints))
        )
        self._edges = np.zeros(len(fingerprints), np.uint64)
        np.add.at(
            self._edges, parents, np.uint64(1) << (distances - 1).astype(np.uint64)
        )

    def search(
        self, queries: np.ndarray, counts: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Search each tree for its run of ``counts`` queries. Yields two-row arrays: queries, then their matches.

        A match differs from its query in 1 to ``radius`` bits.
        """
        nodes = np.repeat(self._roots, counts)
        while len(nodes):
            candidates = self._fingerprints[nodes]
            distances = hamming_distance(queries, candidates)
            is_match = (distances > 0) & (distances <= radius)
            yield np.stack((queries[is_match], candidates[is_match]))
            edges = self._edges[nodes]
            num_skipped = _count_edges(edges, distances - radius - 1)
            num_followed = _count_edges(edges, distances + radius) - num_skipped
            queries = np.repeat(queries, num_followed)
            nodes = self._children[
                concat_ranges(self._first_child[nodes] + num_skipped, num_followed)
            ]


def _count_edges(edges: np.ndarray, max_distance: np.ndarray) -> np.ndarray:
    return np.bitwise_count(edges & _EDGE_MASKS.take(max_distance, mode="clip")).astype(
        np.int64
    )
