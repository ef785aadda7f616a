"""A forest of Burkhard-Keller trees over 64-bit fingerprints, stored in flat arrays.

Each edge is labeled with the Hamming distance between child and parent. For a query at distance
``d`` from a node, the triangle inequality limits the search to edges from ``d - radius`` to
``d + radius``. Construction and search are vectorized across all trees, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_NUM_DISTANCES = 65
_ROOT = -1
_SEARCH_BATCH_SIZE = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per bucket. A node's edge is encoded as parent index * 65 + distance."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the forest. Nodes are sorted by bucket; each bucket's first node is its root."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        edges = np.full(len(buckets), _ROOT, np.int64)
        roots = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(roots != np.arange(len(buckets)))
        parents = roots[pending]
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            # The first candidate for each edge becomes the child; the rest go into its subtree.
            unique_edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_indices]] = unique_edges
            parents = pending[first_indices][inverse]
            pending = np.delete(pending, first_indices)
            parents = np.delete(parents, first_indices)
        return cls(buckets, fingerprints, edges)

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and node indices for same-bucket matches in ``radius``."""
        children = np.argsort(self.edges)
        edges = self.edges[children]
        queries = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(queries, np.searchsorted(self.buckets, buckets[queries]))]
        while stack:
            queries, nodes = stack.pop()
            distances = _hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            yield queries[distances <= radius], nodes[distances <= radius]

            base = nodes * _NUM_DISTANCES
            edge_starts = np.searchsorted(
                edges, base + np.maximum(distances - radius, 0)
            )
            edge_ends = np.searchsorted(
                edges, base + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            )
            counts = edge_ends - edge_starts
            queries = np.repeat(queries, counts)
            nodes = children[
                np.arange(len(queries)) + np.repeat(edge_ends - counts.cumsum(), counts)
            ]
            for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
                batch = slice(start, start + _SEARCH_BATCH_SIZE)
                stack.append((queries[batch], nodes[batch]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
