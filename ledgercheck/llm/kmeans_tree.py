"""A hierarchical k-means tree with best-bin-first leaf traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014),
adapted for inner product search: a branch's priority is the dot product of the query and its
centroid, plus a margin for the spread of its vectors around that centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12
_MARGIN_STDDEVS = 2.0


class _InternalNode(NamedTuple):
    centres: np.ndarray
    margins: np.ndarray
    branches: tuple[_InternalNode | int, ...]


class KMeansTree:
    """A hierarchical k-means tree fitted on a sample of vectors.

    Leaf ids run from 0 to ``n_leaves - 1`` in depth-first order, so leaves with nearby ids tend to
    hold similar vectors.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        self.n_leaves = 0
        self._branching = branching
        self._leaf_size = leaf_size
        self._root, _ = self._grow(sample, np.random.default_rng(0))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                labels = _nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (branch, rows[labels == i])
                    for i, branch in enumerate(node.branches)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, expanding internal nodes lazily."""
        query_norm = np.linalg.norm(query)
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            _, _, node = heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            priorities = node.centres @ query + query_norm * node.margins
            for priority, branch in zip(priorities.tolist(), node.branches):
                heappush(queue, (-priority, next(tiebreaker), branch))

    def _grow(
        self, vectors: np.ndarray, rng: np.random.Generator
    ) -> tuple[_InternalNode | int, float]:
        """Recursively build the subtree for ``vectors`` and return it with its margin."""
        if len(vectors) > self._leaf_size:
            clusters = _fit_kmeans(vectors, self._branching, rng)
            if len(clusters) > 1:
                centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
                branches, margins = zip(
                    *(self._grow(cluster, rng) for cluster in clusters)
                )
                return _InternalNode(centroids, np.array(margins), branches), max(
                    margins
                ) + _compute_margin(centroids)
        self.n_leaves += 1
        return self.n_leaves - 1, _compute_margin(vectors)


def _fit_kmeans(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = rng.choice(vectors, min(max_clusters, len(vectors)), replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


def _compute_margin(vectors: np.ndarray) -> float:
    return (
        _MARGIN_STDDEVS * float(np.sqrt(vectors.var(axis=0).mean()))
        if vectors.size
        else 0.0
    )
