"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

_LLOYD_ITERATIONS = 10


class KMeansTree:
    """Recursively splits a sample into up to `branching` clusters, down to `leaf_size` vectors.

    Nodes and leaves are numbered depth-first, so leaves with nearby IDs are close in vector space.
    Each node has a margin (`_promises`): the expected maximum offset of its vectors from its
    centroid along any one direction.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        rng = np.random.default_rng(0)
        centroids = []
        margins = []
        self._children: list[list[int]] = []

        def build_subtree(vectors: np.ndarray) -> int:
            node = len(centroids)
            num_clusters = min(branching, -(-len(vectors) // leaf_size))
            centroids.append(vectors.mean(axis=0))
            margins.append(
                np.sqrt(2 * np.log(len(vectors)) * vectors.var(axis=0).mean())
            )
            self._children.append([])
            if (
                num_clusters > 1
                and len(clusters := _fit_kmeans(vectors, num_clusters, rng)) > 1
            ):
                self._children[node] = [build_subtree(cluster) for cluster in clusters]
            return node

        build_subtree(
            np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
        )
        self._centres = np.array(centroids)
        self._promises = np.array(margins)
        leaf_nodes = (
            node for node, children in enumerate(self._children) if not children
        )
        self._leaf_of = {node: leaf_id for leaf_id, node in enumerate(leaf_nodes)}
        self.leaf_count = len(self._leaf_of)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                labels = _nearest_centre(vectors[rows], self._centres[children])
                stack += [
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaf_ids[rows] = self._leaf_of[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs best-first, by estimated maximum inner product with `query`.

        Unexplored branches are kept in a priority queue. The sample size bounds the node count, so
        a single matrix-vector product ranks all nodes and the queue only stores their ranks.
        """
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        order = np.argsort(-(self._centres @ direction + self._promises), kind="stable")
        nodes = order.tolist()
        ranks = np.argsort(order).tolist()
        queue = [ranks[0]]
        while queue:
            node = nodes[heappop(queue)]
            if children := self._children[node]:
                for child in children:
                    heappush(queue, ranks[child])
            else:
                yield self._leaf_of[node]


def _fit_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = rng.choice(vectors, k, replace=False)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centre(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centre(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
