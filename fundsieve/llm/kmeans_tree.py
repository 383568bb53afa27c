"""A hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """K-means tree rooted at node 0. Leaves are numbered depth-first, so nearby numbers have similar directions."""

    centres: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            if not self.children[node]:
                leaves[members] = self.leaf_numbers[node]
            elif len(members):
                nearest = (vectors[members] @ self._child_centres(node).T).argmax(
                    axis=1
                )
                stack += [
                    (child, members[nearest == index])
                    for index, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf numbers in best-bin-first order.

        Each descent follows the nearest children and pushes the unexplored branches onto a priority queue. The
        next descent starts from the queued branch whose centroid is nearest to the query.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while self.children[node]:
                branches = zip(
                    (-self._child_centres(node) @ query).tolist(),
                    self.children[node],
                    strict=True,
                )
                (_, node), *unexplored = sorted(branches)
                for branch in unexplored:
                    heappush(queue, branch)
            yield self.leaf_numbers[node]

    def _child_centres(self, node: int) -> np.ndarray:
        return self.centres[self.children[node].start : self.children[node].stop]


def fit_tree(
    sample: np.ndarray, leaf_size: float, branching: int, seed: int
) -> KMeansTree:
    """Split the non-zero `sample` vectors by spherical k-means until each leaf holds about `leaf_size` vectors."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    centroids = [np.zeros(sample.shape[1])]
    children = [range(0)]
    leaf_numbers = {}
    stack = [(0, unit_vectors)]
    while stack:
        node, members = stack.pop()
        num_clusters = min(branching, round(len(members) / leaf_size))
        clusters = (
            _spherical_kmeans(members, num_clusters, rng) if num_clusters > 1 else []
        )
        if len(clusters) < 2:
            leaf_numbers[node] = len(leaf_numbers)
            continue
        children[node] = range(len(centroids), len(centroids) + len(clusters))
        for centroid, cluster in clusters:
            stack.append((len(centroids), cluster))
            centroids.append(centroid)
            children.append(range(0))
    return KMeansTree(np.array(centroids), children, leaf_numbers)


def _spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (centroid, members) for at most `k` non-empty clusters."""
    centroids = np.unique(
        unit_vectors[rng.choice(len(unit_vectors), k, replace=False)], axis=0
    )
    for _ in range(_LLOYD_STEPS):
        is_member = (unit_vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = is_member @ unit_vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    nearest = (unit_vectors @ centroids.T).argmax(axis=1)
    return [
        (centroids[index], unit_vectors[nearest == index])
        for index in np.unique(nearest)
    ]
