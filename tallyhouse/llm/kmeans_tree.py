"""A hierarchical k-means tree, searched best bin first.

The structure and its search are from Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High
Dimensional Data" (2014), here with branches ranked for the largest inner product. The tree holds
only centres. The vectors of its leaves stay on the cluster.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10

# A branch is ranked by the product that it promises this many deviations above its mean.
_OPTIMISM = 2.0


def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - np.square(centres).sum(axis=1) / 2, axis=1)


def _run_kmeans(
    vectors: np.ndarray, count: int, random: np.random.Generator
) -> list[np.ndarray]:
    """Lloyd's algorithm. There are fewer clusters than ``count`` if vectors coincide."""
    centres = vectors[random.choice(len(vectors), count, replace=False)]
    for _ in range(_ITERATIONS):
        nearest = _nearest_centroid(vectors, centres)
        clusters = [vectors[nearest == cluster] for cluster in np.unique(nearest)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """Nodes numbered from the root, 0, such that related leaves have close numbers.

    Attributes:
        centres: the mean of each node's vectors.
        spreads: their standard deviation along an average direction.
        children: the numbers of each node's children; empty for a leaf.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> "KMeansTree":
        """Split ``sample`` until a node has at most ``leaf_rows`` vectors or cannot be split."""
        random = np.random.default_rng(seed)
        centres = []
        spreads = []
        children = []
        unsplit = []

        def add_node(vectors: np.ndarray) -> None:
            if len(vectors) > leaf_rows:
                unsplit.append((len(centres), vectors))
            centres.append(vectors.mean(axis=0))
            spreads.append(math.sqrt(vectors.var(axis=0).mean()))
            children.append(range(0))

        add_node(sample)
        while unsplit:
            node, vectors = unsplit.pop()
            count = min(branching, math.ceil(len(vectors) / leaf_rows))
            clusters = _run_kmeans(vectors, count, random)
            if len(clusters) > 1:
                children[node] = range(len(centres), len(centres) + len(clusters))
                for cluster in clusters:
                    add_node(cluster)
        return cls(np.array(centres), np.array(spreads), children)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @property
    def leaves(self) -> list[int]:
        return [node for node, below in enumerate(self.children) if not below]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by always taking the nearest centre."""
        leaves = np.zeros(len(vectors), np.int32)
        descending = [(0, np.arange(len(vectors)))]
        while descending:
            node, rows = descending.pop()
            leaves[rows] = node
            if below := self.children[node]:
                nearest = _nearest_centroid(vectors[rows], self.centres[below])
                descending += [
                    (below[child], rows[nearest == child]) for child in set(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first.

        Each descent follows the best branch to a leaf, and puts the branches that it passes into a
        priority queue. The next descent starts from the best one waiting there.
        """
        bonus = _OPTIMISM * np.linalg.norm(query)
        waiting = [(0.0, 0)]
        while waiting:
            node = heapq.heappop(waiting)[1]
            while below := self.children[node]:
                nodes = slice(below.start, below.stop)
                promise = self.centres[nodes] @ query + bonus * self.spreads[nodes]
                (_, node), *others = sorted(
                    zip((-promise).tolist(), below, strict=True)
                )
                for branch in others:
                    heapq.heappush(waiting, branch)
            yield node
