"""A random-projection forest with best-first search for approximate nearest neighbours."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth; node ``n`` has the children ``2n`` and ``2n + 1``.

    ``normals[tree, node]`` and ``levels[tree, node]`` are the normal and threshold of each internal
    node's hyperplane. The root is node 1, and leaves are numbered consecutively across trees.
    """

    normals: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Split each node at the median projection onto the line through two random node points."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]))
        thresholds = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            points = {1: sample}
            for node in range(1, 1 << depth):
                node_points = points.pop(node)
                normal = np.subtract(*rng.choice(node_points, 2, replace=False))
                normal = normal if normal.any() else rng.normal(size=len(normal))
                normals[tree, node] = normal / np.linalg.norm(normal)
                projections = node_points @ normals[tree, node]
                thresholds[tree, node] = np.median(projections)
                points[2 * node], points[2 * node + 1] = np.array_split(
                    node_points[projections.argsort()], 2
                )
        return cls(normals, thresholds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        trees, n_leaves = self.levels.shape
        nodes = np.ones((len(vectors), trees), np.int32)
        for tree, tree_nodes in enumerate(nodes.T):
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", vectors, self.normals[tree, tree_nodes]
                )
                tree_nodes[:] = 2 * tree_nodes + (
                    projections > self.levels[tree, tree_nodes]
                )
            tree_nodes += (tree - 1) * n_leaves
        return nodes

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by the trees.

        A node's priority is the sum of the squared distances to the hyperplanes that the query must
        cross to reach it.
        """
        trees, n_leaves = self.levels.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    query @ self.normals[tree, node] - self.levels[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def first_leaves(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the first ``count`` leaves visited for each query."""
        return np.array(
            [list(islice(self.search(query), count)) for query in queries], np.int32
        )

    def visits_for_recall(
        self, sample: np.ndarray, k: int, recall: float, trials: int
    ) -> int:
        """Estimate how many leaves a search must visit to reach the target ``recall`` at ``k``.

        This is measured against brute force for the first ``trials`` vectors of the sample.
        Neighbours are closer in the full dataset than in a sample, so the recall there is higher.
        """
        leaves = self.leaves_of(sample)
        visits = [len(self.levels)]
        for query_index, query in enumerate(sample[:trials]):
            nearest = np.argsort(np.square(sample - query).sum(axis=1))[: k + 1]
            pending = [
                set(leaf_ids)
                for leaf_ids in leaves[nearest[nearest != query_index]].tolist()
            ]
            for visit, leaf in enumerate(self.search(query), 1):
                visits += [visit for leaf_ids in pending if leaf in leaf_ids]
                if not (
                    pending := [
                        leaf_ids for leaf_ids in pending if leaf not in leaf_ids
                    ]
                ):
                    break
        return max(len(self.levels), int(np.quantile(visits, recall, method="higher")))
