"""A forest of random-projection trees over one shard of vectors."""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees that split their rows at the median of a random projection.

    For each tree, ``directions`` holds one projection direction per level, ``cuts`` holds one split
    threshold per node (in 1-based heap order), and ``orders`` holds the row indices in leaf order.
    Rows are sorted by id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> "Forest":
        """Build a forest over all rows. Identical vectors are split too, so no leaf is oversized."""
        n_rows, dimensions = vectors.shape
        depth = max(0, math.ceil(math.log2(n_rows / max(leaf_size, 2))))
        directions = np.random.default_rng(seed).normal(
            size=(n_trees, dimensions, depth)
        )
        if depth <= dimensions:
            directions = np.linalg.qr(directions)[0]
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)

        thresholds = np.zeros((n_trees, 1 << depth))
        orders = np.tile(
            np.arange(n_rows, dtype=np.min_scalar_type(n_rows)), (n_trees, 1)
        )
        for projections, tree_thresholds, order in zip(
            vectors @ directions, thresholds, orders
        ):
            for level in range(depth):
                bounds = np.arange((2 << level) + 1) * n_rows >> (level + 1)
                node_indices = np.repeat(np.arange(1 << level), np.diff(bounds[::2]))
                order[:] = order[np.lexsort([projections[order, level], node_indices])]
                left_max, right_min = (
                    projections[order[bounds[1::2] + offset], level]
                    for offset in (-1, 0)
                )
                tree_thresholds[1 << level : 2 << level] = left_max / 2 + right_min / 2
        return cls(ids, vectors, directions, thresholds, orders)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialize a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest, including its vectors, for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def search(
        self, query: np.ndarray, query_id: int, k: int, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the ``k`` nearest rows found, excluding ``query_id``.

        All trees share one priority queue of unexplored branches. A branch's cost is the sum of the
        squared margins of the splits crossed to get to it. A vector at distance d has a squared
        difference of about d^2 / dimensions along a random direction, so the search stops once
        every branch costs more than ``reach`` times that value for the current k-th distance.
        There is no limit on the number of candidates.
        """
        (n_trees, dimensions, depth), n_rows = self.directions.shape, len(self.ids)
        projections = (query @ self.directions).tolist()
        thresholds = self.cuts.data
        tolerance = 1e-24 * float(query @ query)
        is_unvisited = self.ids != query_id
        nearest_rows = np.empty(0, np.int64)
        distances = np.empty(0)
        max_cost = math.inf
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        leaf_batch_size = n_trees
        while queue and queue[0][0] <= max_cost:
            leaves = []
            while queue and queue[0][0] <= max_cost and len(leaves) < leaf_batch_size:
                cost, tree, node = heapq.heappop(queue)
                for projection in projections[tree][node.bit_length() - 1 :]:
                    margin = projection - thresholds[tree, node]
                    node = 2 * node + (margin > 0)
                    if (sibling_cost := cost + margin * margin) <= max_cost:
                        heapq.heappush(queue, (sibling_cost, tree, node ^ 1))
                leaf = node - (1 << depth)
                start = leaf * n_rows >> depth
                end = (leaf + 1) * n_rows >> depth
                leaves.append(self.orders[tree, start:end])

            is_candidate = np.zeros(n_rows, bool)
            is_candidate[np.concatenate(leaves)] = True
            rows = np.flatnonzero(is_candidate & is_unvisited)
            is_unvisited[rows] = False
            nearest_rows, distances = self._rerank(
                query, rows, nearest_rows, distances, k
            )
            if len(nearest_rows) == k and reach < math.inf:
                max_cost = reach * float(distances[-1] ** 2) / dimensions + tolerance
            leaf_batch_size *= 2
        return self.ids[nearest_rows], distances

    def _rerank(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        nearest_rows: np.ndarray,
        nearest_distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = self.vectors.take(rows, axis=0) - query
        distances = np.append(
            nearest_distances, np.sqrt(np.einsum("ij,ij->i", differences, differences))
        )
        rows = np.append(nearest_rows, rows)
        if len(rows) > k:
            is_within_kth = distances <= np.partition(distances, k - 1)[k - 1]
            rows = rows[is_within_kth]
            distances = distances[is_within_kth]
        top_k = np.lexsort([rows, distances])[:k]
        return rows[top_k], distances[top_k]
