"""A forest of random-projection trees over a single bounded-size shard of vectors."""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the exact Euclidean distance from `query` to each vector, in double precision."""
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _get_node_offsets(num_points: int, level: int) -> np.ndarray:
    """Return the offsets of a level's nodes in the tree's point order. Each split halves a node."""
    return np.arange((1 << level) + 1) * num_points >> level


@dataclass
class ProjectionForest:
    """Balanced trees whose nodes split at the median along one random direction per level.

    Identical vectors are deduplicated into one point, so duplicates cannot overfill a leaf. Nodes
    are numbered from 1, and the children of `n` are `2n` and `2n + 1`.
    """

    directions: np.ndarray
    medians: np.ndarray
    orders: np.ndarray
    point_of: np.ndarray

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> "ProjectionForest":
        """Build a forest whose leaves hold at most `max(leaf_size, 2)` points."""
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        depth = max(math.ceil(math.log2(len(points) / max(leaf_size, 2))), 0)
        directions = rng.normal(size=(num_trees, depth, points.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        medians = np.zeros((num_trees, 1 << depth))
        orders = np.tile(np.arange(len(points), dtype=np.int32), (num_trees, 1))
        for tree, order in enumerate(orders):
            for level, projections in enumerate(directions[tree] @ points.T):
                nodes = np.repeat(
                    np.arange(1 << level),
                    np.diff(_get_node_offsets(len(points), level)),
                )
                order[:] = order[np.lexsort((projections[order], nodes))]
                midpoints = _get_node_offsets(len(points), level + 1)[1::2]
                below = projections[order[midpoints - 1]]
                above = projections[order[midpoints]]
                medians[tree, 1 << level : 2 << level] = (below + above) / 2
        return cls(directions, medians, orders, point_indices)

    def to_bytes(self) -> bytes:
        """Serialise the forest as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "ProjectionForest":
        """Deserialise a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(archive)))

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of every leaf of every tree, in best-first order.

        All trees share one priority queue. A branch's cost is the sum of squared distances from
        the query to the splitting hyperplanes that separate it from that branch.
        """
        projections = (self.directions @ query).tolist()
        first_leaf = self.medians.shape[1]
        num_points = self.orders.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = projections[tree][node.bit_length() - 1] - self.medians.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            start = (node - first_leaf) * num_points
            yield self.orders[
                tree, start // first_leaf : (start + num_points) // first_leaf
            ]

    def candidates(self, query: np.ndarray, leaves: int, least: int) -> np.ndarray:
        """Return row indices from the best `leaves` leaves, adding more to reach `least` points."""
        is_seen = np.zeros(self.orders.shape[1], bool)
        leaf_iter = self.leaves(query)
        while batch := list(islice(leaf_iter, leaves)):
            is_seen[np.concatenate(batch)] = True
            if np.count_nonzero(is_seen) >= least:
                break
        return np.flatnonzero(is_seen[self.point_of])

    def leaves_needed(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the number of leaves a search must visit to find each of the given rows."""
        target_points = self.point_of[rows]
        first_seen_at = np.zeros(self.orders.shape[1], np.int64)
        for num_visited, leaf in enumerate(self.leaves(query), 1):
            first_seen_at[leaf[first_seen_at[leaf] == 0]] = num_visited
            if first_seen_at[target_points].all():
                break
        return first_seen_at[target_points]
