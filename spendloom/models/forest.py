"""In-memory representation of a tree ensemble as flat arrays, with conversion to and from Arrow."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from spendloom.models.batches import get_list_offsets

LEAF = -1

# Sentinel for missing feature values during fitting. It sorts first, so missing values go left.
MISSING = -1e38

# Number of (row, tree) pairs traversed per chunk, sized to keep working arrays in the CPU cache.
_PAIRS_PER_STEP = 16_384
# For many rows and small trees, evaluating every split column-wise is faster than traversal.
_MIN_SWEPT_ROWS = 4_000
_ROWS_PER_SWEEP = 16_384
_MAX_SWEPT_NODES = 127


class Forest(NamedTuple):
    """A tree ensemble stored as concatenated node arrays. It predicts the mean over its trees."""

    starts: (
        np.ndarray
    )  # Offset of each tree's root node, followed by the total node count.
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # Child indices are relative to the start of their tree.
    right: np.ndarray
    value: np.ndarray

    @property
    def tree_count(self) -> int:
        return len(self.starts) - 1

    def trees(self, start: int, stop: int) -> "Forest":
        """Return a forest containing only the trees in the range [`start`, `stop`)."""
        starts = self.starts[start : stop + 1]
        return Forest(
            starts - starts[0], *(nodes[starts[0] : starts[-1]] for nodes in self[1:])
        )

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row and tree, with shape (rows, trees)."""
        leaf_values = [values for values, _ in self._reach(x)]
        return np.concatenate(leaf_values).reshape(len(x), -1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict each row using all trees."""
        return _average_leaf_values(self._reach(x))

    def predict_each(
        self, x: np.ndarray, start: ArrayLike, stop: ArrayLike
    ) -> np.ndarray:
        """Predict each row using its own range of trees, [`start`, `stop`)."""
        return _average_leaf_values(self._walk(x, start, stop))

    def _reach(self, x: np.ndarray) -> Iterator[tuple]:
        """Evaluate all trees with the faster of `_sweep` and `_walk`, in `_walk`'s format."""
        if len(x) >= _MIN_SWEPT_ROWS and np.diff(self.starts).max() <= _MAX_SWEPT_NODES:
            return self._sweep(x)
        return self._walk(x, 0, self.tree_count)

    def _sweep(self, x: np.ndarray) -> Iterator[tuple]:
        nodes = list(zip(*(column.tolist() for column in self[1:5])))

        def find_leaves(
            columns: list[np.ndarray], root: int, node: int
        ) -> np.ndarray | np.int8:
            feature, threshold, left, right = nodes[root + node]
            if feature == LEAF:
                return np.int8(node)
            left = find_leaves(columns, root, left)
            right = find_leaves(columns, root, right)
            return left + (columns[feature] > threshold).view(np.int8) * (right - left)

        roots = self.starts[:-1]
        chunk_size = _PAIRS_PER_STEP // self.tree_count + 1
        for batch_start in range(0, len(x), _ROWS_PER_SWEEP):
            columns = list(
                np.ascontiguousarray(
                    x[batch_start : batch_start + _ROWS_PER_SWEEP].T, float
                )
            )
            leaf_ids = np.empty((len(roots), len(columns[0])), np.int8)
            for tree, root in enumerate(roots.tolist()):
                leaf_ids[tree] = find_leaves(columns, root, 0)
            for start in range(0, leaf_ids.shape[1], chunk_size):
                values = self.value.take(
                    leaf_ids[:, start : start + chunk_size].T.copy() + roots
                ).ravel()
                yield values, np.arange(0, len(values) + 1, len(roots))

    def _walk(
        self, x: np.ndarray, start: ArrayLike, stop: ArrayLike
    ) -> Iterator[tuple]:
        """Traverse the trees in chunks of rows, yielding leaf values and per-row offsets.

        Traversal goes left when the feature is missing or less than or equal to the threshold.
        """
        tree_starts = np.repeat(self.starts[:-1], np.diff(self.starts))
        children = np.stack([self.left, self.right]) + tree_starts
        # Leaves point to themselves, so all traversals can run for the same number of iterations.
        next_node = np.where(
            self.feature == LEAF, np.arange(self.starts[-1]), children
        ).T.ravel()
        start = np.broadcast_to(start, len(x))
        tree_counts = stop - start
        chunk_ids = tree_counts.cumsum() // _PAIRS_PER_STEP
        for begin, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(x)]
        ):
            chunk = x[begin:end].ravel()
            sizes = tree_counts[begin:end]
            offsets = np.concatenate([[0], sizes.cumsum()])
            row_starts = np.repeat(np.arange(0, len(chunk), x.shape[1]), sizes)
            tree = np.repeat(start[begin:end] - offsets[:-1], sizes) + np.arange(
                offsets[-1]
            )
            node = self.starts.take(tree)
            while (feature := self.feature.take(node)).max() != LEAF:
                goes_right = chunk.take(row_starts + feature) > self.threshold.take(
                    node
                )
                node = next_node.take(2 * node + goes_right)
            yield self.value.take(node), offsets

    def to_arrow(self, features: Sequence[str]) -> pa.ListArray:
        """Convert the forest to its Arrow storage format, with one list of nodes per tree."""
        is_leaf = self.feature == LEAF
        fields = {
            "feature": pa.array(features, pa.string()).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "left_node": pa.array(self.left.astype(np.int32), mask=is_leaf),
            "right_node": pa.array(self.right.astype(np.int32), mask=is_leaf),
            "leaf_value": pa.array(self.value, mask=~is_leaf),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(self.starts.astype(np.int32), nodes)


def _average_leaf_values(chunks: Iterator[tuple]) -> np.ndarray:
    means = [np.empty(0)]
    for values, offsets in chunks:
        reducers = (np.add, np.minimum, np.maximum)
        total, low, high = (
            reducer.reduceat(values, offsets[:-1]) for reducer in reducers
        )
        # Clip so that floating-point error cannot push a mean outside the range of its leaves.
        means.append((total / np.diff(offsets)).clip(low, high))
    return np.concatenate(means)


def build_level_order_forest(
    sizes: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray
) -> Forest:
    """Build a forest from nodes in level (breadth-first) order, with `sizes` nodes per tree."""
    starts = np.concatenate([[0], sizes.cumsum()])
    # In level order, a tree's k-th split has the children 2k + 1 and 2k + 2.
    splits_before = np.concatenate([[0], np.cumsum(feature != LEAF)])
    left = 2 * (splits_before[:-1] - np.repeat(splits_before[starts[:-1]], sizes)) + 1
    return Forest(starts, feature, threshold, left, left + 1, value)


def read_forest(trees: pa.ListArray, features: Sequence[str]) -> Forest:
    """Load a forest from stored trees, resolving feature names to their indices in `features`."""
    nodes = trees.flatten()
    names = nodes.field("feature")
    feature_indices = pc.index_in(names, pa.array(features, names.type))
    if feature_indices.null_count != names.null_count:
        missing_features = set(names.drop_null().unique().to_pylist()) - set(features)
        raise ValueError(
            f"A model needs features that the rows lack: {sorted(missing_features)}"
        )
    numeric_fields = ("threshold", "left_node", "right_node", "leaf_value")
    return Forest(
        get_list_offsets(trees),
        feature_indices.fill_null(LEAF).to_numpy().astype(np.int64),
        *(nodes.field(name).fill_null(0).to_numpy() for name in numeric_fields),
    )
