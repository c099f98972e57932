"""Decision tree representations: a table with one row per node, and NumPy arrays for use within a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doselens.functions.arrays import take_unchecked
from doselens.learning.settings import DEPTH_LIMIT

# A sample goes left, from node k to node 2k, if its feature value is <= the threshold. Leaves have feature -1.
# value is the positive fraction (forests) or the log-odds increment (boosting); cover is the training weight.
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left_node int, right_node int, "
    "value double, cover double, gain double"
)

# The node fields required for prediction.
_PACKED_NODE_DTYPE = np.dtype(
    [(name, "<i4") for name in ("tree", "feature", "left_node", "right_node")]
    + [(name, "<f8") for name in ("threshold", "value", "cover")]
)


class Trees(NamedTuple):
    """Tree nodes stored as parallel arrays. Siblings have adjacent indices, and each tree's root is its first node."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_node: np.ndarray
    right_node: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "Trees":
        """Build trees from a node table whose rows may be in any order."""
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in cls._fields}
        tree_offsets = columns["tree"].astype(np.int64) << 32
        for child_col in ("left_node", "right_node"):
            columns[child_col] = np.searchsorted(
                tree_offsets + columns["node"], tree_offsets + columns[child_col]
            )
        return cls(**columns)

    @classmethod
    def unpacked(cls, data: bytes) -> "Trees":
        """Deserialise the output of ``packed``. Node ids and gains are not restored."""
        nodes = np.frombuffer(data, _PACKED_NODE_DTYPE)
        columns = {
            name: nodes[name].astype(np.result_type(_PACKED_NODE_DTYPE[name], np.int64))
            for name in _PACKED_NODE_DTYPE.names
        }
        return cls(node=None, gain=None, **columns)

    @classmethod
    def concatenate(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate several sets of trees, offsetting their child indices."""
        offsets = np.cumsum([0, *(len(part.tree) for part in parts[:-1])])
        shifted_parts = (
            part._replace(
                left_node=part.left_node + offset, right_node=part.right_node + offset
            )
            for part, offset in zip(parts, offsets, strict=True)
        )
        return cls(*map(np.concatenate, zip(*shifted_parts, strict=True)))

    def columns(self) -> dict[str, np.ndarray]:
        """Return the columns of the node table."""
        left = 2 * self.node.astype(np.int64)
        is_split = self.feature >= 0
        return {
            **self._asdict(),
            "left_node": np.where(is_split, left, -1),
            "right_node": np.where(is_split, left + 1, -1),
        }

    def packed(self) -> bytes:
        """Serialise the trees to one binary value that can be used for prediction without re-sorting."""
        return np.rec.fromarrays(
            [getattr(self, name) for name in _PACKED_NODE_DTYPE.names],
            _PACKED_NODE_DTYPE,
        ).tobytes()

    def roots(self) -> np.ndarray:
        """Return the index of each tree's root, ordered by tree id."""
        return np.unique(self.tree, return_index=True)[1]

    def predict(
        self,
        roots: np.ndarray,
        values: np.ndarray,
        max_depth: int = DEPTH_LIMIT,
        min_cover: float = 0,
    ) -> np.ndarray:
        """Return each tree's prediction for each sample, stopping at ``max_depth`` or at nodes below ``min_cover``."""
        return self.value[self.reached(roots, values, max_depth, min_cover)]

    def reached(
        self,
        roots: np.ndarray,
        values: np.ndarray,
        max_depth: int = DEPTH_LIMIT,
        min_cover: float = 0,
    ) -> np.ndarray:
        """Return the index of the node where traversal stops, for each root and sample."""
        can_descend = (self.feature >= 0) & (self.cover >= min_cover)
        current = np.repeat(roots, len(values))
        sample_stride, feature_stride = (
            (1, len(values)) if np.isfortran(values) else (values.shape[1], 1)
        )
        flat_values = values.ravel("A")
        feature_offsets = self.feature * feature_stride
        sample_offsets = np.tile(np.arange(len(values)) * sample_stride, len(roots))
        active = np.flatnonzero(can_descend[current])
        for _ in range(max_depth):
            if not len(active):
                break
            node = take_unchecked(current, active)
            value = take_unchecked(
                flat_values,
                take_unchecked(sample_offsets, active)
                + take_unchecked(feature_offsets, node),
            )
            current[active] = node = take_unchecked(self.right_node, node) - (
                value <= take_unchecked(self.threshold, node)
            )
            active = take_unchecked(
                active, np.flatnonzero(take_unchecked(can_descend, node))
            )
        return current.reshape(len(roots), len(values))

    def stopped_values(
        self, roots: np.ndarray, max_depth: int, min_cover: float
    ) -> np.ndarray:
        """Return node values in which each node pruned by these limits takes the value of its last unpruned ancestor."""
        node_values = self.value.copy()
        frontier = roots
        is_pruned = np.zeros(len(roots), bool)
        for depth in range(DEPTH_LIMIT):
            splits = np.flatnonzero(self.feature[frontier] >= 0)
            if not len(splits):
                break
            parents = frontier[splits]
            is_pruned = np.repeat(
                is_pruned[splits]
                | (self.cover[parents] < min_cover)
                | (depth >= max_depth),
                2,
            )
            frontier = np.column_stack(
                [self.left_node[parents], self.right_node[parents]]
            ).ravel()
            node_values[frontier[is_pruned]] = node_values[
                np.repeat(parents, 2)[is_pruned]
            ]
        return node_values
