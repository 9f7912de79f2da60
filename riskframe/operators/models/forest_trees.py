"""Classification trees on binned features, grown level-wise from class histograms.

A node's candidate features are determined by its seed (``key``), and a row's bootstrap count by its random ``_draw``
value. Weights have low enough precision that their sums are exact. As a result, a node's split is the same whether its
histograms are computed by one task or many.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel threshold for leaves. No bin exceeds it, so traversal stays at the leaf.
_LEAF_EDGE = 255
_TREE_ARRAY_DTYPES = {"feature": "<i4", "edge": "u1", "child": "<i4", "value": "<f8"}
# A node of a partially built tree. ``pending`` is its row count while it can still be split, and 0 otherwise.
NODE_DTYPE = np.dtype(
    [
        *_TREE_ARRAY_DTYPES.items(),
        ("gain", "f8"),
        ("key", "u8"),
        ("depth", "i4"),
        ("pending", "i8"),
    ]
)
TREE_SCHEMA = f"{', '.join(f'{name} binary' for name in _TREE_ARRAY_DTYPES)}, gains array<double>, depth long"


@dataclass(frozen=True, eq=False)
class ClassificationTree:
    """A decision tree stored as parallel node arrays, with the impurity decrease per feature in ``gains``.

    A row moves to node ``child``, or to ``child + 1`` if its bin for ``feature`` exceeds ``edge``. A leaf is its own
    child, and its ``value`` is the weighted fraction of the positive class.
    """

    feature: np.ndarray
    edge: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray, num_features: int) -> ClassificationTree:
        """Build a tree from the current state of ``nodes``."""
        gains = np.bincount(nodes["feature"], nodes["gain"], num_features)
        return cls(
            *(nodes[name].copy() for name in _TREE_ARRAY_DTYPES),
            gains,
            int(nodes["depth"].max()),
        )

    @classmethod
    def unpack(cls, row: Mapping[str, Any]) -> ClassificationTree:
        """Deserialize a tree from a row produced by :meth:`pack`."""
        arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _TREE_ARRAY_DTYPES.items()
        )
        return cls(*arrays, np.array(row["gains"]), row["depth"])

    def pack(self, tree_id: int) -> pa.RecordBatch:
        """Serialize the tree as a single row with ``tree_id`` in ``number``, followed by the ``TREE_SCHEMA`` columns."""
        arrays = {
            name: [getattr(self, name).astype(dtype).tobytes()]
            for name, dtype in _TREE_ARRAY_DTYPES.items()
        }
        return pa.record_batch(
            {
                "number": [tree_id],
                **arrays,
                "gains": [self.gains],
                "depth": [self.depth],
            }
        )

    def step(
        self, bins: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Advance each row one level down the tree. Rows are identified by their flat offsets into ``bins``."""
        is_above = bins.take(
            row_offsets + self.feature.take(node_ids)
        ) > self.edge.take(node_ids)
        return np.add(self.child.take(node_ids), is_above, dtype=np.intp)

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the given rows. ``bins`` is shaped (rows, features)."""
        row_offsets = rows * bins.shape[1]
        node_ids = np.zeros(len(rows), np.intp)
        for _ in range(self.depth):
            node_ids = self.step(bins, row_offsets, node_ids)
        return node_ids

    def grafted(
        self, subtrees: Iterable[tuple[int, ClassificationTree]]
    ) -> ClassificationTree:
        """Return a new tree with leaves replaced by subtrees, given as ``(leaf index, subtree)`` pairs."""
        parts = {name: [getattr(self, name).copy()] for name in _TREE_ARRAY_DTYPES}
        offset = len(self.child) - 1
        gains = self.gains
        depth = self.depth
        for leaf_id, subtree in subtrees:
            reindexed = vars(subtree) | {
                "child": np.where(subtree.child, subtree.child + offset, int(leaf_id))
            }
            for name, arrays in parts.items():
                arrays[0][leaf_id] = reindexed[name][0]
                arrays.append(reindexed[name][1:])
            offset = offset + len(subtree.child) - 1
            gains = gains + subtree.gains
            depth = max(depth, subtree.depth)
        return ClassificationTree(*map(np.concatenate, parts.values()), gains, depth)


@dataclass(frozen=True)
class Splitter:
    """Splits nodes on the best of ``tries`` out of ``width`` features, subject to depth, leaf size and gain limits."""

    width: int
    tries: int
    bins: int
    max_depth: int
    min_rows: int
    min_gain: float
    impurity: str

    def roots(
        self, seeds: np.ndarray, num_rows: int, default_value: float
    ) -> np.ndarray:
        """Create one root node per seed. A root keeps ``default_value`` if its tree samples no rows."""
        nodes = np.zeros(len(seeds), NODE_DTYPE)
        nodes["edge"], nodes["value"], nodes["key"], nodes["pending"] = (
            _LEAF_EDGE,
            default_value,
            seeds,
            num_rows,
        )
        return nodes

    def histograms(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        *labels_and_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute each class's total weight and the row count by node, candidate feature and bin.

        ``positions`` holds each row's index into ``nodes``, and ``labels_and_weights`` are aligned with ``rows``.
        """
        (labels, weights), row_offsets, num_cells = (
            labels_and_weights,
            rows * self.width,
            2 * len(nodes) * self.bins,
        )
        cell_offsets = (2 * positions + labels) * self.bins
        sums = np.empty((3, len(nodes), self.tries, self.bins))
        for candidate, features in enumerate(self._tried(nodes).T):
            cells = cell_offsets + bins.take(row_offsets + features.take(positions))
            sums[:2, :, candidate] = (
                np.bincount(cells, weights, num_cells)
                .reshape(-1, 2, self.bins)
                .swapaxes(0, 1)
            )
            sums[2, :, candidate] = (
                np.bincount(cells, None, num_cells)
                .reshape(-1, 2, self.bins)
                .sum(axis=1)
            )
        return sums

    def split(
        self, nodes: np.ndarray, node_ids: np.ndarray, histograms: np.ndarray
    ) -> np.ndarray:
        """Split each node in ``node_ids`` or finalize it as a leaf, returning the nodes with new children appended."""
        left = histograms.cumsum(axis=-1)
        total = left[:, :, :1, -1:]
        right = total - left
        gains = self._disorder(total) - self._disorder(left) - self._disorder(right)
        gains[np.minimum(left[2], right[2]) < self.min_rows] = 0
        candidates, edges = np.divmod(
            gains.reshape(len(node_ids), -1).argmax(axis=1), self.bins
        )
        gains = gains.max(axis=(1, 2))
        weights = (total[0] + total[1]).ravel()
        nodes = nodes.copy()
        nodes["pending"][node_ids] = 0
        nodes["value"][node_ids] = np.divide(
            total[1].ravel(), weights, out=nodes["value"][node_ids], where=weights > 0
        )

        meets_min_gain = (gains > 1e-12 * weights) & (gains >= self.min_gain * weights)
        accepted = np.flatnonzero(
            meets_min_gain & (nodes["depth"][node_ids] < self.max_depth)
        )
        parents, candidates, edges = (
            node_ids[accepted],
            candidates[accepted],
            edges[accepted],
        )
        nodes["feature"][parents] = self._tried(nodes[parents])[
            np.arange(len(accepted)), candidates
        ]
        nodes["edge"][parents], nodes["gain"][parents] = edges, gains[accepted]
        nodes["child"][parents] = len(nodes) + 2 * np.arange(len(accepted))

        neg_weight, pos_weight, row_counts = np.stack(
            [side[:, accepted, candidates, edges] for side in (left, right)], -1
        ).reshape(3, -1)
        children = np.zeros(len(row_counts), NODE_DTYPE)
        children["edge"], children["child"] = _LEAF_EDGE, len(nodes) + np.arange(
            len(row_counts)
        )
        children["value"], children["depth"] = (
            pos_weight / (neg_weight + pos_weight),
            nodes["depth"][parents].repeat(2) + 1,
        )
        children["key"] = splitmix64_hash(
            nodes["key"][parents, None] - np.array([1, 2], np.uint64)
        ).ravel()
        can_split = (children["depth"] < self.max_depth) & (
            row_counts >= 2 * self.min_rows
        )
        children["pending"] = np.where(
            can_split & (neg_weight > 0) & (pos_weight > 0), row_counts, 0
        )
        return np.concatenate([nodes, children])

    def finish(
        self,
        node: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> ClassificationTree:
        """Build the complete subtree rooted at ``node`` from all of its rows."""
        nodes, rows, row_node_ids = (
            node.copy(),
            np.arange(len(bins)),
            np.zeros(len(bins), np.intp),
        )
        nodes["child"] = 0
        while len(node_ids := np.flatnonzero(nodes["pending"])):
            matched, positions = locate_rows_in_nodes(
                row_node_ids, node_ids, len(nodes)
            )
            rows, row_node_ids, labels, weights = (
                array.take(matched) for array in (rows, row_node_ids, labels, weights)
            )
            nodes = self.split(
                nodes,
                node_ids,
                self.histograms(
                    nodes[node_ids], bins, rows, positions, labels, weights
                ),
            )
            row_node_ids = ClassificationTree.of(nodes, self.width).step(
                bins, rows * self.width, row_node_ids
            )
        return ClassificationTree.of(nodes, self.width)

    def _tried(self, nodes: np.ndarray) -> np.ndarray:
        feature_hashes = splitmix64_hash(
            nodes["key"][:, None] + np.arange(self.width, dtype=np.uint64)
        )
        return feature_hashes.argsort(axis=1)[:, : self.tries]

    def _disorder(self, sums: np.ndarray) -> np.ndarray:
        """Compute impurity from per-class weight sums, multiplied by the total weight."""
        total = np.maximum(sums[0] + sums[1], 1e-300)
        if self.impurity == "gini":
            return 2 * sums[0] * sums[1] / total
        return -(sums[:2] * np.log2(np.maximum(sums[:2] / total, 1e-300))).sum(axis=0)


def locate_rows_in_nodes(
    row_node_ids: np.ndarray, node_ids: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose node is in ``node_ids``, and that node's position in ``node_ids`` for each."""
    positions = np.full(num_nodes, -1)
    positions[node_ids] = np.arange(len(node_ids))
    positions = positions.take(row_node_ids)
    matched = np.flatnonzero(positions >= 0)
    return matched, positions.take(matched)


def splitmix64_hash(keys: np.ndarray) -> np.ndarray:
    """Hash keys to pseudorandom 64-bit values using the SplitMix64 finalizer."""
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(multiplier)
    return keys ^ keys >> np.uint64(31)
