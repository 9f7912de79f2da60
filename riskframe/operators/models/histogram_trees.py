"""Leaf-wise (best-first) regression trees built from gradient histograms.

A node is identified by its path: the ``(feature, threshold, is_above)`` conditions from the root. A histogram holds
the gradient sum, Hessian sum and row count for each feature and bin. Histograms are additive across both tasks and
leaves, so a tree can be grown from them without access to individual rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Path = tuple[tuple[int, float, bool], ...]
Tree = Mapping[Path, float]
HistogramFn = Callable[[Sequence[Path]], np.ndarray]


def rows_by_path(
    columns: np.ndarray, row_indices: np.ndarray, paths: Iterable[Path]
) -> list[np.ndarray]:
    """Return the subset of ``row_indices`` matching each path. ``columns`` has shape (features, rows)."""
    indices_by_path = {(): row_indices}

    def get_row_indices(path: Path) -> np.ndarray:
        if path not in indices_by_path:
            (feature, threshold, is_above), parent_rows = path[-1], get_row_indices(
                path[:-1]
            )
            indices_by_path[path] = parent_rows.compress(
                (columns[feature].take(parent_rows) > threshold) == is_above
            )
        return indices_by_path[path]

    return list(map(get_row_indices, paths))


def add_tree_predictions(
    margins: np.ndarray, columns: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    """Return a copy of ``margins`` with each tree's prediction added to each row."""
    margins, row_indices = margins.copy(), np.arange(len(margins))
    for tree in trees:
        for leaf_rows, value in zip(
            rows_by_path(columns, row_indices, tree), tree.values()
        ):
            margins[leaf_rows] += value
    return margins


class Split(NamedTuple):
    """A node's best split: its loss reduction and the conditions leading to its smaller and larger child."""

    gain: float
    smaller: tuple[int, int, bool]
    larger: tuple[int, int, bool]


class TreeGrowthResult(NamedTuple):
    """The leaf values, the split at each internal node, and all nodes whose histograms were required."""

    leaves: dict[Path, float]
    splits: dict[Path, Split]
    examined: list[Path]


@dataclass(frozen=True)
class TreeParams:
    """Tree size limits, the minimum row count and Hessian sum per leaf, and the L2 ``penalty`` on leaf values."""

    max_leaves: float
    max_depth: float
    min_rows: int
    min_curvature: float
    penalty: float

    def grow(
        self,
        features: Sequence[int],
        histogram_fn: HistogramFn,
        leaf_hints: Sequence[Path] = ((),),
    ) -> TreeGrowthResult:
        """Grow a tree by repeatedly splitting the leaf with the highest gain.

        ``histogram_fn`` returns the histograms of disjoint nodes. It is called first for ``leaf_hints``, the expected
        leaves, then level by level for the smaller child of every split that could still be selected. Accurate hints
        reduce the number of calls without affecting the result.
        """
        histograms: dict[Path, np.ndarray] = {}
        for leaf, histogram in zip(leaf_hints, histogram_fn(leaf_hints)):
            for depth in range(len(leaf) + 1):
                histograms[leaf[:depth]] = histograms.get(leaf[:depth], 0) + histogram
        best_splits: dict[Path, Split | None] = {}
        while True:
            pending = list(histograms.keys() - best_splits.keys())
            best_splits |= zip(
                pending,
                self._best_splits(
                    features, np.stack([histograms[path] for path in pending], 1)
                ),
            )
            splits, examined = self._best_first(best_splits)
            parents = list(
                dict.fromkeys(path[:-1] for path in examined if path not in histograms)
            )
            if not parents:
                return TreeGrowthResult(
                    self._leaf_values(features, histograms, splits), splits, examined
                )
            smaller_children = [(*parent, splits[parent].smaller) for parent in parents]
            for parent, child, histogram in zip(
                parents, smaller_children, histogram_fn(smaller_children)
            ):
                histograms[child] = histogram
                histograms[*parent, splits[parent].larger] = (
                    histograms[parent] - histogram
                )

    def _best_first(
        self, best_splits: Mapping[Path, Split | None]
    ) -> tuple[dict[Path, Split], list[Path]]:
        """Return the selected splits and all candidate nodes, assuming zero gain for nodes not yet evaluated."""
        splits = {}
        examined = []
        queue = []
        pending = [()]
        while len(splits) + 1 < self.max_leaves:
            for path in pending:
                if len(path) < self.max_depth:
                    examined.append(path)
                    if best_splits.get(path):
                        heapq.heappush(queue, (-best_splits[path].gain, path))
            if not queue:
                break
            path = heapq.heappop(queue)[1]
            splits[path] = best_splits[path]
            pending = [(*path, condition) for condition in splits[path][1:]]
        return splits, examined

    def _best_splits(
        self, features: Sequence[int], histograms: np.ndarray
    ) -> Iterator[Split | None]:
        """Yield each node's best split, or ``None``. Node histograms are stacked along the second axis."""
        below = histograms.cumsum(axis=-1)
        total = below[..., -1:]
        above = total - below
        hessian_sums, row_counts = np.minimum(below[1:], above[1:])
        gains = self._worth(below) + self._worth(above) - self._worth(total)
        gains[
            (row_counts < max(1, self.min_rows)) | (hessian_sums < self.min_curvature)
        ] = 0
        for node, flat_index in enumerate(
            gains.reshape(len(gains), -1).argmax(axis=1).tolist()
        ):
            _, feature_index, threshold = best_index = node, *divmod(
                flat_index, gains.shape[-1]
            )
            fewer_above = bool(above[2][best_index] < below[2][best_index])
            conditions = (
                (features[feature_index], threshold, is_above)
                for is_above in (fewer_above, not fewer_above)
            )
            yield (
                Split(float(gains[best_index]), *conditions)
                if gains[best_index] > 1e-9
                else None
            )

    def _value(self, sums: np.ndarray) -> np.ndarray:
        """Compute the Newton step from the gradient and Hessian sums."""
        return -sums[0] / np.maximum(sums[1] + self.penalty, 1e-12)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return -sums[0] * self._value(sums)

    def _leaf_values(
        self,
        features: Sequence[int],
        histograms: Mapping[Path, np.ndarray],
        splits: Mapping[Path, Split],
    ) -> dict[Path, float]:
        sums = {(): histograms[()][:, 0].sum(axis=1)}
        for path, split in splits.items():
            for feature, threshold, is_above in split[1:]:
                child_bins = np.split(
                    histograms[path][:, features.index(feature)],
                    [threshold + 1],
                    axis=1,
                )
                sums[*path, (feature, threshold, is_above)] = child_bins[is_above].sum(
                    axis=1
                )
        return {
            path: float(self._value(total))
            for path, total in sums.items()
            if path not in splits
        }
