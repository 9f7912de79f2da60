"""Spatial indexes and k-nearest-neighbour search for the blocks of rows within a task.

``askers`` are query points, ``visitors`` are indices into them, and ``limits`` are per-query search
radii. All distances and radii are squared.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence

import numpy as np

from riskframe.operators.sampling.pivots import PivotGroups
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

POINTS_PER_BOX = 512
POINTS_PER_PIVOT = 256
ROWS_PER_MATMUL = 512
# Pivots cannot separate points that differ only by rounding, so an entire large group may pass the approximate filter.
PAIRS_PER_PRODUCT, VALUES_PER_STEP = 2**18, 2**17

# Relative tolerance that keeps pruning checks safe against floating-point error.
_DISTANCE_TOLERANCE = 1e-9
# Groups within this fraction of a query's radius are searched first, to tighten the radius for the remaining groups.
_INNER_FRACTION = 0.1

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_MATCHES = np.empty(0, int), np.empty(0, int), np.empty(0)


class KDTree:
    """A k-d tree that splits the feature space until each leaf box has at most ``size`` points or only duplicates.

    A ``seed`` applies a random rotation first, so different seeds separate different neighbours.
    """

    def __init__(self, points: np.ndarray, size: int, seed: int | None = None):
        self._cuts: dict[int, tuple[int, float, float, float]] = {}
        self._numbers: dict[int, int] = {}
        self._turn = None
        if seed is not None:
            self._turn = np.linalg.qr(
                np.random.default_rng(seed).normal(size=2 * points.shape[1:])
            ).Q
        stack = [(1, self._turned(points), {})]
        while stack:
            node, node_points, bounds = stack.pop()
            if len(node_points) <= size or (node_points == node_points[0]).all():
                self._numbers[node] = len(self._numbers)
                continue
            axis = int(
                np.where(
                    np.ptp(node_points, axis=0) > 0, node_points.var(axis=0), -1
                ).argmax()
            )
            values = np.sort(node_points[:, axis])
            split_indices = np.flatnonzero(values[1:] > values[:-1])
            split_idx = split_indices[
                np.abs(split_indices + 1 - len(values) / 2).argmin()
            ]
            split = min(
                values[split_idx] / 2 + values[split_idx + 1] / 2,
                np.nextafter(values[split_idx + 1], -np.inf),
            )
            low, high = bounds.get(axis, (-np.inf, np.inf))
            self._cuts[node] = (axis, split, low, high)
            stack.append(
                (
                    2 * node + 1,
                    node_points[node_points[:, axis] > split],
                    bounds | {axis: (split, high)},
                )
            )
            stack.append(
                (
                    2 * node,
                    node_points[node_points[:, axis] <= split],
                    bounds | {axis: (low, split)},
                )
            )

    def __len__(self) -> int:
        return len(self._numbers)

    def to_bytes(self) -> bytes:
        """Serialize the tree for :meth:`from_bytes`."""
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized_tree: bytes) -> KDTree:
        """Deserialize a tree built by another task."""
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(serialized_tree))
        return tree

    def _turned(self, points: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds identical points the same way regardless of their row position.
        return (
            points if self._turn is None else np.einsum("ij,kj->ik", points, self._turn)
        )

    def near(
        self, points: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box ID with the indices of the points that are inside it or whose search radius reaches it."""
        points, stack = self._turned(points), [
            (1, np.arange(len(points)), limits * (1 + _DISTANCE_TOLERANCE))
        ]
        while stack:
            node, indices, budget = stack.pop()
            if node in self._numbers:
                yield self._numbers[node], indices
                continue
            axis, split, low, high = self._cuts[node]
            values = points[indices, axis]
            far_budget = (
                budget + (values - values.clip(low, high)) ** 2 - (values - split) ** 2
            )
            for child, is_near_side in (
                (2 * node, values <= split),
                (2 * node + 1, values > split),
            ):
                reachable = np.flatnonzero(is_near_side | (far_budget >= 0))
                if len(reachable):
                    stack.append(
                        (
                            child,
                            indices[reachable],
                            np.where(is_near_side, budget, far_budget)[reachable],
                        )
                    )

    def holding(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box ID with the indices of the points it contains."""
        return self.near(points, np.full(len(points), -np.inf))


class PointIndex:
    """Lazily built spatial indexes over a set of points, cached for reuse across query batches."""

    def __init__(self, points: np.ndarray, count: int):
        self._points, self._count = points, count
        self._pivots, self._boxes = None, {}

    def by_pivots(self) -> tuple[PivotGroups, list[np.ndarray]]:
        """Return the pivot groups and the indices of the points in each."""
        if self._pivots is None:
            eligible = _limit_duplicate_points(self._points, self._count)
            points = (
                self._points
                if len(eligible) == len(self._points)
                else self._points[eligible]
            )
            groups = PivotGroups(points, POINTS_PER_PIVOT)
            self._pivots = groups, [eligible[indices] for indices in groups.members]
        return self._pivots

    def by_boxes(
        self, seeds: Sequence[int]
    ) -> list[tuple[KDTree, dict[int, np.ndarray]]]:
        """Return each seed's k-d tree and the indices of the points in each of its boxes."""
        if missing_seeds := [seed for seed in seeds if seed not in self._boxes]:
            eligible = _limit_duplicate_points(self._points, self._count)
            for seed in missing_seeds:
                tree = KDTree(self._points[eligible], POINTS_PER_BOX, seed)
                self._boxes[seed] = tree, {
                    box: eligible[indices]
                    for box, indices in tree.holding(self._points[eligible])
                }
        return [self._boxes[seed] for seed in seeds]


def nearest(
    askers: np.ndarray,
    limits: np.ndarray,
    points: np.ndarray,
    count: int,
    index: PointIndex | None = None,
) -> Matches:
    """Find each query's ``count`` nearest points within its radius, breaking ties by lowest point index.

    Returns query indices, point indices and distances, sorted by query and then distance.
    Calls with the same points and count may share an ``index``.
    """
    if not len(askers) or not len(points):
        return _NO_MATCHES
    (groups, members), results = (index or PointIndex(points, count)).by_pivots(), []
    for batch in groups.portions(np.arange(len(askers))):
        search, (query_groups, bounds) = _NeighbourCandidates(
            askers[batch], limits[batch], points, count
        ), groups.bounds(askers[batch])
        for group, group_members in enumerate(members):
            search.lower_limits(np.flatnonzero(query_groups == group), group_members)
        pending = np.ones(bounds.shape, bool)
        for fraction in _INNER_FRACTION, 1 + _DISTANCE_TOLERANCE:
            in_range = pending & ~(bounds > fraction * search.limits)
            pending &= ~in_range
            for group_members, query_mask in zip(members, in_range):
                search.compare(np.flatnonzero(query_mask), group_members)
            query_idx, point_idx, distances = search.settle()
        results.append((batch[query_idx], point_idx, distances))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def nearest_in_own_boxes(
    askers: np.ndarray,
    limits: np.ndarray,
    points: np.ndarray,
    count: int,
    seeds: Sequence[int],
    index: PointIndex | None = None,
) -> Matches:
    """Approximate :func:`nearest` by searching only the query's box in each seed's tree, at a fixed cost per query."""
    if not len(askers) or not len(points):
        return _NO_MATCHES
    matches = []
    for tree, members in (index or PointIndex(points, count)).by_boxes(seeds):
        search = _NeighbourCandidates(askers, limits, points, count)
        for box, box_queries in tree.holding(askers):
            search.lower_limits(box_queries, members[box])
            search.compare(box_queries, members[box])
        matches.append(search.settle())
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches, strict=True))
    unique_idx = np.unique(query_idx * len(points) + point_idx, return_index=True)[1]
    return _select_nearest_matches(
        [(query_idx[unique_idx], point_idx[unique_idx], distances[unique_idx])], count
    )


class _NeighbourCandidates:
    """Accumulates candidate neighbours per query, shrinking the search radius as closer points are found."""

    def __init__(
        self, askers: np.ndarray, limits: np.ndarray, points: np.ndarray, count: int
    ):
        self.limits = limits.copy()
        self._askers = askers
        self._points = points
        self._count = count
        self._matches, self._unsettled = [_NO_MATCHES], 0

    def lower_limits(self, visitors: np.ndarray, members: np.ndarray) -> None:
        """Cap each query's radius at a distance guaranteed to include ``count`` of ``members``, if there are enough."""
        if len(candidates := self._points[members]) >= self._count:
            for batch, approx_distances, _, _ in _rough_distances(
                self._askers, visitors, candidates
            ):
                top_k = candidates[
                    np.argpartition(approx_distances, self._count - 1, axis=1)[
                        :, : self._count
                    ]
                ]
                upper_bounds = _squared_norms(top_k - self._askers[batch, None]).max(
                    axis=1
                )
                self.limits[batch] = np.minimum(self.limits[batch], upper_bounds)

    def compare(self, visitors: np.ndarray, members: np.ndarray) -> None:
        """Record exact distances for the ``members`` that may lie within each query's radius."""
        if not len(visitors):
            return
        candidates = self._points[members]
        chunk_size = math.ceil(VALUES_PER_STEP / self._points.shape[1])
        for batch, approx_distances, offset, error in _rough_distances(
            self._askers, visitors, candidates
        ):
            bounds = (
                self.limits[batch] * (1 + _DISTANCE_TOLERANCE) - offset + error
            ).clip(max=np.finfo(approx_distances.dtype).max)
            rows, cols = np.divmod(
                np.flatnonzero(
                    approx_distances <= bounds.astype(approx_distances.dtype)[:, None]
                ),
                len(candidates),
            )
            for start in range(0, len(rows), chunk_size):
                query_idx = batch[rows[start : start + chunk_size]]
                member_idx = cols[start : start + chunk_size]
                self._matches.append(
                    (
                        query_idx,
                        members[member_idx],
                        _squared_norms(
                            self._askers[query_idx] - candidates[member_idx]
                        ),
                    )
                )
            self._unsettled += len(rows)
            if self._unsettled > 8 * self._count * len(self._askers):
                self.settle()

    def settle(self) -> Matches:
        """Keep and return each query's k nearest matches, capping its radius at the k-th distance if there is one."""
        query_idx, _, distances = top_k = _select_nearest_matches(
            self._matches, self._count
        )
        self._matches, self._unsettled = [top_k], 0
        kth_idx = np.flatnonzero(
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            == self._count - 1
        )
        self.limits[query_idx[kth_idx]] = np.minimum(
            self.limits[query_idx[kth_idx]], distances[kth_idx]
        )
        return top_k


def _limit_duplicate_points(points: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first ``count`` occurrences of each point, since later duplicates lose every tie."""
    bits = np.ascontiguousarray(points).view(f"u{points.itemsize}")
    order = np.argsort(bits.view(f"V{bits[0].nbytes}").ravel(), kind="stable")
    earlier_idx = order[:-count]
    later_idx = order[count:]
    # Compare one axis at a time, since sorted copies of whole rows would triple a cell's memory usage.
    for values in bits.T:
        is_equal = values[earlier_idx] == values[later_idx]
        earlier_idx = earlier_idx[is_equal]
        later_idx = later_idx[is_equal]
    return np.delete(np.arange(len(points)), later_idx)


def _rough_distances(
    askers: np.ndarray, visitors: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, approximate distances, offsets and error bounds for each batch of queries.

    Distances are computed by matrix multiplication. Adding the offset gives the true distance to within the error bound.
    """
    shifted_points = points - points[0]
    norms = _squared_norms(shifted_points)
    factors = np.vstack([-2 * shifted_points.T, norms])
    batch_size = min(ROWS_PER_MATMUL, math.ceil(PAIRS_PER_PRODUCT / len(points)))
    for start in range(0, len(visitors), batch_size):
        batch = visitors[start : start + batch_size]
        shifted_queries = askers[batch] - points[0]
        offset = _squared_norms(shifted_queries)
        magnitude = offset + norms.max()
        finfo = np.finfo(np.float32 if magnitude.max() < 1e30 else np.float64)
        approx_distances = np.hstack(
            [shifted_queries, np.ones((len(batch), 1))], dtype=finfo.dtype
        ) @ factors.astype(finfo.dtype)
        yield batch, approx_distances, offset, 2 * (len(factors) + 4) * (
            magnitude * finfo.eps + finfo.tiny
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    # Avoid einsum: its summation order is CPU-dependent, so near ties would resolve differently across machines.
    return np.square(vectors).sum(axis=-1)


def _select_nearest_matches(matches: list[Matches], count: int) -> Matches:
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches, strict=True))
    order = np.lexsort((point_idx, distances, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[rank < count]
    return query_idx[top_k_idx], point_idx[top_k_idx], distances[top_k_idx]
