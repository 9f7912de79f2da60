"""Voronoi partitioning of points by nearest pivot, with lower bounds on the distance from a query to each group.

A bounding box has only two faces per axis, and in sixteen dimensions nearly every box has a corner within the search
radius. A Voronoi cell has a separating hyperplane for every other pivot, so it gives much tighter bounds for pruning.
"""

from __future__ import annotations

import math

import numpy as np

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLES_PER_PIVOT, CENTRING_ROUNDS = 16, 4
MAX_PIVOTS = 1024
# Bounds held in memory at once, and computed per chunk. Chunks are small because each needs several temporary arrays.
DISTANCES_AT_A_TIME = 2**22
DISTANCES_PER_STEP = 2**16


class PivotGroups:
    """Groups of roughly ``size`` points. ``members`` holds each group's point indices in ascending order."""

    def __init__(self, points: np.ndarray, size: int):
        n_pivots = min(math.ceil(len(points) / size), MAX_PIVOTS)
        sample = points[
            np.random.default_rng(0).permutation(len(points))[
                : SAMPLES_PER_PIVOT * n_pivots
            ]
        ]
        self._origin = np.median(sample, axis=0)
        self._pivots = sample[:n_pivots] - self._origin
        for _ in range(CENTRING_ROUNDS):
            self._pivots = (
                np.array([sample[rows].mean(axis=0) for rows in self._group(sample)])
                - self._origin
            )
        self.members = self._group(points)
        # Minimum margin per (pivot, group): a member's squared distance to that pivot minus that to its own pivot.
        self._leads = np.full((len(self._pivots),) * 2, np.inf)
        for group_id, members in enumerate(self.members):
            for rows in self._steps(members):
                distances, errors = self._distances(points[rows])
                margins = (distances - distances[:, group_id, None] - errors).min(
                    axis=0
                )
                self._leads[:, group_id] = np.minimum(self._leads[:, group_id], margins)
        self._spans = np.array(
            [2 * np.linalg.norm(self._pivots - pivot, axis=1) for pivot in self._pivots]
        )

    def portions(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split rows into batches whose distances to all pivots fit in memory."""
        return np.array_split(
            rows, math.ceil(len(rows) * len(self._pivots) / DISTANCES_AT_A_TIME)
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's group id and a (group, query) matrix of lower bounds on squared distance to any member.

        The difference of the squared distances to two pivots is Lipschitz, with constant twice the distance between
        the pivots. By the triangle inequality, the gap between a query's value and a group's bounds their distance.
        """
        group_ids = np.empty(len(queries), np.intp)
        lower_bounds = np.empty((len(self._pivots), len(queries)))
        for rows in self._steps(np.arange(len(queries))):
            distances, errors = self._distances(queries[rows])
            group_ids[rows] = nearest_pivots = distances.argmin(axis=1)
            gaps = (
                self._leads[nearest_pivots]
                + distances
                - distances.min(axis=1, keepdims=True)
                - errors
            )
            with np.errstate(divide="ignore", invalid="ignore"):
                lower_bounds[:, rows] = (
                    np.where(gaps > 0, gaps / self._spans[nearest_pivots], 0).T ** 2
                )
        return group_ids, lower_bounds

    def _steps(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            rows, math.ceil(len(rows) * len(self._pivots) / DISTANCES_PER_STEP)
        )

    def _group(self, points: np.ndarray) -> list[np.ndarray]:
        """Group points by nearest pivot and drop pivots with no assigned points."""
        chunks = self._steps(np.arange(len(points)))
        group_ids = np.concatenate(
            [self._distances(points[rows])[0].argmin(axis=1) for rows in chunks]
        )
        used_pivots, group_sizes = np.unique(group_ids, return_counts=True)
        self._pivots = self._pivots[used_pivots]
        return np.split(np.argsort(group_ids, kind="stable"), group_sizes.cumsum()[:-1])

    def _distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared pivot distances, up to a per-point constant, and a rounding error bound for their differences."""
        centred = points - self._origin
        squared_norms = np.square(self._pivots).sum(axis=1)
        magnitudes = np.square(centred).sum(axis=1, keepdims=True) + squared_norms.max()
        return (
            squared_norms - 2 * centred @ self._pivots.T,
            16 * (points.shape[1] + 4) * np.finfo(float).eps * magnitudes,
        )
