"""Prune candidates by propagating inner product bounds along a spanning tree of anchor vectors.

By the Cauchy-Schwarz inequality, a candidate's score at an anchor differs from its score at the anchor's parent by
at most the edge length times the candidate's norm. If a candidate's bounds do not overlap the anchor's target score
range, scoring is skipped and the widened bounds are propagated to the anchor's children.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Edge lengths are padded by this fraction of their endpoint norms, which far exceeds any rounding error in a bound.
_ROUNDING_MARGIN = 1e-9


class SpanningTree(NamedTuple):
    """The anchor traversal ``order``, with each anchor's parent (-1 for the root) and edge length in that order."""

    order: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(anchors: np.ndarray) -> SpanningTree:
    """Build the Euclidean minimum spanning tree of the anchors.

    The traversal is depth-first and visits each anchor's largest subtree last, so traversing n anchors keeps bounds
    in memory for at most log2(n) of them at a time.
    """
    points = anchors.astype(float)
    parents, insertion_order = _prim_mst(points)
    subtree_sizes = np.ones(len(points), int)
    children = [[] for _ in points]
    for anchor in insertion_order[:0:-1]:
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        children[parents[anchor]].append(anchor)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += sorted(children[order[-1]], key=lambda child: -subtree_sizes[child])
    norms = np.linalg.norm(points, axis=1)
    edge_lengths = np.linalg.norm(
        points - points[parents], axis=1
    ) + _ROUNDING_MARGIN * (norms + norms[parents])
    return SpanningTree(
        np.array(order),
        np.r_[-1, np.argsort(order)[parents[order[1:]]]],
        edge_lengths[order],
    )


def _prim_mst(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Run Prim's algorithm from the first point and return each point's parent and the insertion order."""
    squared_norms = (points * points).sum(axis=1)
    parents = np.zeros(len(points), int)
    insertion_order = [0]
    min_distances = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    while len(insertion_order) < len(points):
        current = insertion_order[-1]
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = unvisited & (distances < min_distances)
        min_distances[is_closer], parents[is_closer] = distances[is_closer], current
        insertion_order.append(int(min_distances.argmin()))
    return parents, insertion_order


def exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype that represents all inner products of these integer vectors exactly."""
    max_squared_norm = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in matrices
    )
    return (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


def rescore_along_tree(
    anchors: np.ndarray,
    parents: np.ndarray,
    edge_lengths: np.ndarray,
    score_ranges: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and exact scores of candidates whose bounds overlap each anchor's range, in traversal order.

    A score range is an inclusive ``(low, high)`` pair. The result includes every candidate that scores within it.
    """
    dtype = exact_dtype(anchors, candidates)
    norms = np.linalg.norm(candidates, axis=1)
    anchors = anchors.astype(dtype)
    candidates = candidates.astype(dtype)
    unvisited_children = Counter(parents.tolist())
    bounds = {-1: (np.zeros(len(norms)), np.full(len(norms), np.inf))}
    for node, (parent, edge_length, (low, high)) in enumerate(
        zip(parents.tolist(), edge_lengths, score_ranges)
    ):
        unvisited_children[parent] -= 1
        centres, radii = (
            bounds[parent] if unvisited_children[parent] else bounds.pop(parent)
        )
        radii = radii + edge_length * norms
        overlapping = np.flatnonzero(
            (centres + radii >= low) & (centres - radii <= high)
        )
        scores = (candidates.take(overlapping, axis=0) @ anchors[node]).astype(np.int64)
        if unvisited_children[node]:
            centres = centres.copy()
            centres[overlapping], radii[overlapping] = scores, 0
            bounds[node] = centres, radii
        yield overlapping, scores
