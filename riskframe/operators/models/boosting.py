"""Gradient-boosted trees with log loss, grown leaf-wise from histograms that Spark aggregates over all rows.

Features are binned once, and rows are cached in blocks using one byte per value. Each scan sends node paths to the
executors and returns their histograms, whose size is independent of the row count. A tree needs at most one scan per
level. The first scan speculatively computes histograms for a whole tree fitted to the binning sample, and each
correctly predicted level saves a scan. Gradients are quantized so that their sums are exact, which makes the model
independent of both the speculative tree and the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.batches import as_matrix, sum_dense
from riskframe.operators.models.histogram_trees import (
    Path,
    Tree,
    TreeParams,
    add_tree_predictions,
    rows_by_path,
)
from riskframe.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SAMPLE_ROWS = 50_000
MAX_SAMPLE_VALUES = 4_000_000
BLOCK_VALUES = 2**21
GRADIENT_QUANTIZATION_STEP = 2.0**-20

# Refresh the cached margins once scans have applied this many trees on the fly, and checkpoint them periodically.
MAX_REAPPLIED_TREES = 20
CACHES_PER_CHECKPOINT = 4

# Training takes hundreds of scans, so above this many tasks, histograms are pre-aggregated before being collected.
MAX_COLLECTED_SUMS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted model. A row's log-odds are the intercept plus its leaf value from each tree."""

    trees: Sequence[Tree]
    intercept: float
    featureImportances: Sequence[float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column."""

        def predict(arrays: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(
                as_matrix(arrays, len(self.featureImportances)).T
            )
            return pa.array(
                _sigmoid(
                    add_tree_predictions(
                        np.full(len(arrays), self.intercept), columns, self.trees
                    )
                )
            )

        return arrow_udf(predict, "double")(features)

    def to_json(self) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return vars(self) | {"trees": [list(tree.items()) for tree in self.trees]}

    @classmethod
    def from_json(cls, document: dict[str, Any]) -> BoostedTrees:
        """Deserialize a model from the output of :meth:`to_json`."""
        trees = [
            {tuple(map(tuple, path)): value for path, value in leaves}
            for leaves in document["trees"]
        ]
        return cls(**document | {"trees": trees})


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters, using Spark ML names where available.

    Either ``maxLeaves`` or ``maxDepth`` may be ``None`` for no limit. Each tree samples ``subsamplingRate`` of the rows
    and ``columnSamplingRate`` of the features. ``minCurvature`` is the minimum sum of Hessians in a leaf, and
    ``regParam`` is the L2 penalty on leaf values.
    """

    maxIter: int = 100
    stepSize: float = 0.1
    maxLeaves: int | None = 31
    maxDepth: int | None = None
    subsamplingRate: float = 1.0
    columnSamplingRate: float = 1.0
    minInstancesPerNode: int = 20
    minCurvature: float = 1e-3
    regParam: float = 0.0
    maxBins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        rates = self.stepSize, self.subsamplingRate, self.columnSamplingRate
        if not (
            0 < min(rates) <= max(rates) <= 1
            and 2 <= self.maxBins <= 256
            and (self.maxLeaves or self.maxDepth)
        ):
            raise ValueError(
                f"Boosting needs rates within (0, 1], 2 to 256 bins and a limit on its trees: {self}"
            )

    def fit(
        self,
        rows: DataFrame,
        size: int,
        num_features: int,
        tasks: int,
        intercept: float,
    ) -> BoostedTrees:
        """Fit a model to ``size`` rows with ``_label``, ``_weight``, ``_features`` and a random 64-bit ``_draw``."""
        sample_rows, edges = sample_and_compute_bin_edges(
            rows, size, num_features, self.maxBins
        )
        sample = TrainingBlock.of(sample_rows, edges, intercept)
        gains = np.zeros(num_features)
        trees = []
        limits = self.maxLeaves or math.inf, self.maxDepth or math.inf
        tree_params = TreeParams(
            *limits, self.minInstancesPerNode, self.minCurvature, self.regParam
        )
        with _CachedBlocks(rows, tasks, edges, intercept) as blocks:
            for subsample in self._draws(num_features):
                speculative_paths = _guess_leaves(tree_params, subsample, sample)
                grown_tree = tree_params.grow(
                    subsample.features,
                    partial(blocks.histograms, subsample),
                    speculative_paths,
                )
                trees.append(
                    {
                        path: self.stepSize * value
                        for path, value in grown_tree.leaves.items()
                    }
                )
                sample = sample.after(trees[-1:])
                blocks.add(trees[-1])
                for split in grown_tree.splits.values():
                    gains[split.smaller[0]] += split.gain
        resolved_trees = [
            {
                _resolve_path_thresholds(path, edges): value
                for path, value in tree.items()
            }
            for tree in trees
        ]
        return BoostedTrees(
            resolved_trees, intercept, (gains / (gains.sum() or 1)).tolist()
        )

    def _draws(self, num_features: int) -> Iterator[TreeSubsample]:
        rng = np.random.default_rng(self.seed % 2**64)
        for _ in range(self.maxIter):
            features = sorted(
                rng.permutation(num_features)[
                    : max(1, round(self.columnSamplingRate * num_features))
                ].tolist()
            )
            yield TreeSubsample(
                features,
                self.maxBins,
                2 * int(rng.integers(2**63)) + 1,
                self.subsamplingRate,
            )


class TreeSubsample(NamedTuple):
    """One tree's sampled ``features`` and row fraction (``share``), with the hash ``multiplier`` that selects rows."""

    features: list[int]
    bins: int
    multiplier: int
    share: float


@dataclass(frozen=True, eq=False)
class TrainingBlock:
    """Training rows as arrays, with ``bins`` shaped (features, rows) and the current ensemble's ``margins``."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    draws: np.ndarray
    margins: np.ndarray

    TYPES = {
        "bins": np.uint8,
        "labels": np.uint8,
        "weights": np.float64,
        "draws": np.uint64,
        "margins": np.float64,
    }

    @classmethod
    def of(
        cls, rows: pa.Table, edges: Sequence[np.ndarray], intercept: float
    ) -> TrainingBlock:
        """Build a block from training rows by binning their features."""
        bins = list(
            map(np.searchsorted, edges, as_matrix(rows["_features"], len(edges)).T)
        )
        other_columns = (
            rows[name].to_numpy() for name in ("_label", "_weight", "_draw")
        )
        arrays = np.array(bins), *other_columns, np.full(len(rows), intercept)
        return cls(
            *(array.astype(dtype) for array, dtype in zip(arrays, cls.TYPES.values()))
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Iterator[TrainingBlock]:
        """Deserialize blocks from the output of :meth:`pack` without copying."""
        for row in range(len(batch)):
            bins, *others = (
                np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in cls.TYPES.items()
            )
            yield cls(bins.reshape(-1, len(others[0])), *others)

    def pack(self) -> pa.RecordBatch:
        """Serialize the block as a single row of binary columns."""
        return pa.record_batch(
            {name: [getattr(self, name).tobytes()] for name in self.TYPES}
        )

    def after(self, trees: Sequence[Tree]) -> TrainingBlock:
        """Return a new block with the predictions of ``trees`` added to its margins."""
        return replace(
            self, margins=add_tree_predictions(self.margins, self.bins, trees)
        )

    def histograms(self, draw: TreeSubsample, paths: Sequence[Path]) -> np.ndarray:
        """Compute each node's gradient sums, Hessian sums and row counts by sampled feature and bin."""
        sampled = np.flatnonzero(
            self.draws * np.uint64(draw.multiplier) >> np.uint64(11)
            < int(draw.share * 2**53)
        )
        rows_by_node = rows_by_path(self.bins, sampled, paths)
        rows = np.concatenate(rows_by_node)
        offsets = np.repeat(
            np.arange(len(paths)) * draw.bins, list(map(len, rows_by_node))
        )
        probabilities = _sigmoid(self.margins[rows])
        weights = self.weights[rows] / GRADIENT_QUANTIZATION_STEP
        derivatives = probabilities - self.labels[rows], probabilities * (
            1 - probabilities
        )
        row_stats = (
            *(
                np.rint(weights * derivative) * GRADIENT_QUANTIZATION_STEP
                for derivative in derivatives
            ),
            None,
        )
        sums = np.empty((len(draw.features), 3, len(paths) * draw.bins))
        for index, feature in enumerate(draw.features):
            cell_indices = offsets + self.bins[feature].take(rows)
            sums[index] = [
                np.bincount(cell_indices, stat, sums.shape[2]) for stat in row_stats
            ]
        return sums.reshape(-1, 3, len(paths), draw.bins).transpose(2, 1, 0, 3)


class _CachedBlocks:
    """All training blocks, cached on the executors with their lineage truncated at a checkpoint."""

    def __init__(
        self, rows: DataFrame, tasks: int, edges: Sequence[np.ndarray], intercept: float
    ):
        self._tasks = tasks
        self._cached = [build_training_blocks(rows, tasks, edges, intercept).persist()]
        self._pending: list[Tree] = []
        self._reapplied = self._renewals = 0

    def __enter__(self) -> _CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def histograms(self, draw: TreeSubsample, paths: Sequence[Path]) -> np.ndarray:
        """Aggregate :meth:`TrainingBlock.histograms` over all blocks in a single scan."""
        shape = len(paths), 3, len(draw.features), draw.bins
        compute_histograms = partial(
            _compute_block_histograms, self._pending, draw, paths
        )
        sums = sum_dense(
            self._cached[-1], compute_histograms, shape, self._tasks, MAX_COLLECTED_SUMS
        )
        self._reapplied += len(self._pending)
        self._release(keep=1)
        return sums

    def add(self, tree: Tree) -> None:
        """Include this tree's predictions in the margins used by subsequent scans."""
        self._pending.append(tree)
        if self._reapplied >= MAX_REAPPLIED_TREES:
            blocks = self._cached[-1].mapInArrow(
                partial(_update_block_margins, self._pending), self._cached[-1].schema
            )
            self._pending, self._reapplied, self._renewals = [], 0, self._renewals + 1
            self._cached.append(
                (
                    blocks
                    if self._renewals % CACHES_PER_CHECKPOINT
                    else materialize(blocks)
                ).persist()
            )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def sample_and_compute_bin_edges(
    rows: DataFrame, size: int, num_features: int, bins: int
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return a bounded sample of the training rows and the per-feature bin edges computed from it."""
    fraction = min(MAX_SAMPLE_ROWS, MAX_SAMPLE_VALUES // num_features) / size
    sample = rows.where(
        f"shiftrightunsigned(_draw, 11) / {2**53}D < {fraction}D"
    ).toArrow()
    return sample, [
        _compute_bin_edges(values, bins)
        for values in as_matrix(sample["_features"], num_features).T
    ]


def build_training_blocks(
    rows: DataFrame, tasks: int, edges: Sequence[np.ndarray], intercept: float
) -> DataFrame:
    """Serialize all training rows into blocks and checkpoint them in ``tasks`` partitions."""
    schema = ", ".join(f"{name} binary" for name in TrainingBlock.TYPES)
    return materialize(
        rows.repartition(tasks, "_draw").mapInArrow(
            partial(_pack_blocks, edges, intercept), schema
        )
    )


def _pack_blocks(
    edges: Sequence[np.ndarray], intercept: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * len(edges) >= BLOCK_VALUES:
            yield TrainingBlock.of(
                pa.Table.from_batches(buffer), edges, intercept
            ).pack()
            buffer = []
    if buffer:
        yield TrainingBlock.of(pa.Table.from_batches(buffer), edges, intercept).pack()


def _update_block_margins(
    trees: Sequence[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        block.after(trees).pack()
        for batch in batches
        for block in TrainingBlock.unpack(batch)
    )


def _compute_block_histograms(
    trees: Sequence[Tree],
    draw: TreeSubsample,
    paths: Sequence[Path],
    batch: pa.RecordBatch,
) -> np.ndarray:
    return sum(
        block.after(trees).histograms(draw, paths)
        for block in TrainingBlock.unpack(batch)
    )


def _guess_leaves(
    tree_params: TreeParams, draw: TreeSubsample, sample: TrainingBlock
) -> list[Path]:
    """Grow a speculative tree on the sample and return the paths of the deepest nodes that needed histograms."""
    examined = tree_params.grow(
        draw.features, partial(sample.histograms, draw)
    ).examined
    parents = {path[:-1] for path in examined if path}
    return [path for path in examined if path not in parents] or [()]


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, limited to even quantiles if they outnumber ``bins``."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        lower_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, bins) * len(values) / bins
            ).clip(max=lower_indices[-1])
        )
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


def _resolve_path_thresholds(path: Path, edges: Sequence[np.ndarray]) -> Path:
    return tuple(
        (feature, float(edges[feature][edge]), is_above)
        for feature, edge, is_above in path
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins.clip(-700, 700)))
