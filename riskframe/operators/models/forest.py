"""A random forest that trains each tree on a bootstrap sample of all rows and scales linearly with table size.

Near the root, nodes are few and large, so Spark aggregates their histograms over cached blocks of binned rows, with one
scan per level across all trees. At deeper levels, the histograms would be far larger than the data. Once a node is
small enough, its rows are instead shuffled into a single group, which builds its subtree locally. Trees are completed
in batches, and each batch's shuffle data is cleaned up before the next starts. Only the histograms of large nodes and
the completed nodes are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.functions.arguments import require_choice
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.batches import as_matrix, sum_dense
from riskframe.operators.models.boosting import (
    TrainingBlock,
    build_training_blocks,
    sample_and_compute_bin_edges,
)
from riskframe.operators.models.forest_trees import (
    TREE_SCHEMA,
    ClassificationTree,
    Splitter,
    splitmix64_hash,
    locate_rows_in_nodes,
)
from riskframe.runtime import cached, get_parallelism, register_pickle_by_value
from riskframe.sources import filesystem

register_pickle_by_value(__name__)

# Size limits for a single subtree group. Larger nodes are first split using distributed histograms.
MAX_SUBTREE_ROWS = 2**18
MAX_SUBTREE_VALUES = 2**23
# Each batch (wave) of trees is sized by the total number of values they sample from, subject to a minimum tree count.
VALUES_PER_WAVE, MIN_TREES_PER_WAVE = 2**29, 10
VALUES_PER_TASK = 2**25
# Histogram cell budget that limits the trees per scan. The limit never drops below MIN_TREES_PER_WAVE trees.
CELLS_PER_SCAN = 2**21

_BOOTSTRAP_BITS = 16
_CHUNK_DTYPES = {
    "bins": np.uint8,
    "labels": np.uint8,
    "weights": np.float32,
    "copies": np.uint8,
}


@dataclass(frozen=True, eq=False)
class RandomForest:
    """A fitted random forest that scores a row by binning its features at ``edges`` and averaging its leaf values."""

    trees: Sequence[ClassificationTree]
    edges: Sequence[np.ndarray]

    @property
    def featureImportances(self) -> list[float]:
        """Each feature's normalized impurity decrease, averaged over the trees."""
        importances = sum(tree.gains / (tree.gains.sum() or 1) for tree in self.trees)
        return (importances / (importances.sum() or 1)).tolist()

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column."""
        predict = partial(_average_tree_predictions, self.trees, self.edges)
        return arrow_udf(lambda arrays: predict(arrays), "double")(features)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the bin edges as JSON and the trees as Parquet, one row per tree."""
        filesystem.write_json(
            spark,
            f"{folder}/edges",
            {"edges": [edges.tolist() for edges in self.edges]},
            indent=None,
        )
        rows = pa.Table.from_batches(
            [tree.pack(tree_id) for tree_id, tree in enumerate(self.trees)]
        )
        spark.createDataFrame(rows).write.parquet(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RandomForest:
        """Load a model written by :meth:`save`."""
        rows = sorted(
            spark.read.parquet(f"{folder}/trees").collect(), key=lambda row: row.number
        )
        edges = filesystem.read_json(spark, f"{folder}/edges")["edges"]
        return cls(
            list(map(ClassificationTree.unpack, rows)), list(map(np.array, edges))
        )


@dataclass(frozen=True)
class Bagging:
    """Random forest hyperparameters, using Spark ML names.

    Each tree samples every row ``subsamplingRate`` times on average, and at most once if ``bootstrap`` is disabled.
    A leaf requires ``minInstancesPerNode`` distinct rows. ``featureSubsetStrategy`` is a strategy name, a feature
    count or a fraction of the features.
    """

    numTrees: int = 20
    maxDepth: int = 5
    featureSubsetStrategy: str = "auto"
    subsamplingRate: float = 1.0
    bootstrap: bool = True
    minInstancesPerNode: int = 1
    minInfoGain: float = 0.0
    impurity: str = "gini"
    maxBins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        require_choice(self.impurity, ("gini", "entropy"), "impurity")
        counts = self.numTrees, self.minInstancesPerNode, self.maxDepth + 1
        if not (
            min(counts) >= 1
            and 0 < self.subsamplingRate <= 1
            and 2 <= self.maxBins <= 256
        ):
            raise ValueError(
                f"A forest needs trees, rows in its leaves, a rate in (0, 1] and 2 to 256 bins: {self}"
            )

    def fit(
        self,
        rows: DataFrame,
        size: int,
        num_features: int,
        tasks: int,
        intercept: float,
    ) -> RandomForest:
        """Fit a forest on the same input as ``Boosting.fit``. Trees that sample no rows use log-odds ``intercept``."""
        limits = self.maxDepth, self.minInstancesPerNode, self.minInfoGain
        splitter = Splitter(
            num_features,
            self._tries(num_features),
            self.maxBins,
            *limits,
            self.impurity,
        )
        _, edges = sample_and_compute_bin_edges(rows, size, num_features, self.maxBins)
        seeds = np.random.default_rng(self.seed % 2**64).integers(
            2**64, size=self.numTrees, dtype=np.uint64
        )
        roots = splitter.roots(seeds, size, 1 / (1 + math.exp(-intercept)))
        bootstrap_table = self._lots()
        trees = []
        num_batches = math.ceil(
            self.numTrees
            / max(MIN_TREES_PER_WAVE, VALUES_PER_WAVE // (size * num_features))
        )
        with cached(build_training_blocks(rows, tasks, edges, intercept)) as blocks:
            partial_trees = _grow_top_levels(
                blocks, tasks, splitter, bootstrap_table, np.split(roots, len(roots))
            )
            for tree_ids in np.array_split(range(len(partial_trees)), num_batches):
                trees += _grow_subtrees(
                    blocks,
                    splitter,
                    bootstrap_table,
                    [partial_trees[i] for i in tree_ids],
                )
        return RandomForest(trees, edges)

    def _tries(self, num_features: int) -> int:
        sizes = {
            "all": num_features,
            "sqrt": math.sqrt(num_features),
            "log2": math.log2(num_features),
            "onethird": num_features / 3,
        }
        sizes["auto"], strategy = (
            sizes["sqrt" if self.numTrees > 1 else "all"],
            str(self.featureSubsetStrategy).lower(),
        )
        if strategy.isdecimal() and int(strategy):
            return min(int(strategy), num_features)
        if strategy.replace(".", "", 1).isdecimal() and 0 < float(strategy) <= 1:
            return math.ceil(float(strategy) * num_features)
        require_choice(strategy, sizes, "feature subset strategy")
        return max(1, math.ceil(sizes[strategy]))

    def _lots(self) -> np.ndarray:
        """Build an inverse CDF lookup table that maps a uniform row hash to the number of times the row is sampled."""
        rate = self.subsamplingRate
        poisson = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(16)]
        quantiles = (np.arange(2**_BOOTSTRAP_BITS) + 0.5) / 2**_BOOTSTRAP_BITS
        return np.searchsorted(
            np.cumsum(poisson if self.bootstrap else [1 - rate]), quantiles
        ).astype(np.uint8)


class _Frontier(NamedTuple):
    """The ``nodes`` of a partially built tree and the indices (``places``) of the leaves to expand."""

    nodes: np.ndarray
    places: np.ndarray


class _RowBlock(NamedTuple):
    """A block with ``bins`` shaped (rows, features), sorted by label so that labels and weights compress well."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, block: TrainingBlock) -> _RowBlock:
        order = np.argsort(block.labels, kind="stable")
        arrays = (
            block.bins.T,
            block.labels,
            block.weights.astype(np.float32),
            block.draws,
        )
        return cls(*(array.take(order, axis=0) for array in arrays))

    def at(
        self, frontier: _Frontier, lots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, frontier positions and bootstrap counts of the sampled rows that reach the frontier."""
        nodes, node_ids = frontier
        counts = lots.take(
            (
                splitmix64_hash(self.draws ^ nodes["key"][0])
                >> np.uint64(64 - _BOOTSTRAP_BITS)
            ).view(np.int64)
        )
        sampled = np.flatnonzero(counts > 0)
        matched, positions = locate_rows_in_nodes(
            ClassificationTree.of(nodes, self.bins.shape[1]).leaves(self.bins, sampled),
            node_ids,
            len(nodes),
        )
        rows = sampled.take(matched)
        return rows, positions, counts.take(rows)


def _grow_top_levels(
    blocks: DataFrame,
    tasks: int,
    splitter: Splitter,
    lots: np.ndarray,
    roots: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Split nodes too large for a single group. Each scan adds one level to as many trees as its budget allows."""
    trees = list(roots)
    max_rows = min(MAX_SUBTREE_ROWS, MAX_SUBTREE_VALUES // splitter.width)
    while active_ids := [
        tree_id
        for tree_id, nodes in enumerate(trees)
        if nodes["pending"].max() > max_rows
    ]:
        frontiers = [
            _Frontier(trees[i], np.flatnonzero(trees[i]["pending"] > max_rows))
            for i in active_ids
        ]
        ends = np.cumsum([len(node_ids) for _, node_ids in frontiers])
        max_trees = max(
            MIN_TREES_PER_WAVE,
            np.count_nonzero(
                3 * ends * splitter.tries * splitter.bins <= CELLS_PER_SCAN
            ),
        )
        active_ids, frontiers, (*offsets, num_nodes) = (
            active_ids[:max_trees],
            frontiers[:max_trees],
            ends[:max_trees].tolist(),
        )
        compute_histograms = partial(
            _compute_block_histograms, splitter, lots, frontiers
        )
        sums = sum_dense(
            blocks,
            compute_histograms,
            (3, num_nodes, splitter.tries, splitter.bins),
            tasks,
        )
        for tree_id, frontier, histograms in zip(
            active_ids, frontiers, np.split(sums, offsets, axis=1), strict=True
        ):
            trees[tree_id] = splitter.split(*frontier, histograms)
    return trees


def _grow_subtrees(
    blocks: DataFrame,
    splitter: Splitter,
    lots: np.ndarray,
    partial_trees: Sequence[np.ndarray],
) -> list[ClassificationTree]:
    """Complete the trees by grouping rows by pending node and building one subtree per group."""
    frontiers = [
        _Frontier(nodes, np.flatnonzero(nodes["pending"])) for nodes in partial_trees
    ]
    pending = np.concatenate([nodes[node_ids] for nodes, node_ids in frontiers])
    subtree_rows = []
    if len(pending):
        cores = get_parallelism(blocks.sparkSession)
        tasks_per_core = math.ceil(
            pending["pending"].sum() * splitter.width / VALUES_PER_TASK / cores
        )
        tasks = min(len(pending), tasks_per_core * cores)
        schema = f"number int, {', '.join(f'{name} binary' for name in _CHUNK_DTYPES)}"
        chunks = blocks.mapInArrow(
            partial(_partition_blocks_by_node, lots, frontiers), schema
        ).repartitionById(tasks, "number")
        build_subtree = partial(_finish_subtree, splitter, pending)
        subtree_rdd = (
            chunks.groupBy("number")
            .applyInArrow(
                lambda group: build_subtree(group), f"number long, {TREE_SCHEMA}"
            )
            .rdd
        )
        subtree_rows = sorted(subtree_rdd.collect(), key=lambda row: row.number)
        subtree_rdd.cleanShuffleDependencies(blocking=True)
    subtrees = map(ClassificationTree.unpack, subtree_rows)
    return [
        ClassificationTree.of(nodes, splitter.width).grafted(zip(node_ids, subtrees))
        for nodes, node_ids in frontiers
    ]


def _compute_block_histograms(
    splitter: Splitter,
    lots: np.ndarray,
    frontiers: Sequence[_Frontier],
    batch: pa.RecordBatch,
) -> np.ndarray:
    def compute_histograms(block: _RowBlock, frontier: _Frontier) -> np.ndarray:
        rows, positions, counts = block.at(frontier, lots)
        labels_and_weights = block.labels.take(rows), np.multiply(
            block.weights.take(rows), counts, dtype=float
        )
        return splitter.histograms(
            frontier.nodes[frontier.places],
            block.bins,
            rows,
            positions,
            *labels_and_weights,
        )

    blocks = map(_RowBlock.of, TrainingBlock.unpack(batch))
    return sum(
        np.concatenate(
            [compute_histograms(block, frontier) for frontier in frontiers], axis=1
        )
        for block in blocks
    )


def _partition_blocks_by_node(
    lots: np.ndarray, frontiers: Sequence[_Frontier], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block into one possibly empty chunk per frontier node, numbering nodes across all frontiers."""
    for block in (
        _RowBlock.of(block)
        for batch in batches
        for block in TrainingBlock.unpack(batch)
    ):
        start = 0
        for frontier in frontiers:
            if not (num_nodes := len(frontier.places)):
                continue
            rows, positions, counts = block.at(frontier, lots)
            order = np.argsort(
                positions.astype(np.min_scalar_type(num_nodes)), kind="stable"
            )
            rows, offsets = (
                rows.take(order),
                np.bincount(positions, minlength=num_nodes).cumsum()[:-1],
            )
            arrays = *(array.take(rows, axis=0) for array in block[:3]), counts.take(
                order
            )
            chunks = (
                [chunk.tobytes() for chunk in np.split(array, offsets)]
                for array in arrays
            )
            yield pa.record_batch(
                [np.arange(start, start + num_nodes, dtype=np.int32), *chunks],
                ["number", *_CHUNK_DTYPES],
            )
            start += num_nodes


def _finish_subtree(
    splitter: Splitter, pending: np.ndarray, pieces: pa.Table
) -> pa.Table:
    subtree_id = pieces["number"][0].as_py()
    bins, labels, weights, counts = (
        np.frombuffer(b"".join(pieces[name].to_pylist()), dtype)
        for name, dtype in _CHUNK_DTYPES.items()
    )
    arrays = (
        bins.reshape(-1, splitter.width),
        labels,
        np.multiply(weights, counts, dtype=float),
    )
    return pa.Table.from_batches(
        [
            splitter.finish(pending[subtree_id : subtree_id + 1], *arrays).pack(
                subtree_id
            )
        ]
    )


def _average_tree_predictions(
    trees: Sequence[ClassificationTree], edges: Sequence[np.ndarray], arrays: pa.Array
) -> pa.Array:
    bins = np.column_stack(
        list(map(np.searchsorted, edges, as_matrix(arrays, len(edges)).T))
    ).astype(np.uint8)
    rows = np.arange(len(bins))
    return pa.array(
        sum(tree.value.take(tree.leaves(bins, rows)) for tree in trees) / len(trees)
    )
