"""Random forest feature importance that uses every row of a table of any size.

The node count of a fully grown tree is proportional to its row count, so a forest over a large table would not fit in
one process. Rows are therefore partitioned by id into bounded-size shards. Each shard trains its share of the trees
within a task and emits only their per-feature gains, which Spark aggregates. Each shard uses a balanced bootstrap:
every row is sampled exactly k times across the shard's k trees, so no row is omitted even if k is 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.draws import DEFAULT_SEED, random_index
from riskframe.functions.expressions import aliased_columns, quoted
from riskframe.operators.batches import as_matrix
from riskframe.operators.examples import Examples, feature_array_sql
from riskframe.runtime import get_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_ROWS = 100_000
MAX_SHARD_VALUES = 2**23

# The node id, value rank and row index are packed into one 64-bit sort key.
_KEY_BITS = 21
_TREE_GAINS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["shard", "tree", "rows", "depth"], pa.int64()),
        "gains": pa.list_(pa.float64()),
    }
)


def grow_forest(
    examples: Examples,
    trees: int = 100,
    max_depth: int | None = None,
    shard_rows: int = SHARD_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a sharded random forest and return one row per ``shard`` and ``tree``.

    Each row holds the tree's distinct row count (``rows``), its ``depth``, and its ``gains`` in feature order. A gain
    is the decrease in Gini impurity times the node's row count. Each node evaluates every threshold of
    sqrt(feature count) features. Shards hold about ``shard_rows`` rows, or fewer for wide tables. All shards train the
    same number of trees, so the total may exceed ``trees``. The result does not depend on partitioning.
    """
    examples.require_trainable()
    if min(trees, shard_rows) < 1:
        raise ValueError(f"A forest needs trees and rows, not {trees} and {shard_rows}")
    rows_per_shard = min(
        shard_rows,
        math.ceil(MAX_SHARD_VALUES / len(examples.features)),
        2 ** (_KEY_BITS - 1),
    )
    n_shards = math.ceil(examples.size / rows_per_shard)
    trees_per_shard = math.ceil(trees / n_shards)
    tasks_per_shard = min(
        trees_per_shard, math.ceil(get_parallelism(examples.spark) / n_shards)
    )
    first_task_sql = f"{tasks_per_shard} * INT({random_index(n_shards, seed, 'shard', quoted(examples.row_id))})"
    training_df = examples.rows.selectExpr(
        f"{quoted(examples.row_id)} AS id",
        f"INT({quoted(examples.label)}) AS label",
        f"{feature_array_sql(examples.features)} AS features",
        f"{first_task_sql} AS task",
    )
    replicated_df = training_df.selectExpr(
        "id",
        "label",
        "features",
        f"explode(sequence(task, task + {tasks_per_shard - 1})) AS task",
    )
    partitioned_df = (
        replicated_df.repartitionById(n_shards * tasks_per_shard, "task")
        .sortWithinPartitions("id")
        .drop("id")
    )
    builder = _ShardTreeBuilder(
        len(examples.features),
        trees_per_shard,
        tasks_per_shard,
        max_depth or math.inf,
        seed,
    )
    return partitioned_df.mapInArrow(
        builder.grow_lane,
        "shard long, tree long, rows long, depth long, gains array<double>",
    )


def compute_forest_importances(
    examples: Examples, forest_df: DataFrame
) -> dict[str, float]:
    """Return each feature's fraction of the forest's total gain, or 0 if no tree has a split."""
    # Sum as decimals so the result does not depend on summation order.
    aggregations = aliased_columns(
        {"gain": "DOUBLE(sum(CAST(gain AS decimal(28, 12))))"}
    )
    gains = dict(
        forest_df.selectExpr("posexplode(gains) AS (place, gain)")
        .groupBy("place")
        .agg(*aggregations)
        .collect()
    )
    return {
        name: gains[index] / (math.fsum(gains.values()) or 1)
        for index, name in enumerate(examples.features)
    }


@dataclass(frozen=True)
class _ShardTreeBuilder:
    """Trains ``trees`` trees per shard, split across ``lanes`` tasks when there are fewer shards than cores."""

    width: int
    trees: int
    lanes: int
    max_depth: float
    seed: int

    def grow_lane(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        shard_id, task_offset = divmod(table["task"][0].as_py(), self.lanes)
        features = as_matrix(table["features"], self.width)
        labels = table["label"].to_numpy()
        ranks = np.array(
            [np.unique(values, return_inverse=True)[1] for values in features.T],
            np.int32,
        )
        seed = [self.seed % 2**64, shard_id]
        vector_ids = np.unique(
            np.ascontiguousarray(ranks.T).view(f"V{4 * self.width}").ravel(),
            return_inverse=True,
        )[1]
        for tree_id, weights in enumerate(
            balanced_bootstrap(len(labels), self.trees, np.random.default_rng(seed))
        ):
            if tree_id % self.lanes == task_offset:
                random = np.random.default_rng([*seed, tree_id + 1])
                gains, depth = compute_tree_gains(
                    ranks, vector_ids, labels, weights, random, self.max_depth
                )
                values = shard_id, tree_id, np.count_nonzero(weights), depth, gains
                yield pa.record_batch([[value] for value in values], _TREE_GAINS_SCHEMA)


def balanced_bootstrap(
    n_rows: int, trees: int, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield per-row sample counts for each tree, assigning each of a row's ``trees`` copies to a random tree."""
    remaining_copies = np.full(n_rows, trees)
    for remaining_trees in range(trees, 0, -1):
        sample_counts = random.binomial(remaining_copies, 1 / remaining_trees)
        remaining_copies -= sample_counts
        yield sample_counts


def compute_tree_gains(
    ranks: np.ndarray,
    vector_ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    random: np.random.Generator,
    max_depth: float = math.inf,
    tries: int | None = None,
) -> tuple[np.ndarray, int]:
    """Grow one tree level by level and return each feature's gain and the depth reached.

    ``ranks`` has shape (features, samples). Samples with identical feature vectors share an id in ``vector_ids``.
    If all of a node's sampled features are constant, its features are resampled.
    """
    rows = np.flatnonzero(weights)
    gains = np.zeros(len(ranks))
    tree_depth = 0
    nodes, depths = np.zeros((2, len(rows)), np.int64)
    tries = tries or math.isqrt(len(ranks))
    while len(rows):
        starts, nodes = _renumber_nodes(nodes)
        is_splittable = (
            _varies_within_segments(labels[rows], starts)
            & _varies_within_segments(vector_ids[rows], starts)
        )[nodes] & (depths < max_depth)
        if not is_splittable.any():
            break
        rows, depths, (starts, nodes) = (
            rows[is_splittable],
            depths[is_splittable],
            _renumber_nodes(nodes[is_splittable]),
        )
        candidate_features = (
            random.random((len(starts), len(ranks))).argsort(axis=1)[:, :tries].T
        )
        candidate_ranks = ranks[candidate_features[:, nodes], rows]
        best_candidates, split_gains, order, goes_right = _best_splits(
            candidate_ranks, nodes, starts, weights[rows], labels[rows]
        )
        is_split = np.isfinite(split_gains)
        gains += np.bincount(
            candidate_features[best_candidates, np.arange(len(starts))],
            split_gains.clip(min=0),
            len(gains),
        )
        rows = rows[order]
        depths = depths + is_split[nodes]
        nodes = 2 * nodes + (goes_right & is_split[nodes])
        tree_depth = max(tree_depth, int(depths.max()))
    return gains, tree_depth


def _renumber_nodes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.r_[True, nodes[1:] != nodes[:-1]]
    return np.flatnonzero(is_first), np.cumsum(is_first) - 1


def _varies_within_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, starts) < np.maximum.reduceat(values, starts)


def _best_splits(
    candidate_ranks: np.ndarray,
    nodes: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate feature and gain, the row order by that feature, and a right-child mask."""
    positions = np.arange(len(nodes))
    positive_weights = weights * labels
    keys = np.sort(
        (nodes << _KEY_BITS | candidate_ranks) << _KEY_BITS | positions, axis=1
    )
    orders = keys & (2**_KEY_BITS - 1)
    (left, total), (left_positive, total_positive) = (
        (
            counts[orders].cumsum(axis=1) - (counts.cumsum() - counts)[starts][nodes],
            np.add.reduceat(counts, starts),
        )
        for counts in (weights.astype(float), positive_weights.astype(float))
    )
    purities = left_positive**2 / left + (
        total_positive[nodes] - left_positive
    ) ** 2 / (total[nodes] - left).clip(min=1)
    purities[:, :-1][(keys[:, 1:] ^ keys[:, :-1]) < 2**_KEY_BITS] = -np.inf
    purities[:, starts - 1] = -np.inf
    best_purity = np.maximum.reduceat(purities, starts, axis=1)
    best_candidates = best_purity.argmax(axis=0)
    best_purity = best_purity.max(axis=0)
    is_best = purities[best_candidates[nodes], positions] == best_purity[nodes]
    last_left = np.minimum.reduceat(np.where(is_best, positions, len(nodes)), starts)
    return (
        best_candidates,
        2 * (best_purity - total_positive**2 / total),
        orders[best_candidates[nodes], positions],
        positions > last_left[nodes],
    )
