"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Anchors and candidates are partitioned into bounded-size blocks, and each pair of blocks is processed as one tile.
The first pass finds the positives, whose scores define each anchor's score windows. The second traverses the spanning
tree of each anchor block and scores only candidates whose bounds overlap those windows. Each tile emits only its
top-k results. Candidates are hash-partitioned by id, so a dominant label or vector does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, expr, row_number

from riskframe.functions.arguments import as_fraction
from riskframe.functions.expressions import column, number
from riskframe.llm.anchor_tree import exact_dtype, rescore_along_tree, spanning_tree
from riskframe.operators.ordering import with_position
from riskframe.runtime import materialize, get_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate maximum vector components per block, and minimum rows per block when splitting for parallelism.
MAX_BLOCK_VALUES, MIN_BLOCK_ROWS = 2**21, 2048
MAX_SQUARED_NORM = 2.0**62

_POSITIVES = ("anchor_id", "positive_id", "positive_score")
_NEGATIVES = (*_POSITIVES, "negative_id", "negative_score")


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    anchors_per_block: int = 4096,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Find the exact top ``negatives`` scoring just below each of an anchor's top ``positives``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and rounded down. Results
    are ranked by descending score, then ascending integer id. Positives are other candidates with the anchor's label.
    Negatives have a different label and a score within ``window``, given as fractions of the positive's score; its
    upper bound excludes likely mislabelled rows. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Pairs with no negatives or a score below 0 are omitted.

    Rows are dropped if their id, label, vector or any component is null or not finite, or if their scaled norm
    exceeds 2^31, where scores could overflow. Shorter vectors, including empty ones, are zero-padded, and long ones
    reduce the block size. Rows that share an id are deduplicated deterministically. Other columns are ignored.
    Empty input returns an empty result.
    """
    if (
        min(positives, negatives, anchors_per_block) < 1
        or not 0 <= window[0] < window[1] <= 1
        or not scale > 0
    ):
        raise ValueError(
            "Expected positive counts and scale, and a window of rising shares between 0 and 1"
        )
    search = _TileSearch(
        positives, negatives, as_fraction(window[0]), as_fraction(window[1]), scale
    )
    anchors, candidates = (
        _filter_valid_vectors(rows, row_id, label, vector, scale)
        for rows in (anchors, candidates)
    )
    deduplicated = anchors.groupBy("id").agg(
        expr("min_by(struct(label, vector), variant) AS row")
    )
    anchors = materialize(deduplicated.select("id", "row.*"))
    tiling = _Tiling.plan(anchors, candidates, anchors_per_block)

    # Order by label: anchors with the same label tend to be close together, which keeps tree edges short.
    indexed = with_position(anchors, ["label", "id"], rows=tiling.anchor_count)
    blocks = indexed.selectExpr(
        *anchors.columns,
        f"INT(position DIV {tiling.anchors_per_block}) AS anchor_block",
    )
    tree_schema = f"{blocks.schema.toDDL()}, visit bigint, parent bigint, edge double"
    trees = materialize(
        blocks.groupBy("anchor_block").applyInArrow(
            lambda block: search.connect(block), tree_schema
        )
    )

    top_positives = _top_k_per_group(
        tiling.apply(search.find_positives, trees, _POSITIVES),
        ["anchor_id"],
        "positive",
        positives,
    )
    anchor_pairs = top_positives.groupBy(col("anchor_id").alias("id")).agg(
        collect_list(array(*_POSITIVES)).alias("pairs")
    )
    triplets = tiling.apply(
        search.find_negatives, trees.join(anchor_pairs, "id", "left"), _NEGATIVES
    )
    return _top_k_per_group(
        triplets, ["anchor_id", "positive_id"], "negative", negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _filter_valid_vectors(
    rows: DataFrame, row_id: str, label: str, vector: str, scale: float
) -> DataFrame:
    projected = rows.select(
        column(row_id).cast("bigint"), column(label).cast("string"), column(vector)
    )
    squared_norm = f"aggregate(vector, 0D, (total, x) -> total + DOUBLE(x) * DOUBLE(x)) * {number(scale**2)}"
    return (
        projected.toDF("id", "label", "vector")
        .where(
            f"id IS NOT NULL AND label IS NOT NULL AND {squared_norm} <= {number(MAX_SQUARED_NORM)}"
        )
        .withColumn("variant", F.hash("label", "vector"))
    )


def _top_k_per_group(
    rows: DataFrame, groups: list[str], prefix: str, count: int
) -> DataFrame:
    """Keep the ``count`` highest-scoring rows per group. Spark also applies this limit before the shuffle."""
    rank_window = Window.partitionBy(*groups).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return rows.withColumn("rank", row_number().over(rank_window)).where(
        f"rank <= {count}"
    )


@dataclass(frozen=True)
class _Tiling:
    """The candidates, with the block counts and sizes used to partition the search into tiles."""

    candidates: DataFrame
    candidate_blocks: int
    anchor_count: int
    anchors_per_block: int

    @classmethod
    def plan(
        cls, anchors: DataFrame, candidates: DataFrame, anchors_per_block: int
    ) -> _Tiling:
        (anchor_count, candidate_count), dimensions = zip(
            *(
                df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
                for df in (anchors, candidates)
            )
        )
        max_block_rows = max(1, MAX_BLOCK_VALUES // max(dimensions))
        target_parallelism = min(
            get_parallelism(anchors.sparkSession), candidate_count // MIN_BLOCK_ROWS
        )
        candidate_blocks = max(
            1, target_parallelism, math.ceil(candidate_count / max_block_rows)
        )
        return cls(
            candidates,
            candidate_blocks,
            anchor_count,
            min(anchors_per_block, max_block_rows),
        )

    def apply(
        self,
        search_fn: Callable[..., list],
        anchors: DataFrame,
        output_cols: tuple[str, ...],
    ) -> DataFrame:
        """Run ``search_fn`` on each tile's anchors and candidates, and return its integer rows as a DataFrame."""
        grid_cols = self.candidate_blocks
        grid_rows = max(1, math.ceil(self.anchor_count / self.anchors_per_block))
        anchor_offset = f"anchor_block * {grid_cols}L"
        candidate_offset = f"pmod(xxhash64(id), {grid_cols})"
        tiles = (
            anchors.selectExpr(
                "*",
                f"explode(sequence({anchor_offset}, {anchor_offset} + {grid_cols - 1})) AS tile",
            ),
            self.candidates.selectExpr(
                "*",
                f"explode(sequence({candidate_offset}, {grid_cols * grid_rows - 1}L, {grid_cols}L)) AS tile",
            ),
        )

        def search_tile(block: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("id", "ascending"), ("variant", "ascending")])
            rows = rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])
            results = (
                search_fn(block.sort_by("visit"), rows)
                if len(block) and len(rows)
                else []
            )
            return pa.table(
                list(np.array(results, np.int64).reshape(-1, len(output_cols)).T),
                list(output_cols),
            )

        num_partitions = min(
            4 * grid_cols * grid_rows, 16 * get_parallelism(anchors.sparkSession)
        )
        left, right = (
            df.repartition(num_partitions, "tile").groupBy("tile") for df in tiles
        )
        return left.cogroup(right).applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in output_cols)
        )


@dataclass(frozen=True)
class _TileSearch:
    """Search within one tile. Expects anchors in tree traversal order and candidates sorted by id."""

    positives: int
    negatives: int
    low_share: Fraction
    high_share: Fraction
    scale: float

    def connect(self, block: pa.Table) -> pa.Table:
        (points,) = self._quantize(block)
        tree = spanning_tree(points)
        tree_cols = {
            "visit": np.arange(len(block)),
            "parent": tree.parents,
            "edge": tree.edges,
        }
        return pa.table(
            {
                **dict(zip(block.column_names, block.take(tree.order).columns)),
                **tree_cols,
            }
        )

    def find_positives(self, block: pa.Table, rows: pa.Table) -> list[tuple[int, ...]]:
        matrices = self._quantize(block, rows)
        results = []
        anchors, candidates = (
            matrix.astype(exact_dtype(*matrices)) for matrix in matrices
        )
        anchor_ids = block["id"].to_numpy()
        ids = rows["id"].to_numpy()
        anchor_labels, labels = _label_codes(block, rows)
        for label in np.unique(anchor_labels):
            same_label_ids, same_label_vectors = (
                ids[labels == label],
                candidates[labels == label],
            )
            for anchor_idx in np.flatnonzero(anchor_labels == label):
                scores = (same_label_vectors @ anchors[anchor_idx]).astype(np.int64)
                top_indices = _top_k_indices(
                    scores, same_label_ids != anchor_ids[anchor_idx], self.positives
                )
                results += [
                    (anchor_ids[anchor_idx], same_label_ids[idx], scores[idx])
                    for idx in top_indices
                ]
        return results

    def find_negatives(self, block: pa.Table, rows: pa.Table) -> list[tuple[int, ...]]:
        anchors, candidates = self._quantize(block, rows)
        anchor_labels, labels = _label_codes(block, rows)
        anchor_windows = list(map(self._windows, block["pairs"].to_pylist()))
        ids = rows["id"].to_numpy()
        results = []
        score_ranges = [
            (min(windows)[0], max(windows)[1]) if windows else (np.inf, -np.inf)
            for windows in anchor_windows
        ]
        scored = rescore_along_tree(
            anchors,
            block["parent"].to_numpy(),
            block["edge"].to_numpy(),
            np.array(score_ranges),
            candidates,
        )
        for windows, score_range, label, (indices, scores) in zip(
            anchor_windows, score_ranges, anchor_labels, scored
        ):
            eligible = np.flatnonzero(scores >= score_range[0])
            eligible = eligible[labels[indices[eligible]] != label]
            eligible_ids, scores = ids[indices[eligible]], scores[eligible]
            for low, high, pair in windows:
                top_indices = _top_k_indices(
                    scores, (scores >= low) & (scores <= high), self.negatives
                )
                results += [
                    (*pair, eligible_ids[idx], scores[idx]) for idx in top_indices
                ]
        return results

    def _windows(
        self, pairs: list[list[int]] | None
    ) -> list[tuple[int, int, list[int]]]:
        """Return the score window for the negatives of each anchor-positive pair, omitting empty windows."""
        windows = (
            (
                math.ceil(self.low_share * pair[-1]),
                math.floor(self.high_share * pair[-1]),
                pair,
            )
            for pair in pairs or ()
        )
        return [(low, high, pair) for low, high, pair in windows if low <= high]

    def _quantize(self, *tables: pa.Table) -> list[np.ndarray]:
        """Quantize each table's vectors into an integer matrix, zero-padded to a common width."""
        lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
        matrices = []
        dim_indices = np.arange(max(sizes.max() for sizes in lengths))
        for table, sizes in zip(tables, lengths):
            components = pc.list_flatten(table["vector"]).to_numpy().astype(float)
            matrices.append(np.zeros((len(sizes), len(dim_indices)), np.int64))
            matrices[-1][dim_indices < sizes[:, None]] = np.floor(
                self.scale * components
            )
        return matrices


def _label_codes(block: pa.Table, rows: pa.Table) -> list[np.ndarray]:
    anchor_labels = block["label"].unique()
    return [
        pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy()
        for table in (block, rows)
    ]


def _top_k_indices(scores: np.ndarray, eligible: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest eligible scores, breaking ties by lowest index."""
    indices = np.flatnonzero(eligible)
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]
