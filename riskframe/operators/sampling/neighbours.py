"""A k-nearest-neighbour join of queries (``visitors``) to candidates (``hosts``), with spatial pruning.

The feature space is partitioned into cells of bounded size, based on a sample. Each query first
searches its own cell to bound its search radius, then searches only the other cells within that
radius. If all candidates fit in one cell, only the first pass is needed. To avoid skew from dense
regions or duplicates, a hot cell is replicated across tasks that split its queries, and identical
candidates are reduced up front to the few that can win a tie-break. Within a cell, pivots prune
most candidates before their distances are computed. A task holds one cell and a few thousand
queries in memory at a time, regardless of the total. Query-to-cell assignments are also computed
in bounded batches, and a query is stored once, with the list of cells it will search.

In high dimensions, the number of cells within the radius keeps growing with the table. The approximate
search instead checks only a query's own small box under successive random rotations, until few new
neighbours are found. Its cost per row is nearly independent of table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    explode_outer,
    expr,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from riskframe.functions.columns import project
from riskframe.functions.draws import random_index, random_unit
from riskframe.functions.expressions import aliased_columns, number, quoted
from riskframe.operators.batches import group_into_lists, as_matrix
from riskframe.operators.examples import Examples, feature_array_sql
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.sampling.geometry import (
    KDTree,
    PointIndex,
    nearest,
    nearest_in_own_boxes,
)
from riskframe.runtime import (
    create_local_dataframe,
    materialize,
    get_parallelism,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

VALUES_PER_CELL = 1_000_000
SAMPLES_PER_BOX = 32
MAX_SAMPLED_VALUES = 8_000_000
MIN_QUERIES_PER_TASK = 1000
VISITORS_AT_A_TIME = 5000
VISITS_AT_A_TIME = 2**18
MAX_TASKS = 100_000

# Maximum estimated fraction of true neighbours that an approximate search may miss.
TARGET_MISS_RATE = 0.02
ROTATIONS_PER_SHUFFLE = 4


def find_neighbours(
    queries: Examples,
    candidates: Examples,
    count: int,
    exact: bool = True,
    with_points: bool = False,
) -> DataFrame:
    """Return each query's ID with a ``neighbours`` array of its ``count`` nearest candidates, excluding itself.

    Entries contain ``squared_distance``, ``id`` and ``label``, sorted by distance and then ID.
    ``with_points`` adds the feature vector as ``point`` to each entry and to the query row. If ``exact``
    is false, far fewer rows are compared and about ``TARGET_MISS_RATE`` of the true neighbours may be
    missed, but identical rows are always found.
    """
    if count < 1:
        raise ValueError(f"At least one neighbour is needed, not {count}")
    extra_columns = ["point"] if with_points else []
    # Request one extra neighbour, since a row may match itself.
    search = _NeighbourSearch(
        len(queries.features), count + 1, ["id", "label", *extra_columns]
    )
    queries_df = _points(queries).selectExpr("id", "point", "DOUBLE('inf') AS radius")
    candidates_df = _points(candidates)
    if candidates.size <= search.rows_per_cell:
        single_cell = {"box": "0L", "shard": "0"}
        matches_df = _search_within_cells(
            search,
            project(queries_df, single_cell),
            project(candidates_df, single_cell),
            1,
            {0: queries.size},
        )
    else:
        candidates_df = materialize(
            _limit_duplicate_points(candidates_df, search.count)
        )
        search_fn = _search_exact if exact else _search_approximate
        matches_df = search_fn(search, queries_df, candidates_df, candidates.size)
    neighbours_expr = f"slice(filter(neighbours, other -> other.id <> id), 1, {count})"
    return matches_df.selectExpr(
        f"id AS {quoted(queries.row_id)}",
        f"{neighbours_expr} AS neighbours",
        *extra_columns,
    )


def _points(dataset: Examples) -> DataFrame:
    return dataset.rows.selectExpr(
        f"{quoted(dataset.row_id)} AS id",
        f"{quoted(dataset.label)} AS label",
        f"{feature_array_sql(dataset.features)} AS point",
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Per-task search returning ``fields`` of the ``count`` nearest candidates within each query's squared radius."""

    width: int
    count: int
    fields: list[str]
    rotations: range = range(0)

    @property
    def rows_per_cell(self) -> int:
        return math.ceil(VALUES_PER_CELL / self.width)

    @property
    def radius(self) -> str:
        """SQL for the search radius: the squared distance to the k-th neighbour, or infinity if there are fewer."""
        return f"coalesce(get(neighbours, {self.count - 1}).squared_distance, DOUBLE('inf')) AS radius"

    def match(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield queries with the ``neighbours`` found in their block, omitting unmatched queries.

        Each block must start with its candidates sorted by ID, which are buffered. Its queries follow and are streamed.
        """
        for _, block_chunks in groupby(
            _chunk_batches(batches), lambda chunk: chunk["block"][0].as_py()
        ):
            candidates = index = None
            for is_query, chunks in groupby(
                block_chunks, lambda chunk: chunk["is_visitor"][0].as_py()
            ):
                if not is_query:
                    candidates = pa.concat_batches(
                        [chunk.select(["id", "label", "point"]) for chunk in chunks]
                    )
                elif candidates is not None:
                    index = PointIndex(
                        as_matrix(candidates["point"], self.width), self.count
                    )
                    for queries in chunks:
                        yield self._match_some(queries, candidates, index).select(
                            schema.names
                        ).cast(schema)

    def _match_some(
        self, visitors: pa.RecordBatch, hosts: pa.RecordBatch, index: PointIndex
    ) -> pa.RecordBatch:
        queries, points = (
            as_matrix(batch["point"], self.width) for batch in (visitors, hosts)
        )
        search_fn = (
            partial(nearest_in_own_boxes, seeds=self.rotations)
            if self.rotations
            else nearest
        )
        query_idx, point_idx, distances = search_fn(
            queries, visitors["radius"].to_numpy(), points, self.count, index=index
        )
        entries = (
            hosts.select(self.fields)
            .take(point_idx)
            .add_column(0, "squared_distance", pa.array(distances))
        )
        matched_idx, group_ids = np.unique(query_idx, return_inverse=True)
        neighbour_lists = group_into_lists(
            entries.to_struct_array(), group_ids, len(matched_idx)
        )
        return visitors.take(matched_idx).append_column("neighbours", neighbour_lists)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into bounded chunks, each containing either candidates or queries from a single block."""
    for batch in filter(len, batches):
        group_keys = 2 * batch["block"].to_numpy() + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        offsets = np.union1d(
            np.flatnonzero(np.diff(group_keys)) + 1,
            range(0, len(batch), VISITORS_AT_A_TIME),
        )
        yield from (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))


class _SpatialPartitioner:
    """Partitions the feature space into boxes using a k-d tree built from a bounded sample.

    If the boxes are too coarse, tasks subdivide each into at most ``shards`` cells using a per-box sample.
    """

    def __init__(
        self,
        search: _NeighbourSearch,
        hosts: DataFrame,
        rows: int,
        seed: int | None = None,
    ):
        target_fraction = SAMPLES_PER_BOX / search.rows_per_cell
        capped_fraction = min(target_fraction, MAX_SAMPLED_VALUES / search.width / rows)
        random_expr = random_unit(0, "cells", "id")
        coarse_df, fine_df = (
            hosts.where(f"{random_expr} < {number(fraction)}")
            for fraction in (capped_fraction, target_fraction)
        )
        self._width = search.width
        self._inner = None
        self.shards = 1
        self._boxes = _build_kd_tree(
            search.width, seed, coarse_df.select("point").toArrow()
        )
        if capped_fraction < target_fraction:
            subdivide = partial(_subdivide_box, search.width, seed)
            samples_by_box = self.route(fine_df).groupBy("box")
            subtrees_df = samples_by_box.applyInArrow(
                lambda sample: subdivide(sample), "box long, cuts binary, cells long"
            )
            self._inner = materialize(subtrees_df)
            self.shards = self._inner.selectExpr("coalesce(max(cells), 1)").first()[0]

    def route(self, rows: DataFrame) -> DataFrame:
        """Add the ``box`` and ``shard`` of the cell containing each row."""
        return self.visits(self.within(rows, "DOUBLE('-inf')"))

    def within(self, rows: DataFrame, radius: str) -> DataFrame:
        """Add a ``reached`` array of each row's own cell and all cells within its squared radius.

        If boxes are subdivided, each row is repeated once per box it reaches.
        """
        schema = rows.selectExpr("*", "array(0L) AS reached").schema.toNullable()
        add_boxes = partial(
            _add_candidate_boxes, self._width, self._boxes, to_arrow_schema(schema)
        )
        assignments_df = rows.selectExpr("*", f"{radius} AS reach").mapInArrow(
            add_boxes, schema
        )
        if self._inner is None:
            return assignments_df
        find_cells = partial(_find_cells_within_radius, self._width)
        cells_udf = arrow_udf(
            lambda cuts, points, radii: find_cells(cuts, points, radii), "array<bigint>"
        )
        per_box_df = assignments_df.withColumn("box", explode_outer("reached")).drop(
            "reached"
        )
        per_box_df = skew_safe_join(
            per_box_df, self._inner.drop("cells"), ["box"], unique_right=True
        )
        return per_box_df.withColumn(
            "reached", cells_udf("cuts", "point", expr(radius)).cast("array<int>")
        ).drop("cuts")

    def visits(self, assignments_df: DataFrame) -> DataFrame:
        """Explode the output of :meth:`within` into one row per reached cell, identified by ``box`` and ``shard``."""
        cell_id = explode_outer("reached")
        if self._inner is None:
            return (
                assignments_df.withColumn("box", cell_id)
                .withColumn("shard", lit(0))
                .drop("reached")
            )
        return assignments_df.withColumn("shard", cell_id).drop("reached")


def _build_kd_tree(width: int, seed: int | None, sample: pa.Table) -> KDTree:
    return KDTree(
        np.unique(as_matrix(sample["point"], width), axis=0), SAMPLES_PER_BOX, seed
    )


def _subdivide_box(width: int, seed: int | None, sample: pa.Table) -> pa.Table:
    subtree = _build_kd_tree(width, seed, sample)
    return pa.table(
        {
            "box": sample["box"][:1],
            "cuts": [subtree.to_bytes()],
            "cells": [len(subtree)],
        }
    )


def _add_candidate_boxes(
    width: int, boxes: KDTree, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the boxes within each row's ``reach``, recursively halving batches with too many matches to bound memory."""
    for batch in filter(len, batches):
        midpoint = len(batch) // 2
        box_lists = _find_boxes_within_radius(
            width,
            boxes,
            batch["point"],
            batch["reach"],
            VISITS_AT_A_TIME if midpoint else math.inf,
        )
        if box_lists is None:
            yield from _add_candidate_boxes(
                width, boxes, schema, [batch[:midpoint], batch[midpoint:]]
            )
        else:
            yield batch.append_column("reached", box_lists).select(schema.names).cast(
                schema
            )


def _find_boxes_within_radius(
    width: int,
    boxes: KDTree,
    points: pa.Array,
    radii: pa.Array,
    capacity: float = math.inf,
) -> pa.Array | None:
    """Return the boxes within each point's squared radius, or None if the point-box pair count exceeds ``capacity``."""
    indices_by_box = {}
    for box, indices in boxes.near(as_matrix(points, width), radii.to_numpy()):
        indices_by_box[box], capacity = indices, capacity - len(indices)
        if capacity < 0:
            return None
    indices = np.concatenate(list(indices_by_box.values()))
    box_ids = np.repeat(list(indices_by_box), list(map(len, indices_by_box.values())))
    order = np.argsort(indices)
    return group_into_lists(pa.array(box_ids[order]), indices[order], len(points))


def _find_cells_within_radius(
    width: int, cuts: pa.Array, points: pa.Array, radii: pa.Array
) -> pa.Array:
    """Apply :func:`_find_boxes_within_radius` with each point's serialized subtree in ``cuts`` (null if undivided)."""
    cuts = cuts.fill_null(
        KDTree(np.empty((0, width)), 1).to_bytes()
    ).dictionary_encode()
    indices_by_tree = [
        np.flatnonzero(cuts.indices.to_numpy() == tree_idx)
        for tree_idx in range(len(cuts.dictionary))
    ]
    cell_lists = [
        _find_boxes_within_radius(
            width,
            KDTree.from_bytes(serialized_tree),
            points.take(indices),
            radii.take(indices),
        )
        for serialized_tree, indices in zip(
            cuts.dictionary.to_pylist(), indices_by_tree, strict=True
        )
    ]
    return pa.concat_arrays(cell_lists).take(
        np.argsort(np.concatenate(indices_by_tree))
    )


def _search_exact(
    search: _NeighbourSearch, visitors: DataFrame, hosts: DataFrame, rows: int
) -> DataFrame:
    """Search each query's own cell, then any other cells that could contain a closer neighbour."""
    partitioner = _SpatialPartitioner(search, hosts, rows)
    hosts = materialize(partitioner.route(hosts))
    local_matches_df = materialize(
        _search_within_cells(
            search, materialize(partitioner.route(visitors)), hosts, partitioner.shards
        )
    )
    probes_df = partitioner.within(
        local_matches_df.selectExpr(
            "id", "point", search.radius, "struct(box, shard) AS home"
        ),
        "radius",
    )
    probes_df = (
        partitioner.visits(materialize(probes_df))
        .where("struct(box, shard) <> home")
        .drop("home")
    )
    return _merge_neighbours(
        search,
        local_matches_df.unionByName(
            _search_within_cells(search, probes_df, hosts, partitioner.shards)
        ),
    )


def _search_approximate(
    search: _NeighbourSearch, visitors: DataFrame, hosts: DataFrame, rows: int
) -> DataFrame:
    """Search each query's own box under random rotations, repartitioning into new cells every few rotations.

    Each round finds roughly the same fraction of the remaining neighbours, so the numbers of new matches
    in the last two rounds give an estimate of how many are still missing.
    """
    best_df = None
    new_match_counts = []
    target_count = 0
    while (
        len(new_match_counts) < 3
        or _estimate_missed_neighbours(*new_match_counts[-2:])
        > TARGET_MISS_RATE * target_count
    ):
        first_seed = len(new_match_counts) * ROTATIONS_PER_SHUFFLE
        partitioner = _SpatialPartitioner(search, hosts, rows, seed=first_seed)
        rotated_search = replace(
            search, rotations=range(first_seed, first_seed + ROTATIONS_PER_SHUFFLE)
        )
        matches_df = _search_within_cells(
            rotated_search,
            partitioner.route(visitors),
            partitioner.route(hosts),
            partitioner.shards,
        )
        matches_df = matches_df.selectExpr(
            "id", "point", "neighbours", "slice(neighbours.id, 1, 0) AS known"
        )
        if best_df is not None:
            matches_df = matches_df.union(
                best_df.selectExpr("id", "point", "neighbours", "neighbours.id")
            )
        best_df = materialize(
            _merge_neighbours(search, matches_df, known="flatten(collect_list(known))")
        )
        count_exprs = (
            "sum(size(array_except(neighbours.id, known)))",
            f"{search.count - 1} * count(1)",
        )
        new_count, target_count = best_df.selectExpr(*count_exprs).first()
        visitors = best_df.selectExpr("id", "point", search.radius)
        new_match_counts.append(new_count or 0)
    return best_df


def _estimate_missed_neighbours(previous_count: int, latest_count: int) -> float:
    """Estimate the remaining neighbours as the tail of a geometric series fitted to the last two new-match counts."""
    return latest_count**2 / max(previous_count - latest_count, 1)


def _merge_neighbours(
    search: _NeighbourSearch, found: DataFrame, **extra_aggregates: str
) -> DataFrame:
    top_k_expr = f"slice(array_distinct(sort_array(flatten(collect_list(neighbours)))), 1, {search.count})"
    return found.groupBy("id").agg(
        *aliased_columns(
            {"point": "first(point)", "neighbours": top_k_expr, **extra_aggregates}
        )
    )


def _limit_duplicate_points(hosts: DataFrame, count: int) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so heavily duplicated points do not cause skew.
    # Leading with the hash avoids array comparisons in the sort.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("point"), "point").orderBy("id")
    )
    return (
        hosts.withColumn("copy", duplicate_rank).where(f"copy <= {count}").drop("copy")
    )


def _search_within_cells(
    search: _NeighbourSearch,
    visitors: DataFrame,
    hosts: DataFrame,
    num_shards: int,
    query_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Match queries to candidates in the same cell. Each block holds one cell and a bounded subset of its queries."""
    spark = visitors.sparkSession
    query_counts = query_counts or dict(
        map(tuple, visitors.groupBy("box").count().collect())
    )
    queries_per_block = min(
        2 * search.rows_per_cell,
        max(MIN_QUERIES_PER_TASK, sum(query_counts.values()) / get_parallelism(spark)),
    )
    replica_counts = [
        max(1, math.ceil(num_queries / num_shards / queries_per_block))
        for num_queries in query_counts.values()
    ]
    *block_offsets, num_blocks = accumulate(
        (num_shards * num_replicas for num_replicas in replica_counts), initial=0
    )
    # Safe to broadcast: one row per box, and the sample size bounds the number of boxes.
    layout_df = create_local_dataframe(
        spark,
        zip(query_counts, block_offsets, replica_counts, strict=True),
        "box bigint, first int, copies int",
    )

    def assign_blocks(rows: DataFrame, salt_expr: str, is_query: bool) -> DataFrame:
        salted_df = rows.join(broadcast(layout_df), "box").selectExpr(
            "*", f"{salt_expr} AS copy"
        )
        return salted_df.selectExpr(
            *rows.columns,
            "first + shard * copies + copy AS block",
            f"{is_query} AS is_visitor",
        )

    queries_df = assign_blocks(
        visitors, f"INT({random_index('copies', 0, 'blocks', 'id')})", is_query=True
    )
    candidates_df = assign_blocks(
        hosts, "explode(sequence(0, copies - 1))", is_query=False
    )
    blocks_df = queries_df.unionByName(
        candidates_df, allowMissingColumns=True
    ).repartitionById(min(max(num_blocks, 1), MAX_TASKS), "block")
    neighbour_schema = StructType(
        [
            StructField("squared_distance", DoubleType()),
            *blocks_df.select(*search.fields).schema,
        ]
    )
    query_schema = blocks_df.select(*visitors.drop("radius").columns).schema
    schema = StructType(
        [*query_schema, StructField("neighbours", ArrayType(neighbour_schema))]
    ).toNullable()
    match_partition = partial(search.match, to_arrow_schema(schema))
    return blocks_df.sortWithinPartitions("block", "is_visitor", "id").mapInArrow(
        match_partition, schema
    )
