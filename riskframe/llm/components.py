"""Connected components by iterative graph contraction, based on Łącki, Mirrokni and Włodarczyk (2018).

Each task computes the components of its edge partition, every node is merged into one of its local roots, and
the edges between those roots form the next, much smaller graph. Edges are hash-partitioned on both endpoints, so
even a node with a third of all edges causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from riskframe.llm.arrays import splitmix64_mix
from riskframe.operators.joins import skew_safe_join
from riskframe.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the ``(source, target)`` edges with its ``component``, identified by a member node."""
    edges = materialize(edges.select("source", "target"))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    partitioned = (
        edges.repartition(num_partitions, "source", "target")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    roots = materialize(
        partitioned.mapInArrow(
            partial(_local_roots, depth), "node bigint, root bigint, rank bigint"
        )
    )
    if num_partitions == 1:
        return roots.selectExpr("node", "root AS component")
    parents = materialize(
        roots.groupBy("node").agg(min_by("root", "rank").alias("parent"))
    )
    contracted = (
        roots.join(parents, "node")
        .where("root != parent")
        .selectExpr("root AS source", "parent AS target")
    )
    parent_components = connected_components(
        contracted.distinct(), depth + 1
    ).withColumnRenamed("node", "parent")
    joined = skew_safe_join(parents, parent_components, ["parent"], unique_right=True)
    return joined.selectExpr("node", "coalesce(component, parent) AS component")


def group_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``digest`` and component ``leader`` of each ``(node, digest, first_id)`` row that has an edge.

    ``leader`` is a struct of the component's smallest ``first_id`` (nulls last) and the corresponding ``digest``.
    """
    members = materialize(
        nodes.select("node", "digest", "first_id").join(
            connected_components(edges), "node"
        )
    )
    leader = expr(
        "min(struct(isnull(first_id) AS unnamed, first_id, digest)) AS leader"
    )
    leaders = members.groupBy("component").agg(leader)
    return skew_safe_join(
        members, leaders, ["component"], "inner", unique_right=True
    ).select("digest", "leader")


def min_reachable_nodes(
    size: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``size - 1``."""
    roots = np.arange(size)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        sources, targets = roots[sources], roots[targets]
        is_unmerged = sources != targets
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
    return roots


def _local_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints).ravel()
    # Choose roots in a new random order at each depth; in ID order a long chain would barely shrink.
    ranks, first_indices, inverse = np.unique(
        splitmix64_mix(endpoints + depth).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    roots = min_reachable_nodes(len(ranks), *inverse.reshape(2, -1))
    yield pa.record_batch([nodes, nodes[roots], ranks[roots]], ["node", "root", "rank"])
