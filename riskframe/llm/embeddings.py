"""Near-duplicate embedding detection: p-stable LSH generates candidates, and exact cosine similarity verifies them.

The hash tables store short signatures instead of vectors. Full vectors are joined in only for bucket members with
similar signatures, and only once if several tables produce the same candidate set.

Pairs are never materialized as rows. Identical vectors collapse into one node with a count, tasks emit node degrees
and a spanning forest, and the dense core of an oversized bucket is known to be a clique by the triangle inequality.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit

from riskframe.functions.expressions import column, number
from riskframe.llm.components import group_representatives
from riskframe.llm.frames import attach
from riskframe.llm.projections import (
    SHORTLIST_KEYS,
    SHORTLIST_COLUMNS,
    HashTables,
    unlinked_distance_quantiles,
)
from riskframe.llm.spans import let
from riskframe.llm.texts import make_batched_udf
from riskframe.llm.tiles import TILE_KEYS, deal_into_tiles, map_groups
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.ordering import with_unique_row_ids
from riskframe.runtime import materialize

VECTORS_PER_BLOCK = 1024
SAMPLED_VECTORS = 256

_BUCKET = ["space", "cell"]
_IS_USABLE = "forall(vector, x -> coalesce(abs(x) < DOUBLE('inf'), false)) AND exists(vector, x -> x != 0)"
_DIGEST = (
    "IF(space IS NULL, NULL, array(xxhash64(space, vector), xxhash64(~space, vector)))"
)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    within: str | None = None,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    seed: int = 0,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold`` and find connected components.

    A pair exactly at the threshold is found with probability ``recall`` at any table size, and closer pairs with
    higher probability. Vectors are compared only if they have the same dimension and, if set, ``within`` column value.
    Returns one row per input row: the ID, ``n_links`` (links to other rows), ``component_id`` (the smallest ID in the
    component) and ``kept`` (whether that is the row's own ID). Other columns are ignored. A vector that is null, empty
    or zero, or has a null or non-finite element or a null ``within`` value, has no links. Duplicate rows link to each
    other and get the same result, and null IDs sort last. Empty input gives an empty result.
    """
    group = lit(0) if within is None else column(within)
    # Keep float32 vectors in single precision until a task computes with them, halving the shuffle size.
    is_float32 = embeddings.select(column(vector)).dtypes[0][1] == "array<float>"
    rows = (
        embeddings.select(
            column(vec_id),
            group,
            column(vector).cast("array<float>" if is_float32 else "array<double>"),
        )
        .toDF("id", "group", "vector")
        .withColumn(
            "space",
            expr(
                f"IF(group IS NOT NULL AND {_IS_USABLE}, xxhash64(group, size(vector)), NULL)"
            ),
        )
        .withColumn("digest", expr(_DIGEST))
    )
    nodes = with_unique_row_ids(
        rows.where("space IS NOT NULL")
        .groupBy("space", "digest")
        .agg(
            expr("min(id) AS first_id"),
            expr("count(*) AS copies"),
            expr("first(vector) AS vector"),
        ),
        "node",
    )
    link_stats = materialize(
        _find_links(nodes, _plan_hash_tables(nodes, threshold, recall, seed))
    )
    edges = (
        link_stats.where("node != root")
        .selectExpr("node AS source", "root AS target")
        .distinct()
    )
    leaders = group_representatives(nodes, edges)
    node_results = (
        nodes.join(
            link_stats.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr("digest", "first_id", "copies - 1 + coalesce(links, 0) AS links")
        .join(leaders, "digest", "left")
    )
    component = expr("IF(digest IS NULL, id, coalesce(leader.first_id, first_id))")
    return skew_safe_join(
        rows.select("id", "digest"), node_results, ["digest"], unique_right=True
    ).select(
        column("id").alias(vec_id),
        expr("coalesce(links, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(column("id")).alias("kept"),
    )


def _plan_hash_tables(
    nodes: DataFrame, threshold: float, recall: float, seed: int
) -> HashTables:
    """Tune the LSH tables for the largest ``space``, sampling its vectors in case they share a common direction."""
    largest = nodes.groupBy("space").count().orderBy(desc("count"), "space").first()
    if largest is None:
        return HashTables.plan(0, threshold, recall, seed)
    sample = (
        nodes.where(col("space") == largest.space)
        .orderBy("digest")
        .select("vector")
        .head(SAMPLED_VECTORS)
    )
    distances = unlinked_distance_quantiles(
        np.array([row.vector for row in sample]), threshold
    )
    return HashTables.plan(largest["count"], threshold, recall, seed, distances)


def _find_links(nodes: DataFrame, tables: HashTables) -> DataFrame:
    """Return rows with a ``node``, a partial count of its ``links``, and a ``root`` it is connected to."""
    hashes = make_batched_udf(tables.locate, "cells array<bigint>, signature binary")(
        "vector"
    )
    hashed = materialize(
        nodes.select("node", "space", hashes.alias("place")).select(
            "node", "space", "place.*"
        )
    )
    vectors = nodes.select("node", "copies", "vector")
    cores = materialize(_find_core_links(hashed, vectors, tables.threshold))
    candidates = skew_safe_join(
        _shortlists(hashed, cores, tables),
        vectors,
        ["node"],
        "inner",
        unique_right=True,
    )
    return map_groups(
        candidates,
        SHORTLIST_KEYS,
        tables.compare,
        "node bigint, links bigint, root bigint",
    ).union(cores)


def _shortlists(hashed: DataFrame, cores: DataFrame, tables: HashTables) -> DataFrame:
    """Return the members of each distinct candidate set as a separate tile, with the ``tables`` that produced it."""
    members = attach(hashed, cores.select("node", "root"), ["node"]).selectExpr(
        "space",
        "node",
        "coalesce(root, node) AS clique",
        "signature",
        "posexplode(cells) AS (table, cell)",
    )
    tiles = deal_into_tiles(members, _BUCKET, VECTORS_PER_BLOCK)
    schema = ", ".join(f"{name} bigint" for name in SHORTLIST_COLUMNS)
    candidates = map_groups(tiles, [*_BUCKET, *TILE_KEYS], tables.shortlist, schema)
    deduplicated = candidates.groupBy(candidates.drop("table").columns).agg(
        collect_list("table").alias("tables")
    )
    return materialize(deduplicated).withColumn("low_block", lit(0))


def _find_core_links(
    hashed: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Link the vectors within half the threshold angle of the centroid of their largest oversized bucket."""
    node_buckets = hashed.selectExpr("node", "space", "explode(cells) AS cell")
    oversized_buckets = (
        node_buckets.groupBy(*_BUCKET).count().where(f"count > {VECTORS_PER_BLOCK}")
    )
    assignments = attach(node_buckets, oversized_buckets, _BUCKET, "inner").groupBy(
        "node"
    )
    assignments = assignments.agg(
        expr("xxhash64(max(struct(count, space, cell))) AS home")
    )
    unit_vector = let(
        "transform(vector, x -> x / norm)",
        largest="DOUBLE(array_max(transform(vector, x -> abs(x))))",
        norm="largest * sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x / largest, 2)))",
    )
    members = attach(vectors, assignments, ["node"], "inner").selectExpr(
        "home", "node", "copies", f"{unit_vector} AS unit"
    )
    members = materialize(members)
    centroids = (
        members.selectExpr("home", "posexplode(unit) AS (axis, x)")
        .groupBy("home", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("home")
        .agg(
            expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
            expr("sqrt(sum(x * x)) AS norm"),
        )
    )
    half_angle_cosine = number(math.sqrt((1 + threshold) / 2) + 1e-9)
    dot_product = "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    with_centroids = attach(members, centroids, ["home"], "inner", "8 * size(centre)")
    core = with_centroids.where(f"{dot_product} > {half_angle_cosine} * norm")
    core = materialize(core.select("home", "node", "copies"))
    totals = core.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return attach(core, totals, ["home"], "inner").selectExpr(
        "node", "total - copies AS links", "root"
    )
