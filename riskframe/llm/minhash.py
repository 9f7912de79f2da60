"""Near-duplicate detection using bottom-k MinHash sketches, with exact verification on full shingle sets.

1. Identical texts are deduplicated into one node. Nodes whose sketches share too few values with the corpus are
   pruned, so full shingle sets are built and shuffled only for the remaining candidates.
2. Sketch values form an inverted index. Within each posting list, a pair's similarity is estimated from the sketch
   of its union, and the pairs that pass are verified exactly.
3. A value that appears in many sketches is common. Texts are matched on their rare values, and only those with
   enough common values to be near-duplicates on those alone enter the long posting lists. There they are first
   compared only with the most typical member (the hub), which connects a large cluster in linear time.
4. The remaining pairs, from different clusters in a long posting list, are then compared exhaustively. The shingles
   that a cluster shares with other clusters give an exact upper bound on its similarity to them, which prunes texts
   that merely quote a common passage.
5. Where that would still compare many clusters with each other, as with templated texts, exact prefix filtering
   splits the long lists by each text's rarest shingles. Only clusters left unresolved are compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from riskframe.functions.expressions import column, aliased_columns
from riskframe.llm.components import connected_components, group_representatives
from riskframe.llm.frames import attach, pack, text_digest, unpack
from riskframe.llm.prefixes import shortlist
from riskframe.llm.shingles import TileComparator, SimilarityConfig
from riskframe.llm.texts import make_batched_udf
from riskframe.llm.tiles import TILE_KEYS, deal_into_tiles, map_groups
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.ordering import with_unique_row_ids
from riskframe.runtime import materialize

LONG_LIST = 32
HUBS_PER_TEXT = 3
TEXTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**20
# Splitting a posting list shuffles all its texts' shingles and takes dozens of stages, so skip it for a few blocks.
MAX_UNSPLIT_BLOCKS = 4

# Several rows share a text's minimum id if the first and last rows with that id differ.
_IS_TIED = "min_by(serial, struct(isnull(id), id, serial)) != min_by(serial, struct(isnull(id), id, -serial))"


def near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (whether the row has that id). Other columns are ignored. A null or blank text has no shingles and forms
    its own cluster. Ids only label the clusters: duplicate rows each get the same result, and null ids sort last.
    Very long texts are shingled without truncation. Empty input returns an empty result.
    """
    distinct_texts, representatives = _group_texts(docs, resemblance, text, doc_id)
    doc_digests = materialize(
        docs.select(column(doc_id).alias("id"), text_digest(text).alias("digest"))
    )
    assignments = distinct_texts.select("digest", "size", "first_id").join(
        representatives, "digest", "left"
    )
    component_id = expr("IF(size = 0, id, coalesce(leader.first_id, first_id))")
    return skew_safe_join(
        doc_digests, assignments, ["digest"], unique_right=True
    ).select(
        column("id").alias(doc_id),
        column("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(column("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`near_duplicates` cluster.

    The row with the smallest id is kept, with ties between duplicate rows broken arbitrarily. All null and blank
    texts are kept. Empty input returns an empty result.
    """
    distinct_texts, representatives = _group_texts(docs, resemblance, text, doc_id)
    duplicates = materialize(
        distinct_texts.select("digest", "size", "copies", "first_id", "is_tied")
        .join(representatives, "digest", "left")
        .where("size > 0 AND (copies > 1 OR leader.digest != digest)")
        .selectExpr(
            "digest",
            "first_id",
            "is_tied",
            "coalesce(leader.digest = digest, true) AS leads",
        )
    )
    packed = pack(docs, id=column(doc_id), digest=text_digest(text))
    id_bytes = "nvl(octet_length(STRING(first_id)), 0)"
    flagged = attach(packed, duplicates, ["digest"], "left", id_bytes, sparse=True)
    untied_rows = flagged.where(
        "leads IS NULL OR leads AND id <=> first_id AND NOT is_tied"
    ).select("row")
    # Only rows with the same id and text need a shuffle to break the tie.
    tied_rows = attach(
        packed,
        duplicates.where("leads AND is_tied"),
        ["digest"],
        "inner",
        id_bytes,
        sparse=True,
    )
    deduplicated_ties = (
        tied_rows.where("id <=> first_id")
        .groupBy("digest")
        .agg(first("row").alias("row"))
    )
    return unpack(untied_rows.union(deduplicated_ties.select("row")))


def _group_texts(
    docs: DataFrame, resemblance: SimilarityConfig, text: str, doc_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and the cluster representatives of those that have near-duplicates."""
    text_col = column(text).cast("string")
    sketch_col = make_batched_udf(
        resemblance.sketches, "size bigint, sketch array<bigint>"
    )(text_col)
    distinct_texts = with_unique_row_ids(
        docs.select(
            column(doc_id).alias("id"),
            text_digest(text).alias("digest"),
            sketch_col.alias("sketched"),
        )
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("digest")
        .agg(
            *aliased_columns(
                {
                    "first_id": "min(id)",
                    "copies": "count(*)",
                    "is_tied": _IS_TIED,
                    "sketched": "first(sketched)",
                }
            )
        )
        .select("digest", "first_id", "copies", "is_tied", "sketched.*"),
        "node",
    )
    candidates = (
        distinct_texts.where("size > 0")
        .selectExpr("digest", "node", "size(sketch) AS retained")
        .join(
            _count_unshared_values(
                distinct_texts.selectExpr("node", "explode(sketch) AS value"), "node"
            ),
            "node",
            "left",
        )
        .where(
            _could_link("(retained - coalesce(unshared, 0))", "retained", resemblance)
        )
        .select("digest", "node")
    )
    doc_texts = docs.select(text_digest(text).alias("digest"), text_col.alias("text"))
    sets = materialize(
        attach(doc_texts, candidates, ["digest"], "inner", sparse=True)
        .groupBy("node")
        .agg(first("text").alias("text"))
        .select(
            "node",
            make_batched_udf(resemblance.shingle_sets, "array<bigint>")("text").alias(
                "shingles"
            ),
        )
    )
    return distinct_texts, group_representatives(
        distinct_texts, _find_links(sets, resemblance)
    )


def _count_unshared_values(key_values: DataFrame, key: str) -> DataFrame:
    """Count the values unique to each key, omitting keys with none. Expects distinct (key, ``value``) rows."""
    value_counts = key_values.groupBy("value").agg(
        F.min(key).alias(key), F.count("*").alias("holders")
    )
    return (
        value_counts.where("holders = 1")
        .groupBy(key)
        .agg(F.count("*").alias("unshared"))
    )


def _find_links(sets: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    sketches = _with_shared_values(sets, resemblance)
    long_list_nodes = sketches.where(
        _could_link("size(common)", "size(sketch)", resemblance)
    )
    # Each skipped common value could be one that a pair shares, so index one extra rare value to compensate.
    rare_values = f"slice(rare, 1, {resemblance.indexed_values} + size(common))"
    hub_values, common_values = (
        f"slice(common, 1, {count})"
        for count in (HUBS_PER_TEXT, resemblance.indexed_values)
    )
    singleton_cols = {"clique": col("node"), "shareable": col("size")}
    hubs = long_list_nodes.selectExpr("*", f"explode({hub_values}) AS value").groupBy(
        "value"
    )
    hubs = hubs.agg(expr("max(struct(typicality, node)).node AS hub"))
    # Put all non-hub nodes in one clique so that they are compared only with the hub.
    hub_postings = attach(
        _build_postings(long_list_nodes.withColumns(singleton_cols), hub_values),
        hubs,
        ["value"],
    )
    hub_postings = hub_postings.withColumn(
        "clique", expr("IF(node = hub, node, -1)")
    ).drop("hub")
    rare_postings = _build_postings(sketches.withColumns(singleton_cols), rare_values)
    components = connected_components(
        _compare(rare_postings.unionByName(hub_postings), sets, resemblance)
    )
    edges = components.selectExpr("node AS source", "component AS target")
    if long_list_nodes.isEmpty():
        return edges
    clustered = long_list_nodes.join(components, "node", "left").withColumn(
        "clique", coalesce("component", "node")
    )
    members = materialize(
        attach(sets, clustered.select("node", "clique"), ["node"], "inner", sparse=True)
    )
    postings = _unresolved_postings(
        _unresolved_texts(clustered, members, resemblance),
        common_values,
        members,
        resemblance,
    )
    return edges.union(_compare(postings, members.drop("clique"), resemblance))


def _with_shared_values(sets: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each node's ``size``, ``sketch``, and the ``rare`` and ``common`` values it shares with other nodes.

    ``typicality`` is the total length of the posting lists of those shared values.
    """
    sketch_sql = f"slice(shingles, 1, {resemblance.sketch_size}) AS sketch"
    sketches = materialize(
        sets.selectExpr("node", "BIGINT(size(shingles)) AS size", sketch_sql)
    )
    node_values = sketches.selectExpr("node", "explode(sketch) AS value")
    shared_values = attach(
        node_values,
        node_values.groupBy("value").count().where("count > 1"),
        ["value"],
        "inner",
    )
    aggregations = {
        "rare": f"sort_array(collect_list(IF(count <= {LONG_LIST}, value, NULL)))",
        "common": f"sort_array(collect_list(IF(count > {LONG_LIST}, value, NULL)))",
        "typicality": "sum(count)",
    }
    return materialize(
        sketches.join(
            shared_values.groupBy("node").agg(*aliased_columns(aggregations)), "node"
        )
    )


def _could_link(
    shared_count: str, sketch_size: str, resemblance: SimilarityConfig
) -> str:
    """Build a SQL predicate for whether a sketch shares enough values to be a near-duplicate candidate."""
    numerator, denominator = resemblance.fraction
    return f"{shared_count} >= {resemblance.least_overlap} OR {shared_count} * {denominator} >= {sketch_size} * {numerator}"


def _build_postings(nodes: DataFrame, values: str) -> DataFrame:
    """Build one posting per node and indexed ``value``, with the node's preceding indexed values in ``earlier``."""
    exploded = nodes.selectExpr("*", f"{values} AS listed").selectExpr(
        "*", "posexplode(listed) AS (place, value)"
    )
    earlier_sql = "slice(listed, 1, place) AS earlier"
    return exploded.selectExpr(
        "value", "node", "size", "sketch", "clique", "shareable", earlier_sql
    )


def _unresolved_texts(
    clustered: DataFrame, members: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep texts whose cluster shares enough shingles with other clusters, with the overlap bound as ``shareable``."""
    clique_shingles = members.selectExpr(
        "clique", "explode(shingles) AS value"
    ).distinct()
    totals = (
        clique_shingles.groupBy("clique")
        .count()
        .join(_count_unshared_values(clique_shingles, "clique"), "clique", "left")
    )
    with_bounds = attach(clustered, totals, ["clique"])
    with_bounds = with_bounds.withColumn(
        "shareable", expr("least(size, count - coalesce(unshared, 0))")
    )
    numerator, denominator = resemblance.fraction
    return materialize(
        with_bounds.where(f"shareable * {denominator} >= size * {numerator}")
    )


def _unresolved_postings(
    unresolved: DataFrame,
    values: str,
    members: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Build postings for unresolved texts, splitting lists with too many texts outside their largest clique."""
    postings = _build_postings(unresolved, values)
    posting_counts = postings.groupBy("value", "clique").count()
    outside_counts = posting_counts.groupBy("value").agg(
        expr("sum(count) - max(count) AS outside")
    )
    oversized_lists = materialize(
        outside_counts.where(f"outside > {MAX_UNSPLIT_BLOCKS * TEXTS_PER_BLOCK}")
    )
    if oversized_lists.isEmpty():
        return postings
    affected_cliques = (
        attach(posting_counts, oversized_lists, ["value"], "inner")
        .select("clique")
        .distinct()
    )
    affected_nodes = attach(unresolved, affected_cliques, ["clique"], "inner").select(
        "node"
    )
    prefix_entries, resolved = shortlist(
        attach(members, affected_nodes, ["node"], "inner", sparse=True),
        resemblance.fraction,
    )
    split_postings = prefix_entries.join(
        unresolved.select("node", "size", "sketch", "clique"), "node"
    )
    # Resolved cliques are compared with each other in the split lists, so treat them as one clique in the long lists.
    merged_cliques = resolved.withColumn("merged", lit(-1))
    unresolved_values = (
        attach(posting_counts, merged_cliques, ["clique"])
        .where("merged IS NULL")
        .select("value")
        .distinct()
    )
    unsplit_postings = attach(
        attach(postings, unresolved_values, ["value"], "inner"),
        merged_cliques,
        ["clique"],
    )
    unsplit_postings = unsplit_postings.withColumn(
        "clique", coalesce("merged", "clique")
    ).drop("merged")
    return unsplit_postings.unionByName(
        split_postings.withColumn("earlier", array().cast("array<bigint>"))
    )


def _compare(
    postings: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return edges between near-duplicates that share a posting list but belong to different cliques."""
    comparator = TileComparator(resemblance)
    keys = ["value", *TILE_KEYS]
    weight = f"greatest(1, size DIV {SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK})"
    tiles = deal_into_tiles(postings, ["value"], TEXTS_PER_BLOCK, weight)
    schema = (
        ", ".join(f"{name} bigint" for name in [*keys, "node"])
        + ", partners array<bigint>"
    )
    candidates = materialize(map_groups(tiles, keys, comparator.propose, schema))
    with_sets = skew_safe_join(candidates, sets, ["node"], "inner", unique_right=True)
    return map_groups(
        with_sets, keys, comparator.confirm, "source bigint, target bigint"
    )
