"""Exact prefix filtering for heavily templated texts that sketches cannot distinguish.

Shingles that occur in the same set of texts form a *bundle*: the boilerplate of a form letter is one, and each
filled-in field is another. With each text's bundles sorted by ascending document frequency, two near-duplicates can
skip only a few shingles before their first common bundle, their second, and so on. A text is therefore indexed under
every bundle that could be the first match, and long posting lists are split by the next bundle, so each list is keyed
by a *path* of bundles. The prefix and position bounds follow Xiao, Wang, Lin and Yu (2008), and the parity bound
follows Sandes, Teodoro and Melo (2020).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.expressions import aliased_columns
from riskframe.llm.frames import attach
from riskframe.runtime import materialize

# These limits only control which cliques are resolved here. The rest fall back to the caller's full comparison.
SHORT_LIST = 128
MAX_DEPTH = 5
MAX_PATHS = 160

PARITY_WORDS = 8

_HAS_MULTIPLE_CLIQUES = "min(clique) < max(clique)"


def shortlist(
    sets: DataFrame, fraction: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Index texts (``node``, ``clique``, ``shingles``) into posting lists of at most ``SHORT_LIST`` members.

    Returns the list entries (list key ``value``, ``node`` and ``shareable`` shingle count) and each resolved
    ``clique``. Two texts from different resolved cliques with Jaccard similarity of at least ``fraction`` share a list
    in which both entries' ``shareable`` counts cover their overlap. A clique is unresolved if any of its texts needs
    more than ``MAX_PATHS`` paths of the same length, or is still in a long list after ``MAX_DEPTH`` bundles.
    """
    node_shingles = sets.selectExpr(
        "node",
        "clique",
        "BIGINT(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    bundles = materialize(_shared_shingle_bundles(node_shingles))
    paths = sets.selectExpr(
        "node", "0L AS value", "0 AS last_place", "0L AS matched", "0L AS smallest"
    )
    entries, unresolved = [], []
    for _ in range(MAX_DEPTH):
        extended_paths = _extend_paths(paths, bundles, fraction)
        over_limit_nodes = materialize(
            extended_paths.groupBy("node", "clique")
            .count()
            .where(f"count > {MAX_PATHS}")
        )
        postings = materialize(
            _filter_cross_clique_paths(
                extended_paths.join(over_limit_nodes, "node", "left_anti"), fraction
            )
        )
        paths = postings.where(f"members > {SHORT_LIST}")
        entries.append(
            postings.where(f"members <= {SHORT_LIST}").select(
                "value", "node", "shareable"
            )
        )
        # If a path alone meets the threshold, a matching pair may share no further bundle to split on.
        unresolved += [
            over_limit_nodes.select("clique"),
            paths.where(_is_enough("matched", fraction)).select("clique"),
        ]
        if paths.isEmpty():
            break
    unresolved = reduce(DataFrame.union, unresolved, paths.select("clique")).distinct()
    resolved = materialize(
        sets.select("clique").distinct().join(unresolved, "clique", "left_anti")
    )
    signatures = attach(
        _parity_signatures(node_shingles), resolved, ["clique"], "inner"
    )
    return (
        _filter_by_parity(
            reduce(DataFrame.union, entries).join(signatures, "node"), fraction
        ),
        resolved,
    )


def _shared_shingle_bundles(node_shingles: DataFrame) -> DataFrame:
    """Return the bundles each text shares with other cliques, up to the highest rank a path can reach.

    Each bundle has a representative ``shingle``, a ``weight`` (shingle count), a ``place`` (rank, starting at 1 for the
    rarest) and ``rest`` (the total weight of this and all later bundles).
    """
    shingle_aggs = {
        "holders": "count(*)",
        "fingerprint": "bit_xor(xxhash64(node))",
        "is_mixed": _HAS_MULTIPLE_CLIQUES,
    }
    bundles = (
        node_shingles.groupBy("shingle")
        .agg(*aliased_columns(shingle_aggs))
        .where("is_mixed")
        .groupBy("holders", "fingerprint")
        .agg(*aliased_columns({"shingle": "min(shingle)", "weight": "count(*)"}))
        .drop("fingerprint")
    )
    suffix_weight = "sum(weight) OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC) AS rest"
    rank = "row_number() OVER (PARTITION BY node ORDER BY holders, shingle) AS place"
    return (
        attach(node_shingles, bundles, ["shingle"], "inner")
        .selectExpr("node", "clique", "size", "shingle", "weight", suffix_weight, rank)
        .where(f"place <= {MAX_DEPTH * MAX_PATHS + 1}")
    )


def _is_enough(overlap: str, fraction: tuple[int, int]) -> str:
    """Return a SQL predicate for whether ``overlap`` shared shingles can meet the Jaccard threshold.

    One text has ``size`` shingles and the other has at least ``smallest``.
    """
    numerator, denominator = fraction
    return f"({overlap}) * {denominator} >= {numerator} * greatest(size, size + smallest - ({overlap}))"


def _extend_paths(
    paths: DataFrame, bundles: DataFrame, fraction: tuple[int, int]
) -> DataFrame:
    """Extend each path with every later bundle that leaves enough shingles to meet the threshold."""
    return (
        paths.select("node", "value", "last_place", "matched", "smallest")
        .join(bundles, "node")
        .where(f"place > last_place AND {_is_enough('matched + rest', fraction)}")
        .selectExpr(
            "node",
            "clique",
            "size",
            "xxhash64(value, shingle) AS value",
            "place AS last_place",
            "matched + rest AS shareable",
            "matched + weight AS matched",
        )
    )


def _filter_cross_clique_paths(
    paths: DataFrame, fraction: tuple[int, int]
) -> DataFrame:
    """Keep cross-clique paths that can meet the threshold, adding each list's ``members`` and ``smallest`` set size."""
    path_aggs = {
        "members": "count(*)",
        "smallest": "min(size)",
        "is_mixed": _HAS_MULTIPLE_CLIQUES,
    }
    cross_clique_stats = (
        paths.groupBy("value")
        .agg(*aliased_columns(path_aggs))
        .where("is_mixed")
        .drop("is_mixed")
    )
    return attach(paths, cross_clique_stats, ["value"], "inner").where(
        _is_enough("shareable", fraction)
    )


def _parity_signatures(node_shingles: DataFrame) -> DataFrame:
    """Build a parity bitmap for each text by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the number of shingles in which the texts differ.
    """
    word_index = f"pmod(shiftright(shingle, 6), {PARITY_WORDS})"
    bit_mask = "shiftleft(1L, INT(shingle & 63))"
    parity_aggs = {
        f"parity_{i}": f"bit_xor(IF({word_index} = {i}, {bit_mask}, 0L))"
        for i in range(PARITY_WORDS)
    }
    return node_shingles.groupBy("node", "clique", "size").agg(
        *aliased_columns(parity_aggs)
    )


def _filter_by_parity(entries: DataFrame, fraction: tuple[int, int]) -> DataFrame:
    """Keep entries whose posting list contains a text from another clique within the parity bound."""
    numerator, denominator = fraction
    distance = " + ".join(
        f"bit_count(own.parity_{i} ^ other.parity_{i})" for i in range(PARITY_WORDS)
    )
    within_bound = f"BIGINT({distance}) * {denominator + numerator} <= (own.size + other.size) * {denominator - numerator}"
    join_condition = expr(
        f"own.value = other.value AND own.clique != other.clique AND {within_bound}"
    )
    candidates = entries.alias("own").join(
        entries.alias("other").hint("merge"), join_condition, "left_semi"
    )
    return materialize(candidates.select("value", "node", "shareable"))
