"""Spearman's correlation, computed as Pearson's correlation of average ranks within pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from riskframe.functions.columns import keep, project, stack_finite_values
from riskframe.functions.expressions import (
    array_of,
    finite_number,
    aliased_columns,
    choose_by_index,
)
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.ordering import (
    PartitionedOrdering,
    compute_cumulative_counts,
    with_unique_row_ids,
)
from riskframe.operators.selection.pairs import PairMatrices, explode_column_pairs
from riskframe.operators.selection.pearson import correlate_points, pearson
from riskframe.runtime import materialize, spread


def spearman(df: DataFrame, columns: Sequence[str]) -> PairMatrices:
    """Correlate all columns with a single sort of their distinct values instead of one sort per pair.

    Each value is ranked among all rows and, for each column with missing values, among the rows where it is present.
    """
    n_columns = len(columns)
    n_rows, *finite_counts = df.selectExpr(
        "count(1)", *(f"count({finite_number(name)})" for name in columns)
    ).first()
    indexed_df = with_unique_row_ids(spread(keep(df, columns), n_rows), "_row")
    incomplete_indices = [
        index for index, count in enumerate(finite_counts) if count < n_rows
    ]
    subset_filters = {"_all": "true"} | {
        f"_with{index}": f"isnotnull({finite_number(columns[index])})"
        for index in incomplete_indices
    }
    ranked_df = _rank_rows(
        project(indexed_df, subset_filters),
        columns,
        list(subset_filters),
        sum(finite_counts),
    )
    if not incomplete_indices:
        wide_ranks_df = ranked_df.selectExpr(
            *(f"entries[{index}].ranks[0] AS rank{index}" for index in range(n_columns))
        )
        return pearson(materialize(wide_ranks_df), wide_ranks_df.columns)
    subset_indices = [
        str(incomplete_indices.index(index) + 1 if index in incomplete_indices else 0)
        for index in range(n_columns)
    ]
    rank_map_df = ranked_df.selectExpr("map_from_entries(entries) AS ranks")
    points_df = explode_column_pairs(
        rank_map_df, combinations(range(n_columns), 2)
    ).selectExpr(
        "a",
        "b",
        f"ranks[a][{choose_by_index(subset_indices, 'b')}] AS x",
        f"ranks[b][{choose_by_index(subset_indices, 'a')}] AS y",
    )
    return PairMatrices.empty(n_columns).filled_from(correlate_points(points_df))


def _rank_rows(
    indexed_df: DataFrame,
    columns: Sequence[str],
    subset_flags: Sequence[str],
    n_values: int,
) -> DataFrame:
    """Return ``entries`` for each row, holding each value's ``column_index`` and its ``ranks`` in every row subset."""
    unpivoted_df = stack_finite_values(indexed_df, columns, ["_row", *subset_flags])
    ordering = PartitionedOrdering.sample(
        unpivoted_df, ["value"], ["column_index"], n_values
    )
    counts_df = compute_cumulative_counts(
        ordering, unpivoted_df, "value", {name: name for name in subset_flags}
    )
    join_keys = ["column_index", "value"]
    ranks_sql = array_of(f"{name}_running - ({name} - 1) / 2" for name in subset_flags)
    rank_lookup_df = counts_df.selectExpr(*join_keys, f"{ranks_sql} AS ranks")
    # Every row matches, but a left join stops Spark from broadcasting the unpivoted side, whose size it underestimates.
    ranked_df = skew_safe_join(
        unpivoted_df.drop(*subset_flags),
        rank_lookup_df,
        join_keys,
        "left",
        unique_right=True,
    )
    return ranked_df.groupBy("_row").agg(
        *aliased_columns(
            {"entries": "sort_array(collect_list(struct(column_index, ranks)))"}
        )
    )
