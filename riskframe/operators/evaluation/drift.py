"""Measure drift from a baseline distribution with the population stability index (PSI).

Bin edges are the baseline's distinct exact quantiles, falling back to equal-width bins if there are fewer
than three. Bins are left-closed, and the last also includes its upper edge. Values outside all bins still
count towards the total, and are reported as ``out_of_range``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskframe.functions.columns import numeric_columns, project, stack_finite_values
from riskframe.functions.expressions import (
    array_of,
    column,
    finite_number,
    aliased_columns,
    number,
    choose_by_index,
    quoted,
    text,
)
from riskframe.operators.evaluation.bins import require_bins
from riskframe.operators.joins import LookupTable
from riskframe.operators.quantiles import column_quantiles, grouped_quantiles
from riskframe.runtime import create_local_dataframe

# Proportion substituted for empty bins to keep the logarithm finite.
EMPTY_BIN_PROPORTION = 0.0001

# Conventional PSI thresholds and the interpretations of values below, between and above them.
MODERATE_PSI = 0.1
SIGNIFICANT_PSI = 0.25
PSI_INTERPRETATIONS = (
    "No significant change",
    "Moderate change - requires investigation",
    "Significant change - immediate action required",
)


@dataclass(frozen=True, eq=False)
class Baseline:
    """A fixed reference distribution. ``table`` has one row per group, with bin ``edges`` and ``expected`` counts."""

    table: DataFrame
    groups: tuple[str, ...]
    bins: int

    @classmethod
    def learn(
        cls,
        expected_df: DataFrame,
        value_column: str,
        groups: Sequence[str] = (),
        bins: int = 10,
    ) -> Baseline:
        """Fit a baseline by binning each group's finite values."""
        quantiles_df = grouped_quantiles(
            expected_df, groups, value_column, _quantile_probabilities(bins)
        )
        return cls.from_quantiles(quantiles_df, expected_df, value_column, groups, bins)

    @classmethod
    def from_quantiles(
        cls,
        quantiles_df: DataFrame,
        expected_df: DataFrame,
        value_column: str,
        groups: Sequence[str],
        bins: int,
    ) -> Baseline:
        """Fit a baseline as in :meth:`learn`, using a precomputed ``quantiles`` array for each group."""
        lower = "quantiles[0]"
        upper = f"quantiles[{bins}]"
        equal_width_edges = array_of(
            [
                *(
                    f"{lower} + {step} * (({upper} - {lower}) / {bins})"
                    for step in range(bins)
                ),
                upper,
            ]
        )
        distinct_edges = "filter(quantiles, (edge, place) -> place = 0 OR edge > get(quantiles, place - 1))"
        edges_df = quantiles_df.selectExpr(
            *map(quoted, groups),
            f"IF(size({distinct_edges}) < 3, {equal_width_edges}, {distinct_edges}) AS edges",
        )
        counts_df = _count_in_bins(
            expected_df, value_column, LookupTable(edges_df, groups), (), bins
        )
        return cls(
            counts_df.selectExpr(*map(quoted, groups), "edges", "counts AS expected"),
            tuple(groups),
            bins,
        )

    def count(
        self, actual_df: DataFrame, value_column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count batch or streaming values per bin, grouped by the baseline's groups and the ``by`` columns.

        Pass the result to :func:`stability_index`. Groups without a baseline are excluded.
        """
        return _count_in_bins(
            actual_df, value_column, LookupTable(self.table, self.groups), by, self.bins
        )


def _quantile_probabilities(bins: int) -> list[Fraction]:
    require_bins(bins)
    return [Fraction(step, bins) for step in range(bins + 1)]


def _count_in_bins(
    df: DataFrame,
    value_column: str,
    edges_lookup: LookupTable,
    by: Sequence[str],
    bins: int,
) -> DataFrame:
    keys = [*edges_lookup.keys, *by]
    values_df = df.selectExpr(
        *map(quoted, keys), f"{finite_number(value_column)} AS _value"
    )
    bin_index = " + ".join(
        f"IF(_value >= get(edges, {index}), 1, 0)" for index in range(bins)
    )
    binned_df = project(
        edges_lookup.join(values_df.where("_value IS NOT NULL")),
        {
            "_bin": f"IF(_value > element_at(edges, -1), 0, least({bin_index}, size(edges) - 1))"
        },
    )
    count_exprs = {
        "actual_rows": "count(1)",
        "out_of_range": "count_if(_bin = 0)",
        "counts": array_of(f"count_if(_bin = {index + 1})" for index in range(bins)),
    }
    counts_df = (
        binned_df.groupBy(*map(column, keys))
        .agg(*aliased_columns(count_exprs))
        .where("actual_rows > 0")
    )
    return project(
        edges_lookup.join(counts_df), {"counts": "slice(counts, 1, size(edges) - 1)"}
    )


def _with_bin_shares(counts_df: DataFrame) -> DataFrame:
    def build_shares_sql(counts: str, total: str) -> str:
        return f"transform({counts}, n -> IF(n = 0, {number(EMPTY_BIN_PROPORTION)}, n / {total}))"

    totals_df = project(
        counts_df, {"expected_rows": "aggregate(expected, 0L, (total, n) -> total + n)"}
    )
    shares_df = project(
        totals_df,
        {
            "expected_shares": build_shares_sql("expected", "expected_rows"),
            "actual_shares": build_shares_sql("counts", "actual_rows"),
        },
    )
    terms_df = project(
        shares_df,
        {
            "terms": "zip_with(actual_shares, expected_shares, (a, e) -> (a - e) * ln(a / e))"
        },
    )
    psi_df = project(
        terms_df, {"psi": "aggregate(terms, 0D, (total, term) -> total + term)"}
    )
    severity_index = (
        f"INT(psi >= {number(MODERATE_PSI)}) + INT(psi >= {number(SIGNIFICANT_PSI)})"
    )
    return project(
        psi_df,
        {
            "interpretation": choose_by_index(
                map(text, PSI_INTERPRETATIONS), severity_index
            )
        },
    )


def stability_index(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``psi`` and its ``interpretation`` per ``keys`` from the output of :meth:`Baseline.count`."""
    return _with_bin_shares(counts_df).selectExpr(
        *map(quoted, keys),
        "expected_rows",
        "actual_rows",
        "size(edges) - 1 AS bin_count",
        "out_of_range",
        "psi",
        "interpretation",
    )


def stability_bins(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Break down :func:`stability_index` by ``bin`` to show where the distribution has drifted."""
    bins_df = _with_bin_shares(counts_df).selectExpr(
        "*", "posexplode(terms) AS (place, term)"
    )
    return bins_df.selectExpr(
        *map(quoted, keys),
        "place + 1 AS bin",
        "edges[place] AS min_value",
        "edges[place + 1] AS max_value",
        "expected[place] AS expected_count",
        "counts[place] AS actual_count",
        "expected_shares[place] AS expected_pct",
        "actual_shares[place] AS actual_pct",
        "term AS psi",
        "out_of_range",
        "psi AS total_psi",
        "interpretation",
    )


def column_drift(
    expected_df: DataFrame,
    actual_df: DataFrame,
    columns: Sequence[str] | None = None,
    bins: int = 10,
) -> DataFrame:
    """Compute the PSI of each numeric ``feature`` that has values in both DataFrames, without sorting."""
    columns = numeric_columns(actual_df, numeric_columns(expected_df, columns))
    quantiles_by_column = column_quantiles(
        expected_df, columns, _quantile_probabilities(bins)
    )
    quantiles_df = create_local_dataframe(
        expected_df.sparkSession,
        [
            (columns.index(name), entry.values)
            for name, entry in quantiles_by_column.items()
        ],
        "column_index int, quantiles array<double>",
    )
    groups = ["column_index"]
    baseline = Baseline.from_quantiles(
        quantiles_df, stack_finite_values(expected_df, columns), "value", groups, bins
    )
    counts_df = baseline.count(stack_finite_values(actual_df, columns), "value")
    return stability_index(
        project(
            counts_df, {"feature": f"STRING({choose_by_index(map(text, columns))})"}
        ),
        ["feature"],
    )
