"""Missing value imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import categorical_columns, numeric_columns, project
from riskframe.functions.expressions import (
    finite_number,
    aliased_columns,
    number,
    quoted,
    text,
)
from riskframe.operators.cleaning.known_values import KnownTable, Table
from riskframe.operators.statistics import column_moments
from riskframe.operators.vocabulary import UNKNOWN, category_counts

STRATEGIES = ("mean", "median", "most_frequent", "constant")


@dataclass(frozen=True)
class Imputation:
    """The fill value for each column, or ``None`` if the column had no valid values to fit on."""

    numbers: Mapping[str, float | None] = field(default_factory=dict)
    categories: Mapping[str, str] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill missing values. Numeric columns are cast to double."""
        fill_exprs = {
            name: f"coalesce({finite_number(name)}, {number(value)})"
            for name, value in self.numbers.items()
        }
        for name, value in self.categories.items():
            fill_exprs[name] = f"coalesce({quoted(name)}, {text(value)})"
        return project(df, fill_exprs)


def fit_imputation(
    table: Table, strategy: str = "median", columns: Sequence[str] | None = None
) -> Imputation:
    """Compute fill values using the given strategy.

    ``mean`` and ``median`` fill numeric columns only. ``most_frequent`` fills categorical columns only,
    breaking ties by ascending code-point order. ``constant`` fills numeric columns with 0 and
    categorical columns with "Unknown".
    """
    require_choice(strategy, STRATEGIES, "imputation strategy")
    table = KnownTable.of(table)
    numeric_cols = numeric_columns(table.df, columns)
    categorical_cols = categorical_columns(table.df, columns)
    if strategy == "constant":
        return Imputation(
            dict.fromkeys(numeric_cols, 0.0), dict.fromkeys(categorical_cols, UNKNOWN)
        )
    if strategy == "most_frequent":
        return Imputation(categories=_most_frequent(table.df, categorical_cols))
    if strategy == "mean":
        fill_values = {
            name: moments.mean
            for name, moments in column_moments(table.df, numeric_cols).items()
        }
    else:
        fill_values = table.medians(numeric_cols)
    return Imputation({name: fill_values.get(name) for name in numeric_cols})


def _most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    counts_df = category_counts(df, columns).where("category IS NOT NULL")
    modes_df = counts_df.groupBy("column_index").agg(
        *aliased_columns({"winner": "min(struct(-count, category)).category"})
    )
    return {columns[index]: mode for index, mode in sorted(modes_df.collect())}
