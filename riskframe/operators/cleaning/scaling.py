"""Scaling and binarization of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import numeric_columns, project
from riskframe.functions.expressions import finite_number, number
from riskframe.operators.cleaning.known_values import KnownTable, Table
from riskframe.operators.statistics import column_moments

METHODS = ("standard", "minmax", "robust")
QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Scaling:
    """The fitted offset and scale of each column. A column that was empty at fit time has neither and becomes null."""

    scales: Mapping[str, Sequence[float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Subtract each column's offset and divide by its scale."""
        return project(
            df,
            {
                name: f"({finite_number(name)} - {number(offset)}) / {number(scale or 1)}"
                for name, (offset, scale) in self.scales.items()
            },
        )


def fit_scaling(
    table: Table, method: str = "standard", columns: Sequence[str] | None = None
) -> Scaling:
    """Fit each column's offset and scale. A scale of zero is treated as 1.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the minimum and range,
    and ``robust`` the median and interquartile range.
    """
    require_choice(method, METHODS, "scaling method")
    table = KnownTable.of(table)
    columns = numeric_columns(table.df, columns)
    scales: dict[str, list[float | None]] = {name: [None, None] for name in columns}
    if method == "robust":
        for name, (q1, median, q3) in table.quantiles(columns, QUARTILES).items():
            scales[name] = [median, q3 - q1]
    elif method == "minmax":
        for name, moments in column_moments(table.df, columns).items():
            scales[name] = [moments.minimum, moments.maximum - moments.minimum]
    else:
        for name, moments in column_moments(table.df, columns).items():
            scales[name] = [moments.mean, moments.deviation]
    return Scaling(scales)


def flag_name(column: str) -> str:
    """Return the name of a column's binary flag."""
    return f"{column}_binary"


@dataclass(frozen=True)
class Binarization:
    """The binarization threshold of each column."""

    thresholds: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``{column}_binary``: 1 for values strictly above the threshold, otherwise 0 (including for nulls)."""
        return project(
            df,
            {
                flag_name(
                    name
                ): f"IF({finite_number(name)} > {number(threshold)}, 1, 0)"
                for name, threshold in self.thresholds.items()
            },
        )


def fit_binarization(
    table: Table,
    columns: Sequence[str] | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> Binarization:
    """Fit each column's threshold, using the median unless one is provided. Empty columns get no flag."""
    overrides = {
        name.lower(): threshold for name, threshold in (thresholds or {}).items()
    }
    table = KnownTable.of(table)
    medians = table.medians(numeric_columns(table.df, columns))
    return Binarization(
        {name: overrides.get(name.lower(), median) for name, median in medians.items()}
    )
