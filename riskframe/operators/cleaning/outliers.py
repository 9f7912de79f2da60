"""Outlier detection and treatment by clipping values, dropping rows or setting values to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import (
    numeric_columns,
    project,
    require_columns,
    stack_finite_values,
    where_all,
)
from riskframe.functions.expressions import (
    finite_number,
    number,
    choose_by_index,
    quoted,
    text,
)
from riskframe.operators.cleaning.known_values import KnownTable, Table
from riskframe.operators.quantiles import column_quantiles
from riskframe.operators.statistics import column_moments

TREATMENTS = ("winsorize", "trim", "zscore")
DETECTORS = ("iqr", "zscore")

Z_LIMIT = 3.0
DEFAULT_LIMITS = (0.05, 0.95)


@dataclass(frozen=True)
class OutlierTreatment:
    """Inclusive bounds for each column and the method for treating values outside them."""

    method: str
    ranges: Mapping[str, Sequence[float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip outliers, drop their rows or set them to null. Nulls are never treated as outliers."""
        finite_df = project(df, {name: finite_number(name) for name in self.ranges})
        outlier_conditions, clip_exprs = {}, {}
        for name, bounds in self.ranges.items():
            value, (lower, upper) = quoted(name), map(number, bounds)
            outlier_conditions[name] = f"({value} < {lower} OR {value} > {upper})"
            clip_exprs[name] = (
                f"IF({value} < {lower}, {lower}, IF({value} > {upper}, {upper}, {value}))"
            )
        if self.method == "winsorize":
            return project(finite_df, clip_exprs)
        if self.method == "trim":
            return where_all(
                finite_df,
                (f"{cond} IS NOT TRUE" for cond in outlier_conditions.values()),
            )
        return project(
            finite_df,
            {
                name: f"IF({cond}, NULL, {quoted(name)})"
                for name, cond in outlier_conditions.items()
            },
        )


def fit_outlier_treatment(
    table: Table,
    method: str = "winsorize",
    columns: Sequence[str] | None = None,
    limits: Sequence[float] = DEFAULT_LIMITS,
) -> OutlierTreatment:
    """Fit each column's outlier bounds on the full table, so the result is independent of column order.

    ``winsorize`` clips to the quantiles at ``limits`` and ``trim`` drops the rows beyond them.
    ``zscore`` sets values more than three standard deviations from the mean to null.
    """
    require_choice(method, TREATMENTS, "outlier treatment")
    if len(limits) != 2 or limits[0] > limits[1]:
        raise ValueError(f"Limits must be a lower and an upper probability: {limits}")
    table = KnownTable.of(table)
    columns = numeric_columns(table.df, columns)
    if method == "zscore":
        ranges = {
            name: [
                moments.mean - Z_LIMIT * moments.deviation,
                moments.mean + Z_LIMIT * moments.deviation,
            ]
            for name, moments in column_moments(table.df, columns).items()
            if moments.deviation
        }
    else:
        ranges = table.quantiles(columns, limits)
    return OutlierTreatment(
        method, {name: ranges.get(name, [None, None]) for name in columns}
    )


def find_anomalies(
    df: DataFrame,
    id_columns: Sequence[str],
    method: str = "iqr",
    columns: Sequence[str] | None = None,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return one row per anomaly with the ID columns, ``column_name``, ``found_value`` and detection statistics.

    ``iqr`` reports values more than ``iqr_multiplier`` interquartile ranges beyond the quartiles, with
    ``lower_bound`` and ``upper_bound``. ``zscore`` reports values whose absolute ``z_score`` exceeds 3.
    """
    require_choice(method, DETECTORS, "anomaly detector")
    require_columns(df, id_columns)
    columns = numeric_columns(df, columns)
    if method == "iqr":
        stats = column_quantiles(df, columns, [0.25, 0.75])
        quartiles = [entry.values for entry in stats.values()]
        detection_exprs = {
            "lower_bound": choose_by_index(
                number(q1 - iqr_multiplier * (q3 - q1)) for q1, q3 in quartiles
            ),
            "upper_bound": choose_by_index(
                number(q3 + iqr_multiplier * (q3 - q1)) for q1, q3 in quartiles
            ),
        }
        anomaly_condition = "found_value < lower_bound OR found_value > upper_bound"
    else:
        stats = {
            name: moments
            for name, moments in column_moments(df, columns).items()
            if moments.deviation
        }
        mean = choose_by_index(number(moments.mean) for moments in stats.values())
        stddev = choose_by_index(
            number(moments.deviation) for moments in stats.values()
        )
        detection_exprs = {"z_score": f"(value - {mean}) / {stddev}"}
        anomaly_condition = f"abs(z_score) > {number(Z_LIMIT)}"
    unpivoted_df = stack_finite_values(df, list(stats), id_columns).selectExpr(
        *map(quoted, id_columns),
        f"STRING({choose_by_index(map(text, stats))}) AS column_name",
        "DOUBLE(value) AS found_value",
        *(
            f"DOUBLE({expression}) AS {name}"
            for name, expression in detection_exprs.items()
        ),
    )
    return unpivoted_df.where(anomaly_condition)
