"""Helpers for tables that hold a fixed, small number of bins per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.expressions import column, aliased_columns, quoted


def require_bins(bins: int) -> None:
    """Raise ``ValueError`` unless there is at least one bin."""
    if bins < 1:
        raise ValueError(f"At least one bin is needed, not {bins}")


def fill_missing_bins(
    counts_df: DataFrame,
    groups: Sequence[str],
    value_columns: Sequence[str],
    first_bin: int,
    last_bin: int,
) -> DataFrame:
    """Return one row per group and ``bin`` from ``first_bin`` to ``last_bin``, filling missing values with 0."""
    entry = f"struct(INT(bin), struct({', '.join(value_columns)}))"
    bin_map_df = counts_df.groupBy(*map(column, groups)).agg(
        *aliased_columns({"_bins": f"map_from_entries(collect_list({entry}))"})
    )
    all_bins_df = bin_map_df.where("size(_bins) > 0").selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin})) AS bin"
    )
    return all_bins_df.selectExpr(
        *map(quoted, groups),
        "bin",
        *(f"coalesce(_bins[bin].{name}, 0) AS {name}" for name in value_columns),
    )


def bin_window_sql(groups: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL window clause over all of a group's bins, or a cumulative one if ``order_by`` is given."""
    partition_by = ", ".join(map(quoted, groups)) or "isnotnull(bin)"
    return f"OVER (PARTITION BY {partition_by}{f' ORDER BY {order_by}' if order_by else ''})"
