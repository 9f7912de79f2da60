"""Lag, lead and forward fill across the partitions of a :class:`PartitionedOrdering`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    lag,
    last,
    reverse,
    row_number,
)

from riskframe.functions.columns import project
from riskframe.functions.expressions import column, quoted
from riskframe.operators.ordering import PartitionedOrdering


def shifted_column_name(name: str, offset: int) -> str:
    """Return the output column name for ``name`` shifted by ``offset`` rows."""
    return f"{name}_back{offset}" if offset >= 0 else f"{name}_ahead{-offset}"


def with_shifted_columns(
    ordering: PartitionedOrdering,
    partitioned_df: DataFrame,
    columns: Sequence[str],
    offsets: Sequence[int],
    forward_fill: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lag (positive offset) or lead (negative offset) columns, named by :func:`shifted_column_name`.

    ``forward_fill`` maps new column names to the source columns to forward fill with the last
    non-null value. These new columns are also shifted.
    """
    forward_fill = forward_fill or {}
    names = [*columns, *forward_fill]
    carry_columns = {
        name: f"_carry{index}"
        for index, name in enumerate(names)
        if name in forward_fill
    }
    partition_window = ordering.within_slice
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed_df = partitioned_df.withColumns(
        {
            **{
                name: last(column(source), True).over(running_window)
                for name, source in forward_fill.items()
            },
            "_rows_before": row_number().over(partition_window) - 1,
            "_rows_after": count("*").over(ordering.whole_slice)
            - row_number().over(partition_window),
        }
    )
    lag_exprs = {}
    output_exprs = {
        name: f"coalesce({quoted(name)}, {carry_columns[name]})"
        for name in forward_fill
    }
    for offset in offsets:
        available_rows, context_column = (
            ("_rows_before", "_before") if offset >= 0 else ("_rows_after", "_after")
        )
        for index, name in enumerate(names):
            output = shifted_column_name(name, offset)
            lag_exprs[output] = lag(column(name), offset).over(partition_window)
            local_expr = (
                f"coalesce({quoted(output)}, {carry_columns[name]})"
                if name in carry_columns
                else quoted(output)
            )
            context_expr = f"get({context_column}, INT({abs(offset) - 1} - {available_rows})).v{index}"
            output_exprs[output] = (
                f"IF({available_rows} >= {abs(offset)}, {local_expr}, {context_expr})"
            )
    if not ordering.boundaries:
        return indexed_df.withColumns(lag_exprs).drop("_rows_before", "_rows_after")
    context_df = _build_partition_context(
        ordering, indexed_df, names, carry_columns, max(1, *map(abs, offsets))
    )
    return project(
        ordering.attach(indexed_df.withColumns(lag_exprs), context_df),
        output_exprs,
        drop=[
            "_rows_before",
            "_rows_after",
            "_before",
            "_after",
            *carry_columns.values(),
        ],
    )


def _build_partition_context(
    ordering: PartitionedOrdering,
    df: DataFrame,
    names: Sequence[str],
    carry_columns: Mapping[str, str],
    max_offset: int,
) -> DataFrame:
    """Return each partition's neighbouring rows and the forward-fill values from earlier partitions.

    Includes up to ``max_offset`` rows on either side, nearest first.
    """
    value_fields = ", ".join(
        f"'v{index}', {quoted(name)}" for index, name in enumerate(names)
    )

    def build_boundary_expr(distance_column: str) -> str:
        row_struct = f"named_struct('depth', {distance_column}, {value_fields})"
        return f"sort_array(collect_list(IF({distance_column} < {max_offset}, {row_struct}, NULL)))"

    boundary_df = ordering.summarize(
        df.where(f"least(_rows_before, _rows_after) < {max_offset}"),
        {
            "_head": build_boundary_expr("_rows_before"),
            "_tail": build_boundary_expr("_rows_after"),
        },
    )
    cross_partition_window = ordering.across_slices
    preceding_window = cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = boundary_df.withColumns(
        {
            output: last(expr(f"_tail[0].v{names.index(name)}"), True).over(
                preceding_window
            )
            for name, output in carry_columns.items()
        }
    )
    filled_fields = ", ".join(
        f"'v{index}', coalesce(entry.v{index}, {carry_columns.get(name, 'NULL')})"
        for index, name in enumerate(names)
    )
    filled_df = project(
        carry_df,
        {
            side: f"transform({side}, entry -> named_struct({filled_fields}))"
            for side in ("_head", "_tail")
        },
    )
    tails = reverse(
        collect_list("_tail").over(cross_partition_window.rowsBetween(-max_offset, -1))
    )
    heads = collect_list("_head").over(
        cross_partition_window.rowsBetween(1, max_offset)
    )
    return filled_df.withColumns(
        {
            "_before": F.slice(flatten(tails), 1, max_offset),
            "_after": F.slice(flatten(heads), 1, max_offset),
        }
    ).drop("_head", "_tail")
