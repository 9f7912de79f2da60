"""Named aggregates over groups of any size.

All aggregates ignore nulls and non-finite values. An empty sum is 0, and var and std are sample
statistics. Partial aggregation runs map-side before the shuffle, so a skewed group does not slow the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct, when

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import (
    floating_columns,
    has_columns,
    keep,
    require_columns,
    nullify_non_finite,
)
from riskframe.functions.expressions import column, quoted
from riskframe.operators.joins import null_safe_join
from riskframe.operators.quantiles import grouped_quantiles

Aggregate = str | Callable[[Column], Column]

DEFAULT_AGGREGATES = ("mean", "min", "max", "sum", "count")

_AGGREGATE_SQL_TEMPLATES = {
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "sum": "coalesce(sum({}), 0)",
    "count": "count({})",
    "size": "count(1)",
    "var": "var_samp({})",
    "std": "stddev_samp({})",
    "nunique": "count(DISTINCT {})",
}
_ORDERED_AGGREGATES = {"first": min_by, "last": max_by}


def aggregate_sql(function: str, column_name: str) -> str:
    """Return SQL that applies an order-independent aggregate to a column."""
    return _AGGREGATE_SQL_TEMPLATES[function].format(quoted(column_name))


def drop_null_keys(
    df: DataFrame, keys: Sequence[str], table_name: str = "The table"
) -> DataFrame:
    """Drop rows with a null in any key column; raise if a key column is missing."""
    require_columns(df, keys, table_name)
    return df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def aggregate_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    columns: Sequence[str] | Mapping[str, Aggregate | Sequence[Aggregate]],
    functions: Sequence[Aggregate] = DEFAULT_AGGREGATES,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per combination of non-null ``keys``, with columns named ``{column}_{function}``.

    ``columns`` either lists columns to aggregate with ``functions`` or maps each column to its own functions.
    A single function not wrapped in a list keeps the column's name. Missing columns are skipped. Supported
    functions are mean, min, max, sum, count, size, var, std, nunique, median (exact), first and last
    (by ``order_by``), or a callable that builds a Spark aggregate from a column.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg_specs = (
        columns if isinstance(columns, Mapping) else dict.fromkeys(columns, functions)
    )
    valid_df = drop_null_keys(nullify_non_finite(df, [*keys, *agg_specs]), keys)
    outputs = _name_outputs(
        {name: spec for name, spec in agg_specs.items() if has_columns(df, name)}
    )
    if not outputs:
        raise ValueError(
            f"The table has none of the columns to aggregate: {list(agg_specs)}"
        )
    median_columns = {
        output: name
        for output, (name, function) in outputs.items()
        if function == "median"
    }
    aggregates = [
        _build_aggregate(function, name, order_by).alias(output)
        for output, (name, function) in outputs.items()
        if output not in median_columns
    ]
    result_df = valid_df.groupBy(*map(column, keys)).agg(
        count("*").alias("_rows"), *aggregates
    )
    for output, name in median_columns.items():
        median_df = grouped_quantiles(valid_df, keys, name, [0.5])
        median_df = median_df.selectExpr(
            *map(quoted, keys), f"quantiles[0] AS {quoted(output)}"
        )
        result_df = null_safe_join(result_df, median_df, keys, "left")
    return keep(result_df, [*keys, *outputs])


def add_history_aggregates(
    df: DataFrame,
    histories: Mapping[str, DataFrame],
    key: str,
    functions: Sequence[Aggregate] = DEFAULT_AGGREGATES,
) -> DataFrame:
    """Add ``{history}_{column}_{function}`` for each history's floating-point columns; unmatched keys get nulls."""
    require_columns(df, [key])
    for name, history_df in histories.items():
        summary_df = aggregate_groups(
            history_df, key, floating_columns(history_df), functions
        )
        df = df.join(
            summary_df.toDF(
                key, *(f"{name}_{output}" for output in summary_df.columns[1:])
            ),
            key,
            "left",
        )
    return df


def _name_outputs(
    agg_specs: Mapping[str, Aggregate | Sequence[Aggregate]],
) -> dict[str, tuple[str, Aggregate]]:
    outputs = {}
    for name, spec in agg_specs.items():
        if isinstance(spec, str) or callable(spec):
            outputs[name] = (name, spec)
        else:
            outputs |= {
                f"{name}_{getattr(function, '__name__', function)}": (name, function)
                for function in spec
            }
    return outputs


def _build_aggregate(function: Aggregate, name: str, order_by: Sequence[str]) -> Column:
    if callable(function):
        return function(column(name))
    require_choice(
        function,
        [*_AGGREGATE_SQL_TEMPLATES, *_ORDERED_AGGREGATES, "median"],
        "aggregate",
    )
    if function in _AGGREGATE_SQL_TEMPLATES:
        return expr(aggregate_sql(function, name))
    if not order_by:
        raise ValueError(
            f"Rows have no order of their own, so {function!r} needs order_by"
        )
    sort_key = struct(
        *(field for key in order_by for field in (column(key).isNull(), column(key))),
        column(name),
    )
    return _ORDERED_AGGREGATES[function](
        column(name), when(column(name).isNotNull(), sort_key)
    )
