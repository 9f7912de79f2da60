"""Multiclass confusion matrices, including transition matrices such as those of monthly account states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskframe.functions.columns import require_columns, where_all
from riskframe.functions.expressions import column, aliased_columns, quoted, share
from riskframe.operators.joins import expand_grid
from riskframe.operators.ordering import PartitionedOrdering
from riskframe.operators.shifting import shifted_column_name, with_shifted_columns
from riskframe.runtime import materialize


def cross_labels(
    df: DataFrame, actual: str, predicted: str, weight: str | None = None
) -> DataFrame:
    """Count rows, or sum their ``weight``, for every pair of the string or integer labels found in either column.

    Rows with a null label are dropped, and empty cells are included. Each cell has a ``row_count`` and that count
    normalized by its ``actual`` total, its ``predicted`` total and the grand total, or 0 if the total is 0.
    """
    require_columns(df, [actual, predicted, *filter(None, [weight])])
    pairs_df = df.select(
        column(actual), column(predicted), column(weight) if weight else lit(1)
    )
    cells = (
        pairs_df.toDF("actual", "predicted", "rows")
        .dropna()
        .where("rows > 0")
        .groupBy("actual", "predicted")
    )
    cells = materialize(cells.agg(*aliased_columns({"rows": "sum(rows)"})))
    grand_total = cells.selectExpr("coalesce(sum(rows), 0)").first()[0]
    totals_df = (
        cells.selectExpr("actual AS label", "rows AS as_actual", "0 AS as_predicted")
        .union(cells.selectExpr("predicted", "0", "rows"))
        .groupBy("label")
        .agg(
            *aliased_columns(
                {"as_actual": "sum(as_actual)", "as_predicted": "sum(as_predicted)"}
            )
        )
    )
    grid_df = expand_grid(
        *(
            totals_df.selectExpr(f"label AS {axis}", f"as_{axis}")
            for axis in ("actual", "predicted")
        )
    )
    denominators = {
        "actual": "as_actual",
        "predicted": "as_predicted",
        "all": str(grand_total),
    }
    return grid_df.join(cells, ["actual", "predicted"], "left").selectExpr(
        "actual",
        "predicted",
        "coalesce(rows, 0) AS row_count",
        *(
            f"{share('rows', denominator)} AS share_of_{name}"
            for name, denominator in denominators.items()
        ),
    )


def transition_matrix(
    df: DataFrame, entity: str, order_by: Sequence[str], state: str
) -> DataFrame:
    """Apply :func:`cross_labels` to each row's state (``actual``) and its entity's previous state (``predicted``).

    Rows are sorted ascending by ``order_by`` and then state; rows with a null in either are dropped.
    Duplicate rows are pre-aggregated before sorting, and long histories are distributed across tasks.
    """
    require_columns(df, [entity, *order_by, state])
    sort_keys = list(map(quoted, [*order_by, state]))
    valid_df = where_all(df, (f"{key} IS NOT NULL" for key in sort_keys))
    counts_df = materialize(
        valid_df.groupBy(column(entity), *map(expr, sort_keys)).agg(
            *aliased_columns({"_rows": "count(1)"})
        )
    )
    ordering = PartitionedOrdering.sample(counts_df, sort_keys, [entity])
    transitions_df = with_shifted_columns(
        ordering, ordering.slice(counts_df), [state], [1]
    ).selectExpr(
        f"{quoted(state)} AS actual",
        f"stack(2, {quoted(shifted_column_name(state, 1))}, 1L, {quoted(state)}, _rows - 1) AS (predicted, pairs)",
    )
    return cross_labels(transitions_df, "actual", "predicted", "pairs")
