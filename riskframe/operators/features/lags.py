"""Lag, difference and percent change features, per entity or over a single global series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.columns import (
    keep,
    numeric_columns,
    project,
    require_columns,
    nullify_non_finite,
)
from riskframe.functions.expressions import quoted, safe_divide
from riskframe.operators.ordering import PartitionedOrdering, with_unique_row_ids
from riskframe.operators.shifting import shifted_column_name, with_shifted_columns


def add_lag_features(
    df: DataFrame,
    columns: Sequence[str],
    periods: Sequence[int],
    order_by: Sequence[str],
    entity: str | None = None,
) -> DataFrame:
    """Add ``{column}_lag_{k}``, ``_diff_{k}`` and ``_pct_change_{k}`` for each period of k rows.

    Rows are sorted ascending by ``order_by``, nulls last, with ties broken by the column values. Negative
    periods are leads, with suffixes ``m1``, ``m2``, etc. Percent changes use forward-filled values.
    Rows with a null ``entity`` get null features. Long histories are distributed across tasks.
    """
    group_keys = [entity] if entity else []
    require_columns(df, [*group_keys, *order_by])
    columns = numeric_columns(df, columns)
    if not columns or not periods:
        return df
    sort_keys = list(dict.fromkeys([*order_by, *columns]))
    cleaned_df = nullify_non_finite(df, sort_keys)
    ordering = PartitionedOrdering.sample(
        cleaned_df, list(map(quoted, sort_keys)), group_keys
    )
    if ordering.has_heavy_ties:
        cleaned_df = with_unique_row_ids(cleaned_df, "_copy")
        ordering = PartitionedOrdering.sample(
            cleaned_df, [*map(quoted, sort_keys), "_copy"], group_keys
        )

    forward_fill_columns = {
        f"_filled{index}": name for index, name in enumerate(columns)
    }
    shifted_df = with_shifted_columns(
        ordering, ordering.slice(cleaned_df), columns, periods, forward_fill_columns
    )
    features = {}
    for filled_name, name in forward_fill_columns.items():
        for period in periods:
            suffix = str(period).replace("-", "m")
            lagged_value = quoted(shifted_column_name(name, period))
            features[f"{name}_lag_{suffix}"] = lagged_value
            features[f"{name}_diff_{suffix}"] = f"{quoted(name)} - {lagged_value}"
            features[f"{name}_pct_change_{suffix}"] = (
                f"{safe_divide(filled_name, shifted_column_name(filled_name, period))} - 1"
            )
    if entity:
        features = {
            name: f"IF({quoted(entity)} IS NULL, NULL, {expression})"
            for name, expression in features.items()
        }
    return keep(project(shifted_df, features), dict.fromkeys([*df.columns, *features]))
