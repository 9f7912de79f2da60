"""Training weights that balance the classes without adding or removing rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import LABEL, project, require_columns
from riskframe.functions.expressions import column, aliased_columns, quoted
from riskframe.operators.joins import LookupTable


def class_weight_table(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each class's row count (``class_rows``) and the ``balanced_weight`` that equalizes total class weights."""
    require_columns(df, [label])
    class_counts_df = LookupTable(
        df.groupBy(column(label)).agg(*aliased_columns({"class_rows": "count(1)"})),
        [label],
    ).table
    n_rows, n_classes = class_counts_df.selectExpr(
        "coalesce(sum(class_rows), 0)", "count(1)"
    ).first()
    return project(
        class_counts_df, {"balanced_weight": f"{n_rows} / ({n_classes}D * class_rows)"}
    )


def compute_balanced_weights(counts: Mapping[object, int]) -> dict[object, float]:
    """Compute the same weights as :func:`class_weight_table` from known class counts."""
    return {
        label: sum(counts.values()) / (len(counts) * size)
        for label, size in counts.items()
    }


def lookup_class_weight(label: str, weights: Mapping[object, float]) -> Column:
    """Return a column that maps each row's class to its weight, defaulting to 1."""
    weight_cases = (
        when(column(label) == value, float(weight)) for value, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(1.0))


def with_sample_weights(
    df: DataFrame,
    class_weight: str | Mapping[object, float] = "balanced",
    label: str = LABEL,
    output: str = "weight",
) -> DataFrame:
    """Add a sample weight column using balanced weights or an explicit class-to-weight mapping."""
    if isinstance(class_weight, Mapping):
        return df.withColumn(output, lookup_class_weight(label, class_weight))
    require_choice(class_weight, ["balanced"], "class weight")
    weights_df = class_weight_table(df, label).selectExpr(
        quoted(label), f"balanced_weight AS {quoted(output)}"
    )
    return LookupTable(weights_df, [label]).join(df)
