"""Correlation of each feature with a binary (0/1) label.

With a binary label, Pearson, Spearman and Kendall correlations can all be derived from the class
counts per distinct value, so no pairwise comparison or self-join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.arguments import rank_by_score, require_choice
from riskframe.functions.columns import (
    LABEL,
    numeric_columns,
    project,
    stack_finite_values,
)
from riskframe.functions.distributions import correlation_p_value
from riskframe.functions.expressions import finite_number
from riskframe.operators.evaluation import Scores
from riskframe.runtime import create_local_dataframe

_TIE_COUNT = "DOUBLE(positives + negatives)"
_TOTAL_COUNT = "(all_positives + all_negatives)"
_CLASS_PAIRS = "max(DOUBLE(all_positives) * all_negatives)"
_CONCORDANCE = "sum(DOUBLE(negatives) * (2 * tp - positives - all_positives))"
_RANK_SQUARES = (
    f"sum({_TIE_COUNT} * pow(2 * (tp + fp) - {_TIE_COUNT} - {_TOTAL_COUNT}, 2))"
)

# Aggregate expressions over ``Scores.levels``, using the feature values as scores.
_RANK_CORRELATIONS = {
    "spearman": f"try_divide({_CONCORDANCE}, sqrt({_RANK_SQUARES} * {_CLASS_PAIRS} / max({_TOTAL_COUNT})))",
    "kendall": f"try_divide({_CONCORDANCE}, sqrt(sum({_TIE_COUNT} * ({_TOTAL_COUNT} - tp - fp)) * {_CLASS_PAIRS}))",
}
_PEARSON = (
    "IF(min(score) < max(score) AND min(label) < max(label),"
    " try_divide(covar_pop(score, label), stddev_pop(score) * stddev_pop(label)), NULL)"
)


def correlate_with_label(
    df: DataFrame,
    methods: Sequence[str] = ("pearson",),
    columns: Sequence[str] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Rank numeric columns by absolute correlation with the label for each of ``methods``.

    Missing values are treated as 0. Pearson results include a two-sided ``p_value``.
    """
    for method in methods:
        require_choice(method, ["pearson", *_RANK_CORRELATIONS], "correlation method")
    columns = numeric_columns(df, columns)
    filled_df = project(
        df, {name: f"coalesce({finite_number(name)}, 0D)" for name in columns}
    )
    scores = Scores.of(
        stack_finite_values(filled_df, columns, [label]),
        label,
        "value",
        ["column_index"],
        probabilities=False,
    )
    stats_df = scores.aggregate(scores.rows, {"rows": "count(1)", "pearson": _PEARSON})
    if _RANK_CORRELATIONS.keys() & set(methods):
        stats_df = stats_df.join(
            scores.aggregate(scores.levels, _RANK_CORRELATIONS), "column_index"
        )
    stats = {columns[row.column_index]: row for row in stats_df.collect()}

    rows = []
    for method in methods:
        correlations = {
            name: stats[name][method] if name in stats else None for name in columns
        }
        abs_correlations = {
            name: value and min(abs(value), 1.0) for name, value in correlations.items()
        }
        for rank, name in enumerate(rank_by_score(abs_correlations), start=1):
            value = abs_correlations[name] and math.copysign(
                abs_correlations[name], correlations[name]
            )
            has_p_value = (
                method == "pearson" and value is not None and stats[name].rows > 2
            )
            p_value = (
                correlation_p_value(value, stats[name].rows) if has_p_value else None
            )
            rows.append((method, name, value, abs_correlations[name], p_value, rank))
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "method string, feature string, correlation double, abs_correlation double, p_value double, feature_rank int",
    )
