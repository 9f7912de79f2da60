"""Confusion matrices and classification metrics, for recorded predictions or across score thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import project, require_columns
from riskframe.functions.expressions import (
    array_of,
    column,
    exact_product,
    aliased_columns,
    number,
    choose_by_index,
    quoted,
    share,
    text,
)
from riskframe.operators.evaluation.bins import bin_window_sql, fill_missing_bins
from riskframe.operators.evaluation.scores import Scores
from riskframe.operators.ordering import with_bucket_index

DEFAULT_THRESHOLD = 0.5
COARSE_THRESHOLDS = tuple(0.1 + step * 0.1 for step in range(9))
FINE_THRESHOLDS = tuple(0.01 + step * 0.01 for step in range(99))

# Numerator and denominator of each metric. A metric is 0 when its denominator is 0.
_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "specificity": ("tn", "tn + fp"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
CONFUSION_MEASURES = {name: share(*fraction) for name, fraction in _FRACTIONS.items()}

# The (actual, predicted) pair for each confusion matrix cell.
_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def verdict_measures(
    df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and metrics per group, using only rows whose label and prediction are 0 or 1."""
    require_columns(df, [label, prediction, *groups])
    valid_df = df.selectExpr(
        *map(quoted, groups),
        f"DOUBLE({quoted(label)}) AS _actual",
        f"DOUBLE({quoted(prediction)}) AS _predicted",
    ).where("_actual IN (0, 1) AND _predicted IN (0, 1)")
    count_exprs = {
        name: f"count_if(_actual = {actual} AND _predicted = {predicted})"
        for name, (actual, predicted) in _CELLS.items()
    }
    return project(
        valid_df.groupBy(*map(column, groups)).agg(*aliased_columns(count_exprs)),
        CONFUSION_MEASURES,
    )


def confusion_table(
    df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix cells with their shares of the actual class, predicted class and total."""
    cell_names = {cell: name for name, cell in _CELLS.items()}
    cells = array_of(
        f"struct({actual} AS actual, {predicted} AS predicted, {count} AS row_count,"
        f" {share(count, f'{count} + {cell_names[actual, 1 - predicted]}')} AS share_of_actual,"
        f" {share(count, f'{count} + {cell_names[1 - actual, predicted]}')} AS share_of_predicted,"
        f" {share(count, ' + '.join(_CELLS))} AS share_of_all)"
        for (actual, predicted), count in sorted(cell_names.items())
    )
    return verdict_measures(df, label, prediction, groups).selectExpr(
        *map(quoted, groups), f"inline({cells})"
    )


def threshold_table(
    scores: Scores, thresholds: Sequence[float] = COARSE_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold, indexed by ``step`` in ascending order.

    A row is predicted positive if its score is at or above the threshold. Rows are bucketed by the
    number of thresholds they meet, so they are scanned once regardless of how many thresholds there are.
    """
    cutoffs = list(map(number, sorted(set(thresholds))))
    if not cutoffs:
        raise ValueError("At least one threshold is needed")
    binned_df = with_bucket_index(
        scores.rows, "score", cutoffs, lambda bounds: expr(array_of(bounds)), "bin"
    )
    count_exprs = {"positives": "sum(label)", "negatives": "sum(1 - label)"}
    counts_df = scores.aggregate(binned_df, count_exprs, by=["bin"])
    all_bins_df = fill_missing_bins(
        counts_df, scores.groups, list(count_exprs), 0, len(cutoffs)
    )
    cumulative_window = bin_window_sql(scores.groups, "bin")
    group_window = bin_window_sql(scores.groups)
    confusion_exprs = {
        "step": "bin",
        "threshold": choose_by_index([*cutoffs, "NULL"], "bin"),
        "tp": f"sum(positives) {group_window} - sum(positives) {cumulative_window}",
        "fp": f"sum(negatives) {group_window} - sum(negatives) {cumulative_window}",
        "tn": f"sum(negatives) {cumulative_window}",
        "fn": f"sum(positives) {cumulative_window}",
    }
    return project(
        scores.select(all_bins_df, confusion_exprs).where(f"step < {len(cutoffs)}"),
        CONFUSION_MEASURES,
    )


def best_thresholds(
    scores: Scores,
    metrics: Sequence[str] = tuple(_FRACTIONS),
    thresholds: Sequence[float] = FINE_THRESHOLDS,
) -> DataFrame:
    """Return the ``best_value`` per group and ``metric``, with the lowest ``threshold`` that achieves it."""
    for metric in metrics:
        require_choice(metric, _FRACTIONS, "metric")
    fractions = array_of(
        f"struct({text(name)} AS metric, {numerator} AS top, greatest({denominator}, 1) AS bottom)"
        for name, (numerator, denominator) in _FRACTIONS.items()
        if name in metrics
    )
    candidates_df = threshold_table(scores, thresholds).selectExpr(
        "*", f"inline({fractions})"
    )
    agg_exprs = {"tried": "sort_array(collect_list(struct(threshold, top, bottom)))"}
    # Compare fractions by cross-multiplying, since doubles lack the precision to distinguish them on large datasets.
    is_better = f"{exact_product('next.top', 'best.bottom')} > {exact_product('best.top', 'next.bottom')}"
    best_df = project(
        scores.aggregate(candidates_df, agg_exprs, by=["metric"]),
        {
            "winner": f"aggregate(tried, tried[0], (best, next) -> IF({is_better}, next, best))"
        },
    )
    return scores.select(
        best_df,
        {
            "metric": "metric",
            "threshold": "winner.threshold",
            "best_value": "winner.top / winner.bottom",
        },
    )
