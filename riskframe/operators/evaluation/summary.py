"""Scalar evaluation metrics, computed in a single aggregation over the distinct scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.arguments import rank_by_score, require_choice
from riskframe.functions.columns import (
    LABEL,
    keep,
    numeric_columns,
    stack_finite_values,
)
from riskframe.functions.expressions import array_of, number
from riskframe.operators.evaluation.calibration import probability_bin
from riskframe.operators.evaluation.classification import (
    CONFUSION_MEASURES,
    DEFAULT_THRESHOLD,
)
from riskframe.operators.evaluation.ranking import (
    AVERAGE_PRECISION,
    KS_GAP,
    KS_PEAK,
    ROC_AUC,
)
from riskframe.operators.evaluation.scores import Scores
from riskframe.runtime import create_local_dataframe, materialize

# Scores are clipped to [epsilon, 1 - epsilon] to avoid infinite log loss at 0 and 1.
LOG_LOSS_EPSILON = 2.0**-52

_METRIC_EXPRESSIONS = {
    "row_count": "rows",
    "positives": "tp + fn",
    "negatives": "tn + fp",
    "mean_score": "score_sum / rows",
    **{count: count for count in ("tp", "fp", "tn", "fn")},
    **CONFUSION_MEASURES,
    "roc_auc": "auc",
    "gini": "2 * auc - 1",
    "avg_precision": "avg_precision",
    "log_loss": "log_loss_sum / rows",
    "brier_score": "squared_error_sum / rows",
    "ks_statistic": "peak.gap",
    "ks_threshold": "peak.score",
    "ks_abs": "widest_gap",
    "ece": "aggregate(bin_biases, 0D, (total, bias) -> total + abs(bias)) / rows",
}
METRIC_NAMES = tuple(_METRIC_EXPRESSIONS)
LOSS_METRICS = ("log_loss", "brier_score", "ece")


def measure(
    scores: Scores,
    metrics: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    bins: int = 10,
) -> DataFrame:
    """Compute the requested metrics from :data:`METRIC_NAMES`, one row per group; Spark prunes unused aggregates.

    Scores at or above ``threshold`` are predicted positive, and ``bins`` is the bin count for the calibration
    error. Ties count as 0.5 in AUC. Ranking metrics are null for single-class groups.
    """
    for name in metrics:
        require_choice(name, METRIC_NAMES, "measure")
    levels_df = scores.levels.selectExpr(
        "*",
        f"score >= {number(threshold)} AS flagged",
        f"least(greatest(score, {number(LOG_LOSS_EPSILON)}), {number(1 - LOG_LOSS_EPSILON)}) AS clipped",
        f"{probability_bin(bins)} AS bin",
        "(positives + negatives) * score - positives AS bias",
    )
    aggregates = {
        "rows": "sum(positives + negatives)",
        "tp": "sum(IF(flagged, positives, 0))",
        "fp": "sum(IF(flagged, negatives, 0))",
        "tn": "sum(IF(flagged, 0, negatives))",
        "fn": "sum(IF(flagged, 0, positives))",
        "auc": ROC_AUC,
        "avg_precision": AVERAGE_PRECISION,
        "peak": KS_PEAK,
        "widest_gap": f"max(abs({KS_GAP}))",
        "score_sum": "sum((positives + negatives) * score)",
        "log_loss_sum": "-sum(positives * ln(clipped) + negatives * log1p(-clipped))",
        "squared_error_sum": "sum(positives * (1 - score) * (1 - score) + negatives * score * score)",
        "bin_biases": array_of(
            f"sum(IF(bin = {index}, bias, 0D))" for index in range(bins)
        ),
    }
    return scores.select(
        scores.aggregate(levels_df, aggregates),
        {name: _METRIC_EXPRESSIONS[name] for name in metrics},
    )


def rank_by_gini(
    df: DataFrame, columns: Sequence[str] | None = None, label: str = LABEL
) -> DataFrame:
    """Rank numeric columns by absolute Gini, using each column's finite values as scores."""
    columns = sorted(numeric_columns(df, columns))
    unpivoted_df = stack_finite_values(
        materialize(keep(df, [label, *columns])), columns, [label]
    )
    scores = Scores.of(
        unpivoted_df, label, "value", ["column_index"], probabilities=False
    )
    metrics_by_column = dict.fromkeys(columns, (0, 0, None, None))
    for index, *metric_values in measure(
        scores, ["row_count", "positives", "roc_auc", "gini"]
    ).collect():
        metrics_by_column[columns[index]] = metric_values
    ranked_columns = rank_by_score(
        {name: gini and abs(gini) for name, (*_, gini) in metrics_by_column.items()}
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, *metrics_by_column[name], rank)
            for rank, name in enumerate(ranked_columns, start=1)
        ],
        "feature string, row_count bigint, positives bigint, roc_auc double, gini double, feature_rank int",
    )
