"""Calibration metrics that compare predicted probabilities with observed bad rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.expressions import number
from riskframe.operators.evaluation.bins import bin_window_sql, require_bins
from riskframe.operators.evaluation.scores import Scores


def probability_bin(bins: int) -> str:
    """Build SQL for a score's 0-based, left-closed bin of width 1 / ``bins``. The last bin includes a score of 1."""
    require_bins(bins)
    nearest_edge = f"INT(score * {bins} + 0.5D)"
    return f"least({nearest_edge} - INT(score < {nearest_edge} * {number(1 / bins)}), {bins - 1})"


def calibration_table(scores: Scores, bins: int = 10) -> DataFrame:
    """Return the mean score and bad rate per non-empty bin, with the group's expected calibration error (``ece``)."""
    bin_stats_df = scores.aggregate(
        scores.rows.selectExpr("*", f"{probability_bin(bins)} AS bin"),
        {
            "row_count": "count(1)",
            "avg_confidence": "avg(score)",
            "accuracy": "avg(label)",
        },
        by=["bin"],
    )
    error = "abs(avg_confidence - accuracy)"
    group_window = bin_window_sql(scores.groups)
    return scores.select(
        bin_stats_df,
        {
            "bin_idx": "bin",
            "min_prob": f"bin * {number(1 / bins)}",
            "max_prob": f"IF(bin = {bins - 1}, 1D, (bin + 1) * {number(1 / bins)})",
            "row_count": "row_count",
            "bin_share": f"row_count / sum(row_count) {group_window}",
            "avg_confidence": "avg_confidence",
            "accuracy": "accuracy",
            "error": error,
            "ece": f"sum(row_count * {error}) {group_window} / sum(row_count) {group_window}",
        },
    )
