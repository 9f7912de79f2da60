"""Lift and gain: how many bad loans each equal-frequency score bin captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.columns import has_columns, project
from riskframe.functions.expressions import quoted, share
from riskframe.operators.evaluation.bins import (
    bin_window_sql,
    require_bins,
    fill_missing_bins,
)
from riskframe.operators.evaluation.scores import Scores
from riskframe.operators.ordering import with_position


def with_rank_bins(
    df: DataFrame,
    score: str,
    row_id: str,
    bins: int = 10,
    groups: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add an equal-frequency ``bin`` per group, starting at 1 for the highest scores and breaking ties by ``row_id``."""
    require_bins(bins)
    ranked_df = with_position(
        df, [f"-{quoted(score)}", quoted(row_id)], groups, row_count
    )
    bin_expr = (
        f"IF(position = 0, 1, INT(({bins} * position - 1) DIV (group_size - 1)) + 1)"
    )
    return project(ranked_df, {"bin": bin_expr}, drop=["position", "group_size"])


def lift_table(scores: Scores, bins: int = 10) -> DataFrame:
    """Compute the bad rate, lift and cumulative capture rate per bin. Undefined ratios are 0.

    ``cumulative_pct`` is the capture rate of a random model, and ``perfect_capture_rate`` that of a perfect model.
    """
    if not has_columns(scores.rows, "tiebreak"):
        raise ValueError("Lift needs scores with a row id, to order equal scores")
    binned_df = with_rank_bins(
        scores.rows, "score", "tiebreak", bins, scores.groups, scores.size
    )
    count_exprs = {"row_count": "count(1)", "positives": "sum(label)"}
    all_bins_df = fill_missing_bins(
        scores.aggregate(binned_df, count_exprs, by=["bin"]),
        scores.groups,
        list(count_exprs),
        1,
        bins,
    )
    cumulative_window = bin_window_sql(scores.groups, "bin")
    group_window = bin_window_sql(scores.groups)
    total_exprs = {
        "seen": f"sum(row_count) {cumulative_window}",
        "caught": f"sum(positives) {cumulative_window}",
        "all_rows": f"sum(row_count) {group_window}",
        "all_positives": f"sum(positives) {group_window}",
    }
    rate = share("positives", "row_count")
    baseline_rate = share("all_positives", "all_rows")
    return scores.select(
        project(all_bins_df, total_exprs),
        {
            "bin": "bin",
            "row_count": "row_count",
            "positives": "positives",
            "rate": rate,
            "baseline_rate": baseline_rate,
            "lift": share(rate, baseline_rate),
            "cumulative_records": "seen",
            "cumulative_positives": "caught",
            "cumulative_pct": share("seen", "all_rows"),
            "cumulative_capture_rate": share("caught", "all_positives"),
            "cumulative_lift": share(share("caught", "seen"), baseline_rate),
            "perfect_capture_rate": f"least(1D, {share('seen', 'all_positives')})",
        },
    )
