"""Ranking metrics for how well scores separate bad loans from good ones: ROC, precision-recall and KS.

Tied scores are grouped into a single point, so results do not depend on row order.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame

from riskframe.functions.columns import project
from riskframe.functions.distributions import kolmogorov_tail
from riskframe.functions.expressions import array_of, exact_product, number, quoted
from riskframe.operators.evaluation.scores import Scores
from riskframe.operators.joins import LookupTable
from riskframe.operators.shifting import shifted_column_name, with_shifted_columns

SKETCHES_PER_CLASS = 128

BOTH_CLASSES = "all_positives > 0 AND all_negatives > 0"
TRUE_POSITIVE_RATE = "try_divide(tp, all_positives)"
FALSE_POSITIVE_RATE = "try_divide(fp, all_negatives)"
KS_GAP = f"{TRUE_POSITIVE_RATE} - {FALSE_POSITIVE_RATE}"

# Aggregates over ``Scores.levels``; all are null for a group with one class.
ROC_AUC = "try_divide(sum(negatives * (tp - positives / 2D)), max(DOUBLE(all_positives) * all_negatives))"
AVERAGE_PRECISION = (
    f"sum(IF({BOTH_CLASSES}, positives / all_positives * tp / (tp + fp), NULL))"
)
_EXACT_KS_GAP = f"abs({exact_product('tp', 'all_negatives')} - {exact_product('fp', 'all_positives')})"
KS_PEAK = f"max(IF({BOTH_CLASSES}, struct({_EXACT_KS_GAP} AS width, score, {KS_GAP} AS gap), NULL))"

_IS_HIGHEST_SCORE = "tp + fp = positives + negatives"


def roc_table(scores: Scores) -> DataFrame:
    """Return the ROC curve as ``threshold, fpr, tpr``, starting at an infinite threshold.

    Intermediate points on evenly spaced, collinear segments are dropped.
    """
    count_columns = ["positives", "negatives"]
    levels_df = with_shifted_columns(
        scores.ordering, scores.levels, count_columns, [-1]
    )
    matches_next = " AND ".join(
        f"{name} <=> {shifted_column_name(name, -1)}" for name in count_columns
    )
    points_df = _with_curve_origin(
        levels_df.where(f"{_IS_HIGHEST_SCORE} OR NOT ({matches_next})")
    )
    return scores.select(
        points_df,
        {
            "threshold": "IF(origin, DOUBLE('inf'), score)",
            "fpr": f"INT(NOT origin) * {FALSE_POSITIVE_RATE}",
            "tpr": f"INT(NOT origin) * {TRUE_POSITIVE_RATE}",
        },
    )


def precision_recall_table(scores: Scores) -> DataFrame:
    """Return precision and recall at each score, with the curve's ``end_point`` and the ``no_skill`` baseline."""
    return scores.select(
        _with_curve_origin(scores.levels),
        {
            "threshold": "IF(origin, 1D, score)",
            "end_point": "origin",
            "precision": "IF(origin, 1D, tp / (tp + fp))",
            "recall": f"IF(origin, 0D, {TRUE_POSITIVE_RATE})",
            "no_skill": "all_positives / (all_positives + all_negatives)",
        },
    )


def _with_curve_origin(levels_df: DataFrame) -> DataFrame:
    """Duplicate each group's highest-score row as the ``origin``, where nothing is predicted positive."""
    return levels_df.selectExpr(
        "*",
        f"explode(IF({_IS_HIGHEST_SCORE}, array(true, false), array(false))) AS origin",
    )


def ks_table(scores: Scores) -> DataFrame:
    """Return the signed difference between the two classes' cumulative distributions at each score.

    The largest absolute gap gets ``is_peak`` and an asymptotic ``p_value``. Single-class groups produce no rows.
    """
    materialized_scores = (
        scores if scores.store_levels else replace(scores, store_levels=True)
    )
    levels_df = materialized_scores.levels.where(BOTH_CLASSES)
    with_peak_df = LookupTable(
        scores.aggregate(levels_df, {"peak": f"{KS_PEAK}.score"}), scores.groups
    ).join(levels_df)
    effective_sample_size = (
        "DOUBLE(all_positives) * all_negatives / (all_positives + all_negatives)"
    )
    return scores.select(
        project(
            with_peak_df,
            {"scaled_gap": f"abs({KS_GAP}) * sqrt({effective_sample_size})"},
        ),
        {
            "threshold": "score",
            "cumulative_positive": TRUE_POSITIVE_RATE,
            "cumulative_negative": FALSE_POSITIVE_RATE,
            "ks": KS_GAP,
            "is_peak": "score = peak",
            "p_value": f"IF(score = peak, {kolmogorov_tail('scaled_gap')}, NULL)",
        },
    )


def estimate_ranking_measures(scores: Scores, max_error: float = 0.001) -> DataFrame:
    """Estimate ``roc_auc``, ``gini`` and ``ks_abs``, with exact class counts, in one scan without sorting the input.

    Each class is summarized by mergeable quantile sketches, queried at evenly spaced ranks. This bounds
    the distribution error by ``max_error`` / 2 regardless of skew or ties, and the AUC and KS errors
    by ``max_error``. Each class uses several sketches so that no single task merges all partial results.
    """
    if not 0 < max_error < 1:
        raise ValueError(f"The allowed error must lie between 0 and 1: {max_error}")
    num_quantiles = math.ceil(2 / max_error)
    ranks = array_of(
        number((index + 0.5) / num_quantiles) for index in range(num_quantiles)
    )
    sketches_df = scores.aggregate(
        project(scores.rows, {"lane": f"spark_partition_id() % {SKETCHES_PER_CLASS}"}),
        {
            "rows": "count(1)",
            "sketch": f"percentile_approx(score, {ranks}, {5 * num_quantiles})",
        },
        by=["label", "lane"],
    )
    # Each quantile is weighted by its sketch's row count, so all counts are inflated by a factor of ``num_quantiles``.
    weighted_counts = {
        "positives": "sum(label * rows)",
        "negatives": "sum((1 - label) * rows)",
    }
    counts_df = scores.aggregate(
        sketches_df.selectExpr("*", "explode(sketch) AS score"),
        weighted_counts,
        by=["score"],
    )
    # The row count per group is now bounded and small enough for a regular window function.
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, scores.groups)) or 'isnotnull(score)'}"
    )
    levels_df = project(
        counts_df,
        {
            "tp": f"sum(positives) OVER ({partition_clause} ORDER BY score DESC)",
            "fp": f"sum(negatives) OVER ({partition_clause} ORDER BY score DESC)",
            "all_positives": f"sum(positives) OVER ({partition_clause})",
            "all_negatives": f"sum(negatives) OVER ({partition_clause})",
        },
    )
    return scores.aggregate(
        levels_df,
        {
            "positives": f"max(all_positives) DIV {num_quantiles}",
            "negatives": f"max(all_negatives) DIV {num_quantiles}",
            "roc_auc": ROC_AUC,
            "gini": f"2 * {ROC_AUC} - 1",
            "ks_abs": f"max(abs({KS_GAP}))",
        },
    )
