"""Model evaluation and drift detection. Each metric is computed for all groups (e.g. models) at once."""

from riskframe.operators.evaluation.calibration import calibration_table
from riskframe.operators.evaluation.classification import (
    best_thresholds,
    confusion_table,
    threshold_table,
    verdict_measures,
)
from riskframe.operators.evaluation.drift import (
    Baseline,
    column_drift,
    stability_bins,
    stability_index,
)
from riskframe.operators.evaluation.lift import lift_table, with_rank_bins
from riskframe.operators.evaluation.ranking import (
    estimate_ranking_measures,
    ks_table,
    precision_recall_table,
    roc_table,
)
from riskframe.operators.evaluation.report import EvaluationReport, evaluate
from riskframe.operators.evaluation.scores import Scores
from riskframe.operators.evaluation.summary import measure, rank_by_gini
from riskframe.operators.evaluation.transitions import cross_labels, transition_matrix

__all__ = [
    "Baseline",
    "EvaluationReport",
    "Scores",
    "best_thresholds",
    "calibration_table",
    "column_drift",
    "confusion_table",
    "cross_labels",
    "estimate_ranking_measures",
    "evaluate",
    "ks_table",
    "lift_table",
    "measure",
    "precision_recall_table",
    "rank_by_gini",
    "roc_table",
    "stability_bins",
    "stability_index",
    "threshold_table",
    "transition_matrix",
    "verdict_measures",
    "with_rank_bins",
]
