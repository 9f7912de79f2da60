"""Full evaluation report for model scores: summary metrics and six detail tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskframe.operators.evaluation.calibration import calibration_table
from riskframe.operators.evaluation.classification import (
    CONFUSION_MEASURES,
    DEFAULT_THRESHOLD,
    threshold_table,
)
from riskframe.operators.evaluation.lift import lift_table
from riskframe.operators.evaluation.ranking import (
    ks_table,
    precision_recall_table,
    roc_table,
)
from riskframe.operators.evaluation.scores import Scores
from riskframe.operators.evaluation.summary import measure
from riskframe.runtime import materialize
from riskframe.sources.sinks import save_and_reload_tables

SUMMARY_METRICS = (
    *("tp", "fp", "tn", "fn"),
    *CONFUSION_MEASURES,
    *(
        "roc_auc",
        "gini",
        "avg_precision",
        "log_loss",
        "brier_score",
        "ks_statistic",
        "ks_threshold",
        "ece",
    ),
)


@dataclass(frozen=True)
class EvaluationReport:
    """One summary row per group, plus the tables used to plot the standard evaluation charts."""

    summary: DataFrame
    roc: DataFrame
    precision_recall: DataFrame
    lift: DataFrame
    ks: DataFrame
    thresholds: DataFrame
    calibration: DataFrame

    def save(self, output_dir: str) -> EvaluationReport:
        """Write each table to ``{output_dir}/{name}.parquet`` and return a report backed by the saved files."""
        return EvaluationReport(**save_and_reload_tables(vars(self), output_dir))


def evaluate(
    scores: Scores, threshold: float = DEFAULT_THRESHOLD, bins: int = 10
) -> EvaluationReport:
    """Build the report. Scores are materialized once, and ranked once for the summary and all three curves."""
    scores = replace(scores, rows=materialize(scores.rows), store_levels=True)
    return EvaluationReport(
        summary=measure(scores, SUMMARY_METRICS, threshold, bins),
        roc=roc_table(scores),
        precision_recall=precision_recall_table(scores),
        lift=lift_table(scores, bins),
        ks=ks_table(scores),
        thresholds=threshold_table(scores),
        calibration=calibration_table(scores, bins),
    )
