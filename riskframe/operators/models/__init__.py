"""Training, persistence, scoring and validation of binary classifiers."""

from riskframe.operators.models.learner import MODEL_TYPES, Learner
from riskframe.operators.models.risk_model import RiskModel, read_metadata, score_table
from riskframe.operators.models.runs import TrainingRun, run_table, train_and_measure
from riskframe.operators.models.validation import (
    CrossValidation,
    compare_rebalancing,
    validate_across_folds,
)

__all__ = [
    "MODEL_TYPES",
    "CrossValidation",
    "Learner",
    "RiskModel",
    "TrainingRun",
    "compare_rebalancing",
    "read_metadata",
    "run_table",
    "score_table",
    "train_and_measure",
    "validate_across_folds",
]
