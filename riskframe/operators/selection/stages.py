"""Configurable multi-stage feature selection with a per-feature audit report."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskframe.functions.arguments import require_choice, require_options
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.examples import Examples
from riskframe.operators.selection.elimination import (
    eliminate_features,
    eliminate_with_validation,
)
from riskframe.operators.selection.filters import drop_correlated, drop_low_variance
from riskframe.operators.selection.importance import (
    rank_by_tree_importance,
    select_by_anova,
    select_by_forest,
    select_by_mutual_information,
)
from riskframe.operators.selection.ranking import Ranking
from riskframe.runtime import create_local_dataframe

log = logging.getLogger(__name__)

SELECTORS = {
    "tree_based": select_by_forest,
    "tree_importance": rank_by_tree_importance,
    "f_classif": select_by_anova,
    "mutual_info": select_by_mutual_information,
    "rfe": eliminate_features,
}


def select_by_importance(
    examples: Examples,
    method: str = "tree_based",
    random_state: int = DEFAULT_SEED,
    **options: Any,
) -> Ranking:
    """Apply one of :data:`SELECTORS` with its options; ``rfe`` is cross-validated if ``cv`` is set."""
    require_choice(method, SELECTORS, "selection method")
    options = {name: value for name, value in options.items() if value is not None}
    selector = (
        eliminate_with_validation
        if method == "rfe" and "cv" in options
        else SELECTORS[method]
    )
    require_options(selector, options, method)
    if "seed" in inspect.signature(selector).parameters:
        options.setdefault("seed", random_state)
    return selector(examples, **options)


# Maps each config section to its stage function and removal reason, in execution order.
STAGES = {
    "variance_threshold": (drop_low_variance, "low_variance"),
    "correlation_removal": (drop_correlated, "high_correlation"),
    "feature_importance": (select_by_importance, "low_score"),
}


@dataclass(frozen=True, eq=False)
class SelectionReport:
    """The input dataset (``before``) and each stage's ranking, keyed by removal reason."""

    before: Examples
    stages: Mapping[str, Ranking]

    @property
    def examples(self) -> Examples:
        """The dataset with only the selected features."""
        return next(
            (ranking.examples for ranking in reversed(self.stages.values())),
            self.before,
        )

    @property
    def removed(self) -> dict[str, list[str]]:
        """The removed features, grouped by removal reason."""
        return {reason: ranking.removed for reason, ranking in self.stages.items()}

    @property
    def shapes(self) -> tuple[tuple[int, int], tuple[int, int]]:
        """The ``(rows, features)`` counts before and after selection."""
        return (self.before.size, len(self.before.features)), (
            self.before.size,
            len(self.examples.features),
        )

    @property
    def reduction_percentage(self) -> float:
        """The percentage of features removed, rounded to two decimals."""
        return round(
            100 * (1 - len(self.examples.features) / len(self.before.features)), 2
        )

    def audit(self) -> DataFrame:
        """Return each feature's ``variance``, ``outcome``, and importance ``score`` and ``score_rank``."""
        empty_ranking = Ranking(self.before, {})
        by_variance, by_score = (
            self.stages.get(reason, empty_ranking)
            for reason in ("low_variance", "low_score")
        )
        outcomes = {
            name: reason for reason, names in self.removed.items() for name in names
        }
        ranks = by_score.ranks
        rows = [
            (name, by_variance.scores.get(name), outcomes.get(name, "selected"))
            + (by_score.scores.get(name), ranks.get(name), self.reduction_percentage)
            for name in self.before.features
        ]
        fields = "feature string, variance double, outcome string, score double, score_rank int"
        return create_local_dataframe(
            self.before.spark, rows, f"{fields}, reduction_percentage double"
        )


def select_features(
    examples: Examples, config: Mapping[str, Mapping[str, Any]]
) -> SelectionReport:
    """Run the configured :data:`STAGES` in order, passing each stage's output to the next.

    ``config`` maps section names to their options, as in ``{"variance_threshold": {"threshold":
    0.01}, "feature_importance": {"method": "mutual_info", "n_features": 20}}``.
    """
    for section in config:
        require_choice(section, STAGES, "selection stage")
    rankings, selected = {}, examples
    for section, (stage, reason) in STAGES.items():
        if section in config:
            rankings[reason] = stage(selected, **config[section])
            selected = rankings[reason].examples
    report = SelectionReport(examples, rankings)
    log.info("Selection took the table from %s to %s rows and features", *report.shapes)
    return report
