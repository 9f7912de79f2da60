"""Correlation and feature selection.

A selector returns a :class:`Ranking` whose ``examples`` are restricted to the selected features.
By default it selects half of the features, rounded down.
"""

from riskframe.operators.selection.correlation import Correlations, correlate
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
from riskframe.operators.selection.interaction_search import (
    InteractionSearch,
    search_interactions,
)
from riskframe.operators.selection.ranking import Ranking
from riskframe.operators.selection.stages import SelectionReport, select_features
from riskframe.operators.selection.target_correlation import correlate_with_label

__all__ = [
    "Correlations",
    "InteractionSearch",
    "Ranking",
    "SelectionReport",
    "correlate",
    "correlate_with_label",
    "drop_correlated",
    "drop_low_variance",
    "eliminate_features",
    "eliminate_with_validation",
    "rank_by_tree_importance",
    "search_interactions",
    "select_by_anova",
    "select_by_forest",
    "select_by_mutual_information",
    "select_features",
]
