"""Feature engineering: row-level expressions, lags, and client-level aggregations of account histories."""

from riskframe.operators.features.aggregates import (
    add_history_aggregates,
    aggregate_groups,
)
from riskframe.operators.features.as_of import History, features_before, roll_up_before
from riskframe.operators.features.interactions import (
    add_pairwise_products,
    add_polynomial_terms,
)
from riskframe.operators.features.lags import add_lag_features

__all__ = [
    "History",
    "add_history_aggregates",
    "add_lag_features",
    "add_pairwise_products",
    "add_polynomial_terms",
    "aggregate_groups",
    "features_before",
    "roll_up_before",
]
