"""Class rebalancing: undersampling, oversampling, their combinations and class weights.

A ``sampling_strategy`` is either the target ratio of minority to majority rows or a mapping from
class to target row count. Distances are Euclidean, with no feature scaling applied. Random sampling
depends only on the seed and the row IDs.
"""

from riskframe.operators.sampling.neighbours import find_neighbours
from riskframe.operators.sampling.oversampling import (
    adasyn,
    borderline_smote,
    oversample_at_random,
    smote,
)
from riskframe.operators.sampling.rebalancing import rebalance
from riskframe.operators.sampling.resampled import Resampled
from riskframe.operators.sampling.undersampling import (
    edit_by_neighbours,
    near_miss,
    remove_tomek_links,
    undersample_at_random,
)
from riskframe.operators.sampling.weights import class_weight_table, with_sample_weights

__all__ = [
    "Resampled",
    "adasyn",
    "borderline_smote",
    "class_weight_table",
    "edit_by_neighbours",
    "find_neighbours",
    "near_miss",
    "oversample_at_random",
    "rebalance",
    "remove_tomek_links",
    "smote",
    "undersample_at_random",
    "with_sample_weights",
]
