"""The rebalancing result type, and helpers that compute target class sizes from a sampling strategy."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskframe.functions.arguments import as_fraction, require_choice
from riskframe.operators.examples import Examples

log = logging.getLogger(__name__)

SamplingStrategy = float | Mapping[object, int]

DEFAULT_RATIO = 0.5


@dataclass(frozen=True, eq=False)
class Resampled:
    """The training ``examples``, the class sizes ``before`` rebalancing, and the per-row sampling ``outcome``."""

    examples: Examples
    before: Mapping[object, int]
    outcome: DataFrame

    @property
    def after(self) -> dict[object, int]:
        """The class sizes after rebalancing."""
        return self.examples.class_counts

    def reported(self) -> Resampled:
        """Log the class sizes before and after, and return this result."""
        log.info("Class sizes went from %s to %s", dict(self.before), self.after)
        return self


def minority_class(examples: Examples) -> object:
    """Return the least frequent class, breaking ties by highest label."""
    counts = _require_multiple_classes(examples)
    return min(reversed(counts), key=counts.get)


def majority_class(examples: Examples) -> object:
    """Return the most frequent class, breaking ties by lowest label."""
    counts = _require_multiple_classes(examples)
    return max(counts, key=counts.get)


def compute_undersampled_sizes(
    examples: Examples, strategy: SamplingStrategy
) -> dict[object, int]:
    """Return the target size of each class to undersample. A ratio applies to all but the minority class."""
    counts = examples.class_counts
    minority = minority_class(examples)
    if not isinstance(strategy, Mapping):
        size = math.floor(counts[minority] / _validate_ratio(strategy))
        strategy = {label: size for label in counts if label != minority}
    for label, size in _validate_sizes(strategy, counts).items():
        if size > counts[label]:
            raise ValueError(
                f"Class {label!r} has only {counts[label]} rows and cannot be reduced to {size}"
            )
    return dict(strategy)


def compute_oversampled_sizes(
    examples: Examples, strategy: SamplingStrategy
) -> dict[object, int]:
    """Return the target size of each class to oversample, raising if a class already exceeds its target."""
    counts = _require_multiple_classes(examples)
    target_sizes = (
        _validate_sizes(strategy, counts)
        if isinstance(strategy, Mapping)
        else compute_sizes_at_ratio(examples, strategy)
    )
    for label, size in target_sizes.items():
        if size < counts[label]:
            raise ValueError(
                f"Class {label!r} already has {counts[label]} rows and cannot be enlarged to {size}"
            )
    return target_sizes


def compute_sizes_at_ratio(examples: Examples, ratio: float) -> dict[object, int]:
    """Return ``ratio`` times the majority class size, rounded down, for each non-majority class."""
    counts = examples.class_counts
    majority = majority_class(examples)
    size = math.floor(counts[majority] * _validate_ratio(ratio))
    return {label: size for label in counts if label != majority}


def _require_multiple_classes(examples: Examples) -> dict[object, int]:
    counts = examples.class_counts
    if len(counts) < 2 or None in counts:
        raise ValueError(
            f"Rebalancing needs labelled rows of at least two classes, but got {counts}"
        )
    return counts


def _validate_ratio(ratio: float) -> Fraction:
    if not 0 < as_fraction(ratio) <= 1:
        raise ValueError(
            f"The ratio of minority to majority rows must be above 0 and at most 1: {ratio}"
        )
    return as_fraction(ratio)


def _validate_sizes(
    target_sizes: Mapping[object, int], counts: Mapping[object, int]
) -> dict[object, int]:
    for label, size in target_sizes.items():
        require_choice(label, counts, "class")
        if size < 0:
            raise ValueError(f"Class {label!r} cannot have {size} rows")
    return dict(target_sizes)
