"""Single entry point for all class rebalancing methods."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from riskframe.functions.arguments import require_choice, require_options
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.examples import Examples
from riskframe.operators.sampling.oversampling import (
    adasyn,
    borderline_smote,
    oversample_at_random,
    smote,
)
from riskframe.operators.sampling.resampled import (
    DEFAULT_RATIO,
    Resampled,
    SamplingStrategy,
)
from riskframe.operators.sampling.undersampling import (
    edit_by_neighbours,
    near_miss,
    remove_tomek_links,
    undersample_at_random,
)
from riskframe.operators.sampling.weights import (
    compute_balanced_weights,
    with_sample_weights,
)
from riskframe.runtime import materialize


def smote_then_tomek(
    examples: Examples,
    over_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    k_neighbors: int = 5,
    exact: bool = True,
) -> Resampled:
    """Apply SMOTE, then remove both rows of every Tomek link in the oversampled dataset."""
    oversampled = _materialize_resampled(
        smote(examples, over_strategy, seed, k_neighbors, exact)
    )
    cleaned = remove_tomek_links(oversampled, list(oversampled.class_counts), exact)
    return Resampled(
        cleaned.examples, examples.class_counts, cleaned.outcome.drop("nearest_id")
    )


def smote_then_edit(
    examples: Examples,
    over_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    k_neighbors: int = 5,
    exact: bool = True,
) -> Resampled:
    """Apply SMOTE, then keep only rows whose three nearest neighbours share their class (SMOTE-ENN)."""
    oversampled = _materialize_resampled(
        smote(examples, over_strategy, seed, k_neighbors, exact)
    )
    return replace(
        edit_by_neighbours(oversampled, exact=exact), before=examples.class_counts
    )


def smote_then_undersample(
    examples: Examples,
    over_strategy: SamplingStrategy = DEFAULT_RATIO,
    under_strategy: SamplingStrategy = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    k_neighbors: int = 5,
    exact: bool = True,
) -> Resampled:
    """Apply SMOTE with ``over_strategy``, then randomly undersample with ``under_strategy``."""
    oversampled = _materialize_resampled(
        smote(examples, over_strategy, seed, k_neighbors, exact)
    )
    return replace(
        undersample_at_random(oversampled, under_strategy, seed),
        before=examples.class_counts,
    )


def _materialize_resampled(result: Resampled) -> Examples:
    return result.examples.with_rows(materialize(result.examples.rows), result.after)


def _apply_class_weights(examples: Examples) -> Resampled:
    counts = examples.class_counts
    weighted_df = with_sample_weights(
        examples.rows, compute_balanced_weights(counts), examples.label
    )
    return Resampled(
        replace(examples.with_rows(weighted_df, counts), weight="weight"),
        counts,
        weighted_df,
    )


def _passthrough(examples: Examples) -> Resampled:
    return Resampled(examples, examples.class_counts, examples.rows)


# Variants of each method. The first one listed is the default.
METHODS: dict[str, dict[str, Callable[..., Resampled]]] = {
    "undersample": {
        "random": undersample_at_random,
        "nearmiss": near_miss,
        "tomek": remove_tomek_links,
    },
    "oversample": {
        "smote": smote,
        "adasyn": adasyn,
        "borderline_smote": borderline_smote,
        "random": oversample_at_random,
    },
    "combined": {
        "smote_tomek": smote_then_tomek,
        "smote_enn": smote_then_edit,
        "manual": smote_then_undersample,
    },
    "weights": {"balanced": _apply_class_weights},
    "none": {"unchanged": _passthrough},
}


def rebalance(
    examples: Examples, method: str, seed: int = DEFAULT_SEED, **options: Any
) -> Resampled:
    """Apply one of :data:`METHODS` and log the class sizes before and after.

    The ``{method}_method`` option selects the variant, and all other options are forwarded to it, as in
    ``rebalance(examples, "oversample", oversample_method="adasyn", sampling_strategy=0.8)``.
    """
    require_choice(method, METHODS, "rebalancing method")
    variants = METHODS[method]
    variant = options.pop(f"{method}_method", next(iter(variants)))
    require_choice(variant, variants, f"variant of {method}")
    require_options(variants[variant], options, variant)
    if "seed" in inspect.signature(variants[variant]).parameters:
        options["seed"] = seed
    return variants[variant](examples, **options).reported()
