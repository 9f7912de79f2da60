"""Recursive feature elimination: refit a model and drop its least important features until the target count remains."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from riskframe.functions.arguments import require_choice
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.functions.expressions import aliased_columns, quoted
from riskframe.operators.examples import Examples, get_shared_source
from riskframe.operators.models import Learner, RiskModel
from riskframe.operators.models.risk_model import score_subsets
from riskframe.operators.selection.importance import build_tree_learner
from riskframe.operators.selection.ranking import Ranking, resolve_feature_count
from riskframe.operators.splits import make_stratified_folds
from riskframe.runtime import cached

# Importances within this tolerance are tied, and the first feature in column order is eliminated first.
TIE_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class EliminationResult(Ranking):
    """A ranking that scores each feature by the number of fits that used it, up to and including the selected model.

    ``models`` maps each feature count tried to its model, and ``accuracies`` to its cross-validated accuracy.
    """

    models: Mapping[int, RiskModel]
    accuracies: Mapping[int, float] = field(default_factory=dict)

    @property
    def model(self) -> RiskModel:
        """The model fitted on the selected features."""
        return self.models[len(self.selected)]

    @property
    def ranks(self) -> dict[str, int]:
        """The rank of each feature: 1 if selected, 2 if eliminated last, and so on."""
        return {
            name: int(max(self.scores.values()) - fit_count) + 1
            for name, fit_count in self.scores.items()
        }


def eliminate_features(
    examples: Examples,
    n_features: int | None = None,
    estimator: str | Learner = "logistic",
    step: float = 1,
    seed: int = DEFAULT_SEED,
) -> EliminationResult:
    """Remove ``step`` features per iteration (a fraction of the initial count if below 1) until ``n_features`` remain.

    ``estimator`` is an unweighted ``"logistic"`` model or random forest (``"rf"``), or any learner with
    coefficients or importances.
    """
    full_dataset = examples.with_rows(examples.table).subset(
        "true", examples.class_counts
    )
    (models,) = _fit_elimination_models(
        [full_dataset], _build_learner(estimator, seed), n_features, step
    )
    return _build_elimination_result(examples, models, min(models), {})


def eliminate_with_validation(
    examples: Examples,
    n_features: int | None = None,
    estimator: str | Learner = "logistic",
    step: float = 1,
    cv: int = 5,
    seed: int = DEFAULT_SEED,
) -> EliminationResult:
    """Like :func:`eliminate_features`, but select the feature count with the best mean accuracy over ``cv`` folds.

    ``n_features`` is the minimum count considered, and ties go to the smaller count. Logistic models share scans
    across all folds.
    """
    if min(examples.class_counts.values(), default=0) < cv:
        raise ValueError(
            f"Every class needs a row in each of {cv} folds, but got {examples.class_counts}"
        )
    train_sets, validation_sets = zip(
        *make_stratified_folds(examples, cv, seed=None), strict=True
    )
    full_dataset = examples.with_rows(get_shared_source(train_sets)).subset(
        "true", examples.class_counts
    )
    models, *fold_models = _fit_elimination_models(
        [full_dataset, *train_sets], _build_learner(estimator, seed), n_features, step
    )
    fold_accuracies = _compute_fold_accuracies(fold_models, validation_sets)
    accuracies = {
        size: statistics.fmean(fold[size] for fold in fold_accuracies)
        for size in sorted(models)
    }
    return _build_elimination_result(
        examples, models, max(accuracies, key=accuracies.get), accuracies
    )


def _build_learner(estimator: str | Learner, seed: int) -> Learner:
    if isinstance(estimator, Learner):
        return estimator
    require_choice(estimator, ("logistic", "rf"), "estimator")
    return (
        build_tree_learner(seed=seed)
        if estimator == "rf"
        else Learner.of("logistic", class_weight=None)
    )


def _fit_elimination_models(
    subsets: Sequence[Examples], learner: Learner, n_features: int | None, step: float
) -> list[dict[int, RiskModel]]:
    """Run elimination independently on each subset of a shared table, returning its models keyed by feature count."""
    if step <= 0:
        raise ValueError(f"The step must be positive, not {step}")
    size, min_size = len(subsets[0].features), max(
        1, resolve_feature_count(subsets[0], n_features)
    )
    step_size = int(step) if step >= 1 else max(1, int(step * size))
    with cached(get_shared_source(subsets)):
        models_by_size = {size: learner.fit_many(subsets)}
        while size > min_size:
            models, size = models_by_size[size], max(min_size, size - step_size)
            pruned_subsets = [
                subset.with_features(_select_top_features(model, size))
                for subset, model in zip(subsets, models)
            ]
            models_by_size[size] = learner.fit_many(pruned_subsets, similar=models)
    return [
        dict(zip(models_by_size, models, strict=True))
        for models in zip(*models_by_size.values(), strict=True)
    ]


def _select_top_features(model: RiskModel, n_features: int) -> list[str]:
    importances = {
        name: abs(value)
        for name, value in (model.coefficients or model.importances).items()
    }
    while len(importances) > n_features:
        threshold = min(importances.values()) + TIE_TOLERANCE
        del importances[
            next(
                name
                for name, importance in importances.items()
                if importance <= threshold
            )
        ]
    return list(importances)


def _compute_fold_accuracies(
    fold_models: Sequence[Mapping[int, RiskModel]], validation_sets: Sequence[Examples]
) -> list[dict[int, float]]:
    trials = [
        (fold, size) for fold, models in enumerate(fold_models) for size in models
    ]
    models, subsets = zip(
        *((fold_models[fold][size], validation_sets[fold]) for fold, size in trials),
        strict=True,
    )
    label = validation_sets[0].label
    fold_accuracies = [{} for _ in fold_models]
    agg_exprs = aliased_columns(
        {"accuracy": f"avg(INT(INT(score > 0.5D) = {quoted(label)}))"}
    )
    for trial, accuracy in (
        score_subsets(models, subsets, [label])
        .groupBy("subset")
        .agg(*agg_exprs)
        .collect()
    ):
        fold, size = trials[trial]
        fold_accuracies[fold][size] = accuracy
    return fold_accuracies


def _build_elimination_result(
    examples: Examples,
    models: Mapping[int, RiskModel],
    n_selected: int,
    accuracies: Mapping[int, float],
) -> EliminationResult:
    feature_sets = [
        model.features for size, model in models.items() if size >= n_selected
    ]
    fit_counts = {
        name: float(sum(name in features for features in feature_sets))
        for name in examples.features
    }
    return EliminationResult(
        examples.with_features(models[n_selected].features),
        fit_counts,
        models,
        accuracies,
    )
