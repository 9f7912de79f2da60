"""Stratified cross-validation of a model, and of ways to rebalance its training rows."""

from __future__ import annotations

import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.arguments import rank_by_score, require_choice
from riskframe.functions.columns import keep, union_tables
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.operators.evaluation import Scores, measure
from riskframe.operators.evaluation.summary import LOSS_METRICS, METRIC_NAMES
from riskframe.operators.examples import Examples
from riskframe.operators.models.learner import Learner
from riskframe.operators.models.risk_model import RiskModel, score_subsets
from riskframe.operators.sampling import rebalance
from riskframe.operators.splits import FOLD, Fold, make_stratified_folds
from riskframe.runtime import (
    create_local_dataframe,
    map_concurrently_to_dict,
    materialize,
)


class FoldStatistics(NamedTuple):
    """Mean, population standard deviation and range of the non-null per-fold values."""

    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None

    @classmethod
    def of(cls, values: Iterable[float | None]) -> FoldStatistics:
        """Compute summary statistics from one value per fold."""
        non_null = [value for value in values if value is not None]
        return (
            cls(
                statistics.fmean(non_null),
                statistics.pstdev(non_null),
                min(non_null),
                max(non_null),
            )
            if non_null
            else cls()
        )


@dataclass(frozen=True)
class CrossValidation:
    """Each row's ``fold`` and out-of-fold ``score``, and the value of ``metric`` in each fold."""

    scored: DataFrame
    metric: str
    fold_values: Sequence[float | None]

    @property
    def spread(self) -> FoldStatistics:
        """Summary statistics of the metric across folds."""
        return FoldStatistics.of(self.fold_values)


def validate_across_folds(
    dataset: Examples,
    learner: Learner,
    num_folds: int = 5,
    metric: str = "roc_auc",
    seed: int = DEFAULT_SEED,
) -> CrossValidation:
    """Score each fold with a model fitted on the remaining folds. Logistic models share scans across folds."""
    return cross_validate_on_folds(
        make_stratified_folds(dataset, num_folds, seed), learner.fit_many, metric
    )


def cross_validate_on_folds(
    folds: Sequence[Fold],
    fit_many: Callable[[Sequence[Examples]], Sequence[RiskModel]],
    metric: str,
) -> CrossValidation:
    """Cross-validate as in :func:`validate_across_folds`, using predefined folds and a custom fit function."""
    require_choice(metric, METRIC_NAMES, "metric")
    train_sets, held_out_sets = zip(*folds, strict=True)
    id_col = train_sets[0].row_id
    label_col = train_sets[0].label
    scored_df = score_subsets(
        fit_many(train_sets), held_out_sets, [id_col, label_col, FOLD]
    )
    scored_df = materialize(scored_df.drop("subset", "predicted"))
    metric_values = dict(
        map(
            tuple,
            measure(Scores.of(scored_df, label_col, groups=[FOLD]), [metric]).collect(),
        )
    )
    return CrossValidation(
        scored_df, metric, [metric_values.get(fold) for fold in range(len(folds))]
    )


def compare_rebalancing(
    dataset: Examples,
    learner: Learner,
    methods: Mapping[str, Mapping[str, Any]],
    num_folds: int = 5,
    metric: str = "roc_auc",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate named rebalancing methods, given as ``rebalance`` arguments, against a "none" baseline.

    All methods use the same folds, and the held-out fold is excluded from resampling and fitting. Returns
    one row per method and fold with the metric's ``value``, and the method's ``mean_value``,
    ``std_value`` and ``method_rank``.
    """
    require_choice(metric, METRIC_NAMES, "metric")
    methods = {"none": {"method": "none"}, **methods}
    cv_folds = make_stratified_folds(dataset, num_folds, seed)

    def run_trial(trial: tuple[str, int]) -> tuple[int, DataFrame]:
        name, fold = trial
        train_set = rebalance(
            cv_folds[fold].train, **{"seed": seed, **methods[name]}
        ).examples
        return train_set.size, _score_held_out(learner.fit(train_set), cv_folds[fold])

    results = map_concurrently_to_dict(
        dataset.spark, run_trial, list(product(methods, range(num_folds)))
    )
    scores_by_method = {
        name: reduce(
            DataFrame.union, (results[name, fold][1] for fold in range(num_folds))
        )
        for name in methods
    }
    scores = Scores.of(
        materialize(union_tables(scores_by_method, "method")),
        dataset.label,
        groups=["method", FOLD],
    )
    metric_values = {
        (name, fold): value for name, fold, value in measure(scores, [metric]).collect()
    }

    stats_by_method = {
        name: FoldStatistics.of(
            metric_values.get((name, fold)) for fold in range(num_folds)
        )
        for name in sorted(methods)
    }
    sign = -1 if metric in LOSS_METRICS else 1
    ranked_methods = rank_by_score(
        {
            name: stats.mean and sign * stats.mean
            for name, stats in stats_by_method.items()
        }
    )
    rows = [
        (
            name,
            fold,
            held_out.size,
            held_out.class_counts.get(1, 0),
            results[name, fold][0],
        )
        + (
            metric_values.get((name, fold)),
            stats_by_method[name].mean,
            stats_by_method[name].std,
            rank,
        )
        for rank, name in enumerate(ranked_methods, start=1)
        for fold, (_, held_out) in enumerate(cv_folds)
    ]
    return create_local_dataframe(
        dataset.spark,
        rows,
        "method string, fold int, test_rows bigint, test_positives bigint, train_rows bigint,"
        " value double, mean_value double, std_value double, method_rank int",
    )


def _score_held_out(model: RiskModel, fold: Fold) -> DataFrame:
    held_out = fold.held_out
    return keep(
        model.score(held_out.rows), [held_out.row_id, held_out.label, FOLD, "score"]
    )
