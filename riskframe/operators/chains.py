"""Fit cleaning, feature selection and a model as one pipeline, and evaluate it on rows held out from every step."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from riskframe.functions.arguments import rank_by_score, require_choice
from riskframe.functions.columns import feature_columns, keep, project, require_columns
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.functions.expressions import column, number, choose_by_index, quoted
from riskframe.operators.cleaning import Cleaner
from riskframe.operators.cleaning.subsets import can_fit_subsets, fit_subsets
from riskframe.operators.evaluation.summary import LOSS_METRICS, METRIC_NAMES
from riskframe.operators.examples import Examples, get_shared_source
from riskframe.operators.models import CrossValidation, Learner, RiskModel, TrainingRun
from riskframe.operators.models.risk_model import score_subsets
from riskframe.operators.models.runs import RUN_METRICS
from riskframe.operators.models.validation import (
    FoldStatistics,
    cross_validate_on_folds,
)
from riskframe.operators.selection import select_features
from riskframe.operators.splits import SPLIT, make_stratified_folds
from riskframe.runtime import (
    create_local_dataframe,
    map_concurrently_to_dict,
    map_concurrently,
    materialize,
)

# Column limit when fitting subsets together, as each subset needs its own copy of the feature columns.
MAX_SHARED_COLUMNS = 1000


@dataclass(frozen=True)
class PipelineConfig:
    """Arguments for ``Cleaner``, ``select_features`` and ``Learner.of``."""

    cleaning: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    selection: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    model: Mapping[str, Any] = field(default_factory=lambda: {"model_type": "logistic"})

    def fit(self, dataset: Examples) -> RiskModel:
        """Fit every step on this dataset only, excluding features that are constant or entirely missing."""
        learner = Learner.of(**self.model)
        non_feature_cols = [
            dataset.row_id,
            dataset.label,
            *filter(None, [dataset.weight]),
        ]
        cleaner = Cleaner(self.cleaning).fit(keep(dataset.rows, dataset.features))
        scoring_cleaner = cleaner.without_trimming()
        cleaned_df = cleaner.transform(dataset.table)
        class_counts = (
            dataset.class_counts
            if len(scoring_cleaner.steps) == len(cleaner.steps)
            else None
        )
        prepared = dataset.with_rows(cleaned_df, class_counts).with_features(
            feature_columns(cleaned_df.drop(*non_feature_cols))
        )
        non_constant = prepared.with_features(
            [name for name, moments in prepared.moments.items() if moments.variance > 0]
        )
        if not non_constant.features:
            return replace(learner.fit_base_rate(non_constant), cleaner=scoring_cleaner)
        return replace(
            learner.fit(select_features(non_constant, self.selection).examples),
            cleaner=scoring_cleaner,
        )

    def fit_many(self, subsets: Sequence[Examples]) -> list[RiskModel]:
        """Like :meth:`fit`, but for several subsets with the same features, such as cross-validation folds.

        If all features are numeric and no rows are trimmed, the subsets share table scans for cleaning,
        variance and ANOVA feature selection, and logistic regression. Other steps run concurrently.
        """
        source_df = get_shared_source(subsets)
        features = subsets[0].features
        subsets_per_scan = MAX_SHARED_COLUMNS // max(1, len(features))
        if not (
            source_df
            and subsets_per_scan > 1
            and can_fit_subsets(self.cleaning, source_df, features)
        ):
            return map_concurrently(subsets[0].spark, self.fit, subsets)
        groups = [
            subsets[start : start + subsets_per_scan]
            for start in range(0, len(subsets), subsets_per_scan)
        ]
        return sum(
            map_concurrently(source_df.sparkSession, self._fit_together, groups), []
        )

    def _fit_together(self, subsets: Sequence[Examples]) -> list[RiskModel]:
        learner = Learner.of(**self.model)
        source_df = get_shared_source(subsets)
        first = subsets[0]
        conditions = [subset.origin.condition for subset in subsets]
        cleaners, copies = fit_subsets(
            Cleaner(self.cleaning), source_df, first.features, conditions
        )
        wide = first.with_rows(copies.masked).with_features(
            [name for aliases in copies.names for name in aliases.values()]
        )
        uses_anova = (
            self.selection.get("feature_importance", {}).get("method") == "f_classif"
        )
        moments = wide.moments
        class_moments = wide.class_moments if uses_anova else {}

        def select_subset_features(index: int) -> Examples:
            subset = subsets[index]
            aliases = copies.names[index]
            non_constant = [
                name
                for name, alias in aliases.items()
                if alias in moments and moments[alias].variance > 0
            ]
            prepared = replace(
                subset.with_rows(
                    cleaners[index].transform(subset.table), subset.class_counts
                ),
                features=non_constant,
                known_moments={name: moments[aliases[name]] for name in non_constant},
                known_class_moments={
                    name: class_moments[aliases[name]]
                    for name in non_constant
                    if uses_anova
                },
            )
            return (
                select_features(prepared, self.selection).examples
                if non_constant
                else prepared
            )

        selected = map_concurrently(
            first.spark, select_subset_features, range(len(subsets))
        )
        training_sets = {
            index: first.with_rows(copies.rows)
            .subset(conditions[index], dataset.class_counts)
            .with_features([copies.names[index][name] for name in dataset.features])
            for index, dataset in enumerate(selected)
            if dataset.features
        }
        models = dict(
            zip(
                training_sets,
                learner.fit_many(list(training_sets.values())),
                strict=True,
            )
        )
        return [
            replace(
                models.get(index) or learner.fit_base_rate(dataset),
                features=dataset.features,
                cleaner=cleaner,
            )
            for index, (dataset, cleaner) in enumerate(
                zip(selected, cleaners, strict=True)
            )
        ]


@dataclass(frozen=True, eq=False)
class TuningResult:
    """Each chain's cross-validation, the name of the ``best``, and its ``model`` refitted on all rows."""

    chains: Mapping[str, PipelineConfig]
    trials: Mapping[str, CrossValidation]
    best: str
    model: RiskModel

    def measures(self) -> DataFrame:
        """Return one row per ``configuration`` and ``fold`` with the metric ``value`` and statistics across folds."""
        rows = [
            (name, trial.metric, fold, value, *trial.spread)
            for name, trial in self.trials.items()
            for fold, value in enumerate(trial.fold_values)
        ]
        metric_fields = ", ".join(
            f"{name} double" for name in ("value", *FoldStatistics._fields)
        )
        spark = self.trials[self.best].scored.sparkSession
        return create_local_dataframe(
            spark,
            rows,
            f"configuration string, metric string, fold int, {metric_fields}",
        )

    def save(self, base_path: str) -> dict[str, str]:
        """Save the best model, with its configuration and per-fold metrics in the metadata."""
        trial = self.trials[self.best]
        configuration = {"name": self.best, **asdict(self.chains[self.best])}
        cv_metrics = {
            "metric": trial.metric,
            "folds": list(trial.fold_values),
            **trial.spread._asdict(),
        }
        spark = trial.scored.sparkSession
        return self.model.save(
            spark, base_path, configuration=configuration, cross_validation=cv_metrics
        )


def tune(
    dataset: Examples,
    pipelines: Mapping[str, PipelineConfig],
    folds: int = 5,
    metric: str = "roc_auc",
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Cross-validate the pipelines on the same folds and refit the best by mean ``metric``, breaking ties by name."""
    require_choice(metric, METRIC_NAMES, "metric")
    if min(dataset.class_counts.get(label, 0) for label in (0, 1)) < folds:
        raise ValueError(
            f"Both classes need a row in each of {folds} folds, but got {dataset.class_counts}"
        )
    if not pipelines:
        raise ValueError("At least one configuration is needed")
    cv_folds = make_stratified_folds(dataset, folds, seed)
    sign = -1 if metric in LOSS_METRICS else 1
    names = sorted(pipelines)
    trials = map_concurrently_to_dict(
        dataset.spark,
        lambda name: cross_validate_on_folds(
            cv_folds, pipelines[name].fit_many, metric
        ),
        names,
    )
    best = rank_by_score(
        {
            name: trial.spread.mean and sign * trial.spread.mean
            for name, trial in trials.items()
        }
    )[0]
    return TuningResult(pipelines, trials, best, pipelines[best].fit(dataset))


@dataclass(frozen=True, eq=False)
class Backtest:
    """Runs keyed by period start date. Each trains on all earlier rows and uses its period as the ``test`` split.

    ``scored`` holds the scores of all runs, with the run index in the ``subset`` column.
    """

    examples: Examples
    runs: Mapping[date, TrainingRun]
    scored: DataFrame

    def scores(self) -> DataFrame:
        """Return each test row's id, label, ``period_start``, ``train_rows``, ``score`` and period ``roc_auc``."""
        period_starts = (f"DATE'{start}'" for start in self.runs)
        train_sizes = (
            f"{run.metrics['train']['row_count']}L" for run in self.runs.values()
        )
        aucs = (number(run.metrics["test"]["roc_auc"]) for run in self.runs.values())
        return self.scored.where(f"{SPLIT} = 'test'").selectExpr(
            quoted(self.examples.row_id),
            quoted(self.examples.label),
            f"DATE({choose_by_index(period_starts, 'subset')}) AS period_start",
            f"BIGINT({choose_by_index(train_sizes, 'subset')}) AS train_rows",
            "score",
            f"DOUBLE({choose_by_index(aucs, 'subset')}) AS roc_auc",
        )

    def measures(self) -> DataFrame:
        """Return one row of metrics per period and split (train or test)."""
        rows = [
            (
                start,
                split,
                metrics["row_count"],
                *(metrics[name] for name in RUN_METRICS),
            )
            for start, run in self.runs.items()
            for split, metrics in run.metrics.items()
        ]
        metric_fields = ", ".join(f"{name} double" for name in RUN_METRICS)
        return create_local_dataframe(
            self.examples.spark,
            rows,
            f"period_start date, split string, row_count bigint, {metric_fields}",
        )

    def save(self, base_path: str) -> None:
        """Save each period's model, cleaner and metrics in a subdirectory named after the period start date."""
        map_concurrently(
            self.examples.spark,
            lambda start: self.runs[start].save(f"{base_path}/{start}"),
            self.runs,
        )


def backtest(
    dataset: Examples, time_column: str, pipeline: PipelineConfig, months: int = 3
) -> Backtest:
    """Run an expanding-window backtest, retraining at the start of each calendar period of length ``months``.

    Rows with a null time are excluded. Periods are skipped until the earlier rows contain both classes.
    """
    if months < 1:
        raise ValueError(f"A period must be at least one month, not {months}")
    require_columns(dataset.rows, [time_column])
    time_expr = quoted(time_column)
    df = project(
        dataset.rows,
        {"_period": f"(12 * year({time_expr}) + month({time_expr}) - 1) DIV {months}"},
    )
    cumulative_counts, training_counts = Counter(), {}
    period_counts = (
        df.where(f"{time_expr} IS NOT NULL")
        .groupBy("_period", column(dataset.label))
        .count()
    )
    for period, label, count in sorted(period_counts.collect()):
        training_counts.setdefault(period, dict(sorted(cumulative_counts.items())))
        cumulative_counts[label] += count

    periods = [period for period, counts in training_counts.items() if len(counts) > 1]
    if not periods:
        return Backtest(
            dataset,
            {},
            project(df.limit(0), {SPLIT: "''", "subset": "0", "score": "0D"}),
        )
    with_period = dataset.with_rows(df)
    models = pipeline.fit_many(
        [
            with_period.subset(f"_period < {period}", training_counts[period])
            for period in periods
        ]
    )
    scoring_sets = [with_period.subset(f"_period <= {period}") for period in periods]
    scored_df = score_subsets(
        models, scoring_sets, [dataset.row_id, dataset.label, "_period"]
    )
    split_expr = (
        f"IF(_period < {choose_by_index(map(str, periods), 'subset')}, 'train', 'test')"
    )
    scored_df = materialize(project(scored_df, {SPLIT: split_expr}, drop=["_period"]))
    period_starts = (
        date(period * months // 12, period * months % 12 + 1, 1) for period in periods
    )
    return Backtest(
        dataset,
        dict(zip(period_starts, TrainingRun.of_many(models, scored_df, dataset.label))),
        scored_df,
    )
