"""Jobs that train, validate, compare and apply credit risk models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    floating_columns,
    project,
    union_tables,
)
from riskframe.functions.expressions import number, choose_by_index
from riskframe.operators.chains import PipelineConfig, backtest, tune
from riskframe.operators.early_warning import Panel, train_early_warning
from riskframe.operators.evaluation.classification import DEFAULT_THRESHOLD
from riskframe.operators.examples import Examples
from riskframe.operators.models import (
    Learner,
    compare_rebalancing,
    run_table,
    score_table,
    train_and_measure,
    validate_across_folds,
)
from riskframe.operators.models.runs import (
    RUN_METRICS,
    fit_on_training_split,
    score_splits,
)
from riskframe.operators.splits import SPLIT, hold_out_latest
from riskframe.runtime import (
    create_local_dataframe,
    map_concurrently_to_dict,
    map_concurrently,
    generate_shared_path,
)
from riskframe.sources.sinks import save_and_reload
from riskframe.sources.tables import read_feature_matrix, read_table

BOOSTING_PRESETS = ("depthwise", "leafwise", "plain")
COMPARED_MODEL_TYPES = (
    "logistic",
    "decision_tree",
    "random_forest",
    "boosted_depthwise",
    "boosted_leafwise",
)
COMPARED_REBALANCING = {
    "undersample": {"method": "undersample", "undersample_method": "random"},
    "oversample": {"method": "oversample", "oversample_method": "random"},
    "smote": {"method": "oversample", "oversample_method": "smote"},
    "weights": {"method": "weights"},
}
SCORECARD_CONFIG = {
    "cleaning": {"missing_values": {"strategy": "median"}, "normalization": {}}
}
TUNING_CONFIGURATIONS = {
    name: {
        "cleaning": {
            "missing_values": {"strategy": impute_strategy},
            "normalization": {"method": scaling_method},
        },
        "selection": {
            "feature_importance": {"method": "f_classif", "n_features": n_features}
        },
        "model": {"model_type": "logistic", "C": C},
    }
    for name, impute_strategy, scaling_method, n_features, C in [
        ("lean", "median", "standard", 7, 1.0),
        ("full", "mean", "minmax", 14, 1.0),
        ("shrunk", "constant", "standard", 10, 0.01),
    ]
}
CARD_MEASURES = {
    "days_past_due": "sk_dpd",
    "utilization": ("amt_balance", "amt_credit_limit_actual"),
    "payment_ratio": ("amt_payment_current", "amt_total_receivable"),
}


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced, regularized logistic regression and return its coefficients."""
    model = Learner.of("logistic").fit(read_feature_matrix(spark, data_dir))
    terms = [*model.coefficients.items(), ("intercept", model.classifier.intercept)]
    return create_local_dataframe(spark, terms, "term string, coefficient double")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree on the time-based training split and score both splits."""
    dataset = _read_time_split_loans(spark, data_dir)
    return score_splits(
        fit_on_training_split(dataset, Learner.of("decision_tree")), dataset
    )


def train_boosted(spark: SparkSession, data_dir: str, **overrides: Any) -> DataFrame:
    """Fit three boosted tree presets on the time-based training split and score all loans with each."""
    dataset = _read_time_split_loans(spark, data_dir)

    def fit_and_score(preset: str) -> DataFrame:
        return score_splits(
            fit_on_training_split(
                dataset, Learner.of(f"boosted_{preset}", **overrides)
            ),
            dataset,
        )

    return union_tables(
        map_concurrently_to_dict(spark, fit_and_score, BOOSTING_PRESETS), "preset"
    )


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_type: str = "random_forest",
    threshold: float = DEFAULT_THRESHOLD,
    **overrides: Any,
) -> DataFrame:
    """Train a model, validate it on an out-of-time holdout, and save it with its metadata.

    Returns each loan's score with the metrics for its split.
    """
    dataset = _read_time_split_loans(spark, data_dir)
    run = train_and_measure(dataset, Learner.of(model_type, **overrides), threshold)
    run.save(f"{output_dir or generate_shared_path(spark, 'models')}/{model_type}")
    train_metrics = run.metrics["train"]
    val_metrics = run.metrics["val"]
    metric_exprs = {
        name: f"IF({SPLIT} = 'train', {number(train_metrics[name])}, {number(val_metrics[name])})"
        for name in RUN_METRICS
    }
    return project(run.scored, metric_exprs)


def compare_model_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_types: Sequence[str] = COMPARED_MODEL_TYPES,
) -> DataFrame:
    """Train and save each model type on the same loans, and identify the best from the saved metadata."""
    dataset = _read_time_split_loans(spark, data_dir)
    base_dir = output_dir or generate_shared_path(spark, "models")

    def train_and_save(model_type: str) -> str:
        train_and_measure(dataset, Learner.of(model_type)).save(
            f"{base_dir}/{model_type}"
        )
        return f"{base_dir}/{model_type}"

    return run_table(spark, map_concurrently(spark, train_and_save, model_types))


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    model_type: str = "logistic",
    folds: int = 5,
    metric: str = "roc_auc",
) -> DataFrame:
    """Return each loan's out-of-fold score with its fold's metric and summary statistics across folds."""
    result = validate_across_folds(
        read_feature_matrix(spark, data_dir), Learner.of(model_type), folds, metric
    )
    metric_exprs = {"fold": choose_by_index(map(number, result.fold_values), "fold")}
    metric_exprs |= {
        name: number(value) for name, value in result.spread._asdict().items()
    }
    return project(
        result.scored,
        {
            _metric_column_name(name, metric): expr
            for name, expr in metric_exprs.items()
        },
    )


def compare_sampling(
    spark: SparkSession,
    data_dir: str,
    methods: Mapping[str, Mapping[str, Any]] = COMPARED_REBALANCING,
    folds: int = 5,
    metric: str = "roc_auc",
) -> DataFrame:
    """Cross-validate a logistic regression with each rebalancing method and with no rebalancing.

    Returns one row per method and fold.
    """
    learner = Learner.of("logistic", class_weight=None)
    comparison_df = compare_rebalancing(
        read_feature_matrix(spark, data_dir), learner, methods, folds, metric
    )
    column_renames = {
        "value": metric,
        "mean_value": _metric_column_name("mean", metric),
        "std_value": _metric_column_name("std", metric),
    }
    return comparison_df.withColumnsRenamed(column_renames)


def tune_configuration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configurations: Mapping[str, Mapping[str, Any]] = TUNING_CONFIGURATIONS,
    folds: int = 5,
    metric: str = "roc_auc",
) -> DataFrame:
    """Cross-validate full pipelines (cleaning, feature selection and model) and save the best, refitted on all rows.

    Each configuration holds ``PipelineConfig`` arguments. Returns each application's out-of-fold score per
    configuration. Writes ``best_model`` and ``fold_measures`` to the output directory.
    """
    pipelines = {
        name: PipelineConfig(**kwargs) for name, kwargs in configurations.items()
    }
    dataset = _build_numeric_dataset(read_table(spark, data_dir, "application_train"))
    result = tune(dataset, pipelines, folds, metric)
    base_dir = output_dir or generate_shared_path(spark, "tuning")
    result.save(f"{base_dir}/best_model")
    save_and_reload(result.measures(), f"{base_dir}/fold_measures")
    mean_column = _metric_column_name("mean", metric)
    scored_dfs = {
        name: project(
            trial.scored,
            {
                mean_column: number(trial.spread.mean),
                "is_best": str(name == result.best),
            },
        )
        for name, trial in result.trials.items()
    }
    return union_tables(scored_dfs, "configuration")


def backtest_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: int = 3,
    config: Mapping[str, Any] = SCORECARD_CONFIG,
) -> DataFrame:
    """Backtest retraining every ``months`` months (default quarterly) and return each application's out-of-time score.

    ``config`` holds ``PipelineConfig`` arguments. Writes each period's model, ``out_of_time_scores`` and
    ``period_measures`` (metrics on the training and scored rows) to the output directory.
    """
    dataset = _build_numeric_dataset(
        read_table(spark, data_dir, "application_train"), "app_date"
    )
    result = backtest(dataset, "app_date", PipelineConfig(**config), months)
    base_dir = output_dir or generate_shared_path(spark, "backtest")
    result.save(f"{base_dir}/models")
    save_and_reload(result.measures(), f"{base_dir}/period_measures")
    return save_and_reload(
        result.scores().withColumnRenamed("period_start", "quarter_start"),
        f"{base_dir}/out_of_time_scores",
    )


def arrears_early_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Mapping[str, str | Sequence[str]] = CARD_MEASURES,
    target_measure: str = "days_past_due",
    lags: Sequence[int] = (1, 2, 3),
    config: Mapping[str, Any] = SCORECARD_CONFIG,
) -> DataFrame:
    """Score next-month delinquency risk for each card and month, using a model trained on earlier months.

    ``measures``, ``target_measure`` and ``lags`` define a ``Panel``, and ``config`` holds ``PipelineConfig`` arguments.
    Writes ``model``, ``validation_report`` and each card's ``latest_scores`` to the output directory.
    """
    panel = Panel(measures, target_measure, lags)
    base_dir = output_dir or generate_shared_path(spark, "early_warning")
    result = train_early_warning(
        read_table(spark, data_dir, "credit_card_balance"),
        panel,
        PipelineConfig(**config),
    )
    result.run.save(f"{base_dir}/model", panel=asdict(panel))
    result.report().save(f"{base_dir}/validation_report")
    save_and_reload(result.latest_scores(), f"{base_dir}/latest_scores")
    return result.scores()


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a scorecard, then save each new application's probability of default."""
    base_dir = output_dir or generate_shared_path(spark, "scoring")
    save_scorecard(
        read_table(spark, data_dir, "application_train"), f"{base_dir}/scorecard"
    )
    scored_df = score_table(
        f"{base_dir}/scorecard", read_table(spark, data_dir, "application_test")
    )
    return save_and_reload(
        scored_df.select(CLIENT_ID, "score", "predicted"), f"{base_dir}/scores"
    )


def save_scorecard(applications: DataFrame, base_path: str) -> None:
    """Fit a logistic regression on imputed, standardized numeric features and save it with its preprocessing."""
    PipelineConfig(**SCORECARD_CONFIG).fit(_build_numeric_dataset(applications)).save(
        applications.sparkSession, base_path
    )


def _build_numeric_dataset(
    applications: DataFrame, *passthrough_columns: str
) -> Examples:
    feature_columns = floating_columns(applications)
    labelled_df = applications.where(f"{LABEL} IN (0, 1)").select(
        CLIENT_ID, LABEL, *passthrough_columns, *feature_columns
    )
    return Examples(labelled_df, feature_columns, row_id=CLIENT_ID)


def _metric_column_name(prefix: str, metric: str) -> str:
    return f"{prefix}_{metric.removeprefix('roc_')}"


def _read_time_split_loans(spark: SparkSession, data_dir: str) -> Examples:
    return hold_out_latest(read_feature_matrix(spark, data_dir), "booked_on")
