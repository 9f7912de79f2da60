"""Correlation analysis and feature selection jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    floating_columns,
    keep,
    project,
    union_tables,
)
from riskframe.functions.expressions import finite_number
from riskframe.operators.examples import Examples
from riskframe.operators.features.aggregates import (
    DEFAULT_AGGREGATES,
    add_history_aggregates,
)
from riskframe.operators.selection import (
    Ranking,
    correlate,
    correlate_with_label,
    eliminate_features,
    eliminate_with_validation,
    rank_by_tree_importance,
    search_interactions,
    select_by_mutual_information,
    select_features,
)
from riskframe.operators.selection.forest import SHARD_ROWS
from riskframe.runtime import (
    create_local_dataframe,
    map_concurrently_to_dict,
    materialize,
    generate_shared_path,
)
from riskframe.sources.schemas import HISTORY_TABLES
from riskframe.sources.sinks import write_output, save_and_reload_tables
from riskframe.sources.tables import read_feature_matrix, read_table, read_tables

Config = Mapping[str, Mapping[str, Any]]

CLIENT_HISTORIES = tuple(name for name in HISTORY_TABLES if name != "bureau_balance")

FILTER_STAGES = {
    "variance_threshold": {"threshold": 0.01},
    "correlation_removal": {"threshold": 0.9, "method": "pearson"},
}
ANOVA_SELECTION = FILTER_STAGES | {"feature_importance": {"method": "f_classif"}}
FOREST_SELECTION = FILTER_STAGES | {"feature_importance": {"method": "tree_based"}}


def compute_pearson_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between card statement amounts and counts, allowing for missing values."""
    statements = read_table(spark, data_dir, "credit_card_balance")
    return correlate(statements, floating_columns(statements), "pearson").table()


def compute_spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations, which are robust to outliers, between all numeric application columns."""
    return correlate(
        read_table(spark, data_dir, "application_train"), method="spearman"
    ).table()


def compute_kendall_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall correlations among the application amount and external score columns."""
    applications = read_table(spark, data_dir, "application_train")
    columns = [
        name for name in applications.columns if name.startswith(("amt_", "ext_score_"))
    ]
    return correlate(applications, columns, "kendall").table()


def rank_by_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric application columns by Pearson, Spearman and Kendall correlation with the label."""
    applications = read_table(spark, data_dir, "application_train")
    return correlate_with_label(applications, ["pearson", "spearman", "kendall"])


def select_features_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = ANOVA_SELECTION,
) -> DataFrame:
    """Filter by variance and correlation, save the top half by ANOVA F-score, and return a per-feature audit."""
    return _select_and_save_features(
        spark, data_dir, output_dir, config
    ).withColumnRenamed("score", "f_score")


def select_features_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = FOREST_SELECTION,
) -> DataFrame:
    """Filter by variance and correlation, then save the features selected by random forest importance."""
    return _select_and_save_features(spark, data_dir, output_dir, config).selectExpr(
        "feature",
        "IF(score_rank IS NULL, outcome, NULL) AS dropped_by",
        "score AS importance",
        "outcome = 'selected' AS selected",
    )


def select_mutual_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top half of the features by mutual information with the label."""
    ranking = select_by_mutual_information(read_feature_matrix(spark, data_dir))
    _write_selected_features(ranking, output_dir)
    return ranking.table("mutual_info")


def select_rfe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int | None = None,
    estimator: str = "logistic",
    step: float = 1,
) -> DataFrame:
    """Select features by recursive feature elimination (RFE), keeping half by default."""
    result = eliminate_features(
        read_feature_matrix(spark, data_dir), n_features, estimator, step
    )
    _write_selected_features(result, output_dir)
    coefficients = result.model.coefficients or {}
    rows = [
        (name, rank == 1, rank, coefficients.get(name))
        for name, rank in result.ranks.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, selected boolean, ranking int, coefficient double"
    )


def select_rfe_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int | None = None,
    estimator: str = "logistic",
    step: float = 1,
    folds: int = 5,
) -> DataFrame:
    """Choose the number of features by cross-validated RFE and return one row per feature count."""
    result = eliminate_with_validation(
        read_feature_matrix(spark, data_dir), n_features, estimator, step, folds
    )
    _write_selected_features(result, output_dir)
    rows = [
        (
            feature_count,
            accuracy,
            result.models[feature_count].features,
            feature_count == len(result.selected),
        )
        for feature_count, accuracy in result.accuracies.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature_count int, mean_accuracy double, features array<string>, chosen boolean",
    )


def tree_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int | None = None,
    max_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Rank features by random forest and gradient-boosted tree importance.

    Both models train on all rows; each tree in the forest uses a shard of at most roughly ``max_rows`` rows.
    If ``top_n`` is set, also save one table per model with only that model's top features.
    """
    dataset = read_feature_matrix(spark, data_dir)
    model_types = {"forest": "rf", "boosting": "gb"}

    def rank_features(model_name: str) -> DataFrame:
        ranking = rank_by_tree_importance(
            dataset, top_n, model_types[model_name], max_rows=max_rows
        )
        if top_n is not None:
            write_output(ranking.examples.table, output_dir, f"{model_name}_features")
        return ranking.table("importance").drop("selected")

    return union_tables(
        map_concurrently_to_dict(spark, rank_features, model_types), "model_type"
    )


def search_interaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    histories: Sequence[str] = CLIENT_HISTORIES,
    aggregates: Sequence[str] = DEFAULT_AGGREGATES,
    n_features: int = 50,
) -> DataFrame:
    """Rank numeric application columns, history aggregates and their pairwise products by correlation with the label.

    Missing values are filled with 0. Writes ``interaction_ranking`` and ``interaction_features`` (the top
    ``n_features`` features for each applicant) to the output directory.
    """
    applications = read_table(spark, data_dir, "application_train")
    passthrough_columns = [CLIENT_ID, LABEL]
    labeled_df = keep(
        applications.where(f"{LABEL} IN (0, 1)"),
        [*passthrough_columns, *floating_columns(applications)],
    )
    enriched_df = add_history_aggregates(
        labeled_df, read_tables(spark, data_dir, histories), CLIENT_ID, aggregates
    )
    fill_exprs = {
        name: f"coalesce({finite_number(name)}, 0D)"
        for name in enriched_df.drop(*passthrough_columns).columns
    }
    features_df = materialize(project(enriched_df, fill_exprs))
    search = search_interactions(
        Examples(features_df, list(fill_exprs), row_id=CLIENT_ID), n_features
    )
    outputs = {
        "interaction_ranking": search.ranking(),
        "interaction_features": search.transform(features_df, passthrough_columns),
    }
    return save_and_reload_tables(
        outputs, output_dir or generate_shared_path(spark, "interactions")
    )["interaction_ranking"]


def _select_and_save_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, config: Config
) -> DataFrame:
    report = select_features(read_feature_matrix(spark, data_dir), config)
    write_output(report.examples.table, output_dir, "selected_features")
    return report.audit()


def _write_selected_features(ranking: Ranking, output_dir: str | None) -> None:
    write_output(ranking.examples.table, output_dir, "selected_features")
